"""Ordering helpers that keep the warehouse's NULL conventions.

Reports rank a measure descending with NULL first (as the SQL database the
reports were written for does) and break ties by ascending text with NULL
last, so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def measure_desc_then_text(measure: str, *ties: str) -> list[Column]:
    """Sort keys: ``measure`` descending NULL first, then ``ties`` ascending NULL last."""
    return [F.col(measure).desc_nulls_first(), *[F.col(t).asc_nulls_last() for t in ties]]


def top1(df: DataFrame, measure: str, *ties: str) -> DataFrame:
    """The single first row by :func:`measure_desc_then_text` (a take-ordered, no full sort)."""
    return df.orderBy(*measure_desc_then_text(measure, *ties)).limit(1)


def rank_all(df: DataFrame, measure: str, *ties: str, out: str = "rank_no") -> DataFrame:
    """Number every row 1, 2, 3 ... by :func:`measure_desc_then_text`.

    Meant for aggregated input (one row per group), so the single ordered
    window stays small.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(*measure_desc_then_text(measure, *ties))))


def rank_within(df: DataFrame, partition: list[str], measure: str, *ties: str, out: str = "rank_no") -> DataFrame:
    """Number rows within each ``partition`` by :func:`measure_desc_then_text`."""
    w = Window.partitionBy(*partition).orderBy(*measure_desc_then_text(measure, *ties))
    return df.withColumn(out, F.row_number().over(w))
