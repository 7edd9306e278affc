"""Frequent items in one pass with bounded memory, by Spark's own frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters a sketch keeps: estimates are off by about 0.02% of the rows.
TRACKED_ITEMS = 10_000


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Items holding at least ``support`` of all rows, and none holding less than ``floor``.

    NULLs count as rows but are no item.  Returns ``item`` and ``approx``, its
    estimated number of rows.
    """
    most = math.ceil(1 / floor)  # no more items than this can reach the floor
    top = F.expr(f"approx_top_k(`{col}`, {most}, {TRACKED_ITEMS}) FILTER (WHERE `{col}` IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).select("rows", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.col("rows") * F.lit((support + floor) / 2)).select(
        F.col("t.item").alias("item"), F.col("t.count").cast("double").alias("approx"))
