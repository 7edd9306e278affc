"""The calendar (date) dimension: one row per day with its attributes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake import constants


def iso_weekday(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def month_name(d: Column, pad: bool = True) -> Column:
    """Full English month name, blank-padded to 9 characters when ``pad``."""
    name = F.date_format(d, "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def day_name(d: Column, pad: bool = True) -> Column:
    """Full English day name, blank-padded to 9 characters when ``pad``."""
    name = F.date_format(d, "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def calendar_dim(spark: SparkSession, start: _dt.date = constants.CALENDAR_START,
                 end: _dt.date = constants.CALENDAR_END, pad_names: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Days are generated with ``spark.range`` so the rows are produced in
    parallel; the dimension is small and fixed by its range.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, n_days, 1, max(1, min(8, n_days // 512 + 1))).select(d.alias("d"))
    wd = iso_weekday(F.col("d"))
    return days.select(
        F.col("d").alias("id"),
        F.dayofmonth("d").alias("day"),
        F.month("d").alias("month"),
        month_name(F.col("d"), pad_names).alias("month_name"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        wd.alias("weekday"),
        day_name(F.col("d"), pad_names).alias("day_of_week_name"),
        wd.isin(6, 7).alias("is_weekend"),
    )


def in_calendar(d: Column, start: _dt.date = constants.CALENDAR_START,
                end: _dt.date = constants.CALENDAR_END) -> Column:
    """True when ``d`` lies in the calendar's range (NULL stays NULL)."""
    return d.between(F.lit(start), F.lit(end))
