"""Values valid at a moment, and periods of days: as-of lookup, merging of overlapping periods, daily coverage.

A key may hold a large share of all rows.  Callers reduce their rows to one
per key and day first, which is a partial aggregate, so that the hottest key
has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake.operators.merge import gathered
from subscriber_lake.operators.sequence import previous_non_null


def value_as_of(events: DataFrame, states: DataFrame, key: str, day: str) -> DataFrame:
    """``events`` with the ``state`` of their key that was valid on their day, NULL if there was none yet.

    ``states`` has the columns ``key``, ``day`` and ``state``, a struct valid
    from its day on; there is at most one per key and day.  Both tables are
    put in one order per key and divided by month, so the rows of one key are
    worked on in many tasks instead of being joined in one.
    """
    kinds = [states.select(key, day, "state").withColumn("__event", F.lit(False)),
             events.withColumn("__event", F.lit(True))]
    rows = kinds[0].unionByName(kinds[1], allowMissingColumns=True).withColumn("__month", F.trunc(day, "month"))
    found = previous_non_null(rows, [key], ["__month"], [day, "__event"], ["state"])
    return found.where("__event").select(*events.columns, F.col("__prev_state").alias("state"))


def merge_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Join periods of a key that overlap or touch; ``end`` is the first day after the period.

    Returns ``key``, ``period_no`` (1, 2, ... by date), ``start``, ``end``,
    ``starts`` (distinct first days that were joined) and ``gap_days`` since
    the end of the key's previous period, NULL for the first one.
    """
    by_start = Window.partitionBy(key).orderBy(start)
    spans = gathered(periods, key, start).groupBy(key, start).agg(F.max(end).alias(end))
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col(start), 0).otherwise(1)
    numbered = spans.withColumn("__opens", opens).withColumn("period_no", F.sum("__opens").over(by_start).cast("int"))
    merged = numbered.groupBy(key, "period_no").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count(F.lit(1)).alias("starts"))
    before = F.lag(end).over(Window.partitionBy(key).orderBy("period_no"))
    return merged.withColumn("gap_days", F.datediff(start, before))


def daily_coverage(periods: DataFrame, days: DataFrame, start: str, end: str) -> DataFrame:
    """For each row of ``days`` (column ``day``) the periods that cover it, start on it and end on it.

    Starts and ends are counted per day before anything is put in order, so
    the running sum is over one row per day, however many periods there are.
    """
    changes = periods.select(F.inline(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("started"), F.lit(0).alias("stopped"), F.lit(False).alias("asked")),
        F.struct(F.col(end).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("stopped"), F.lit(False).alias("asked")))))
    asked = days.select("day", F.lit(0).alias("started"), F.lit(0).alias("stopped"), F.lit(True).alias("asked"))
    per_day = changes.unionByName(asked).groupBy("day").agg(
        F.sum("started").alias("started"), F.sum("stopped").alias("stopped"), F.max("asked").alias("asked"))
    running = F.sum(F.col("started") - F.col("stopped")).over(Window.orderBy("day"))
    return per_day.withColumn("covering", running).where("asked").select("day", "covering", "started", "stopped")
