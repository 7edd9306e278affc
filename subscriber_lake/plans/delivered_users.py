"""Distinct subscribers of any set of deliveries, from one small stored sketch per delivery.

Sketches of several deliveries unite into the sketch of all their
subscribers, so a period is answered without reading the feed again, and a
delivery that is counted twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_lake import schemas
from subscriber_lake.functions.parsing import business_date

PRECISION = 14  # 2^14 registers: a standard error below 1 percent, at most 16 KB per delivery


def delivery_sketches(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per delivery that ``stored`` lacks: its id, ``business_date`` and the sketch ``users``."""
    new = feed if stored is None else feed.join(stored.select(*schemas.DELIVERY_ID), schemas.DELIVERY_ID, "left_anti")
    return new.groupBy(*schemas.DELIVERY_ID).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users")).withColumn(
        "business_date", business_date(F.col("file_name")))


def distinct_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct subscribers for every pair of a first and a last month, from the sketches alone."""
    month = F.trunc("business_date", "month")
    monthly = sketches.where("business_date IS NOT NULL").groupBy(month.alias("month")).agg(
        F.hll_union_agg("users").alias("users"))
    step = F.expr("INTERVAL 1 MONTH")
    span = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
    periods = (span.select("high", F.explode(F.sequence("low", "high", step)).alias("first_month"))
               .select("first_month", F.explode(F.sequence("first_month", "high", step)).alias("last_month")))
    months = periods.select("*", F.explode(F.sequence("first_month", "last_month", step)).alias("month"))
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return months.join(monthly, "month", "left").groupBy("first_month", "last_month").agg(
        F.coalesce(users, F.lit(0)).cast("bigint").alias("users"))


DISTINCT_USERS_ANY_PERIOD_SQL = """
WITH line AS (
  SELECT user_id, date_trunc('month', CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE)) AS month
  FROM subscriber_feed),
month AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM line)
SELECT a.month AS first_month, b.month AS last_month,
       (SELECT COUNT(DISTINCT user_id) FROM line WHERE line.month BETWEEN a.month AND b.month) AS users
FROM month a JOIN month b ON a.month <= b.month
"""
