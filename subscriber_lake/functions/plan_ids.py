"""The fixed (type, price) -> plan id mapping, as a column and a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from subscriber_lake import constants


def fixed_plan_id(subscription_type: Column, monthly_revenue: Column) -> Column:
    """Plan id for an exact (type, revenue) pair; NULL for any other pair.

    Built as one CASE expression, so it stays inside whole-stage codegen.
    The duration is not part of the key.
    """
    expr = None
    for (ptype, revenue), pid in constants.FIXED_PLAN_IDS.items():
        cond = (subscription_type == F.lit(ptype)) & (monthly_revenue == F.lit(revenue))
        expr = F.when(cond, F.lit(pid)) if expr is None else expr.when(cond, F.lit(pid))
    return expr.otherwise(F.lit(None)).cast("bigint")


def register_sql_functions(spark: SparkSession, device_table: str | None = None) -> None:
    """Register ``map_subscription_to_id(type, revenue)`` and, given a device table, ``map_device_to_id(name)``.

    ``map_device_to_id`` returns the smallest id of the device table's rows
    with exactly that name (NULL when none); Spark decorrelates the scalar
    subquery into a join, so it is not evaluated row by row.
    """
    branches = " ".join(
        f"WHEN subscription_type = '{t}' AND monthly_revenue = {r} THEN {pid}"
        for (t, r), pid in constants.FIXED_PLAN_IDS.items()
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION map_subscription_to_id("
        "subscription_type STRING, monthly_revenue INT) RETURNS BIGINT "
        f"RETURN CASE {branches} ELSE NULL END"
    )
    if device_table:
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION map_device_to_id(device_name STRING) RETURNS BIGINT "
            f"RETURN (SELECT MIN(id) FROM {device_table} WHERE device = device_name)"
        )
