"""Typing of feed text, the calendar and the fixed plan ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_lake.functions.calendar import calendar_dim
from subscriber_lake.functions.parsing import business_date, parse_dotted_date, parse_plan_duration, utc_date
from subscriber_lake.functions.plan_ids import fixed_plan_id, register_sql_functions


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("1.7.2022", dt.date(2022, 7, 1)), ("01.07.2022", dt.date(2022, 7, 1)),
    ("29.02.2024", dt.date(2024, 2, 29)), (None, None)])
def test_dotted_dates(spark, text, expected):
    assert one(spark, parse_dotted_date, text) == expected


@pytest.mark.parametrize("text", ["31.02.2022", "15.01.22", "15-01-2022", " 1.7.2022", "1.7.20222"])
def test_bad_dotted_dates_fail(spark, text):
    with pytest.raises(Exception, match="unparsable"):
        one(spark, parse_dotted_date, text)


@pytest.mark.parametrize("text,expected", [
    ("1 Month", 1), ("1 Year", 1), ("12 Months", 12), ("12", 12),
    ("1 Month (promotional rate carried over)", 1), (None, None)])
def test_plan_duration(spark, text, expected):
    assert one(spark, parse_plan_duration, text) == expected


@pytest.mark.parametrize("text", ["Month", " 1 Month", "one"])
def test_bad_plan_duration_fails(spark, text):
    with pytest.raises(Exception, match="unparsable plan_duration"):
        one(spark, parse_plan_duration, text)


def test_calendar(spark):
    cal = calendar_dim(spark)
    assert cal.count() == 1461
    assert cal.where("is_weekend").count() == 418
    row = cal.where(F.col("id") == F.lit(dt.date(2021, 1, 3))).first()
    assert (row.weekday, row.is_weekend) == (7, True)
    assert row.day_of_week_name == "Sunday   " and row.month_name == "January  "
    assert cal.agg(F.countDistinct("id")).first()[0] == 1461


def test_fixed_plan_ids(spark):
    df = spark.createDataFrame(
        [("Basic", 10), ("Standard", 15), ("Premium", 11), ("Basic", 16), ("basic", 10), (None, 10), ("Premium ", 14)],
        "t string, r int")
    got = [r.x for r in df.select(fixed_plan_id(F.col("t"), F.col("r")).alias("x")).collect()]
    assert got == [13, 2, 17, None, None, None, None]
    register_sql_functions(spark)
    assert spark.sql("SELECT map_subscription_to_id('Premium', 14) AS x").first().x == 7


def test_business_date_and_utc_date(spark):
    df = spark.createDataFrame([("incoming/2023-08-15/subscribers_000_1.csv", dt.datetime(2023, 8, 16, 23, 59))],
                               "f string, t timestamp")
    row = df.select(business_date(F.col("f")).alias("b"), utc_date(F.col("t")).alias("u")).first()
    assert row.b == dt.date(2023, 8, 15) and row.u == dt.date(2023, 8, 16)
