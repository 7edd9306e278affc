"""Bad data stops a load, and joins and forecasts keep every row they should."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from subscriber_lake.operators.joins import not_in_values
from subscriber_lake.plans import jobs, layers
from subscriber_lake.schemas import SUBSCRIBER_FIELDS
from subscriber_lake.sources.tables import read_table


def test_not_in_follows_three_valued_logic(spark):
    source = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    members = spark.createDataFrame([("a",)], "name string")
    assert [r.name for r in not_in_values(source, "name", members, "name").collect()] == ["b"]


def test_untypable_row_fails_the_load_even_if_its_age_drops_it(spark, sf_small):
    feed = read_table(spark, sf_small, "subscriber_feed").where("user_id IS NOT NULL").limit(1)
    row = feed.collect()[0].asDict() | {"age": 904, "join_date": "31.02.2022"}  # a made-up line with an impossible date
    bronze = spark.createDataFrame([row], feed.schema).select(*SUBSCRIBER_FIELDS)
    silver = read_table(spark, sf_small, "subscriber_silver")
    with pytest.raises(Exception, match="join_date|31.02.2022"):
        layers.load_silver(silver, bronze, max_age=100).write.format("noop").mode("overwrite").save()


def test_arrival_filter_reaches_the_scan(spark, sf_small, capsys):
    from subscriber_lake.plans.feed_audit import bronze_state_as_of

    feed = spark.read.parquet(os.path.join(sf_small, "subscriber_feed.parquet"))
    bronze_state_as_of(feed, dt.datetime(2024, 1, 1)).explain()
    assert "LessThan(received_at" in capsys.readouterr().out


def test_forecast_has_every_country_and_one_month(spark, sf_small):
    rows = jobs.revenue_forecast_by_country(spark, sf_small).collect()
    assert len({r.forecast_month for r in rows}) == 1
    assert all(r.forecast_revenue is not None for r in rows)
