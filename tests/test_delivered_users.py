"""Distinct subscribers from stored sketches against exact counts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_result
from subscriber_lake.plans import delivered_users, jobs
from subscriber_lake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_every_period_is_within_five_percent(spark, folder, request):
    folder = request.getfixturevalue(folder)
    exact = duckdb_result(folder, delivered_users.DISTINCT_USERS_ANY_PERIOD_SQL)
    exact = {(str(a)[:10], str(b)[:10]): n for a, b, n in exact.itertuples(index=False)}
    got = {(str(r.first_month), str(r.last_month)): r.users for r in jobs.distinct_users_any_period(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for period, users in got.items():
        assert abs(users - exact[period]) <= 0.05 * exact[period]


def test_a_later_run_adds_only_new_deliveries(spark, sf_small):
    feed = read_table(spark, sf_small, "subscriber_feed")
    cut = F.lit(feed.agg(F.percentile_approx("received_at", 0.5)).first()[0])
    path = f"{tempfile.mkdtemp(prefix='run-')}/sketches"
    delivered_users.delivery_sketches(feed.where(F.col("received_at") <= cut)).write.parquet(path)
    new = delivered_users.delivery_sketches(feed, spark.read.parquet(path))
    assert new.where(F.col("received_at") <= cut).count() == 0
    new.write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == feed.select("file_name", "received_at").distinct().count()
    whole = delivered_users.distinct_users_by_period(delivered_users.delivery_sketches(feed))
    assert sorted(map(tuple, delivered_users.distinct_users_by_period(stored).collect())) == sorted(map(tuple, whole.collect()))


def test_months_without_deliveries_and_an_empty_feed(spark):
    """Made-up deliveries in March and May."""
    feed = spark.sql("""SELECT concat('incoming/2024-0', m, '-10/a.csv') AS file_name, TIMESTAMP '2024-06-01' AS received_at,
                        u AS user_id FROM VALUES (3, 1L), (3, 2L), (3, 2L), (5, 2L), (5, NULL) AS t(m, u)""")
    rows = delivered_users.distinct_users_by_period(delivered_users.delivery_sketches(feed)).collect()
    assert {(r.first_month.month, r.last_month.month): r.users for r in rows} == {
        (3, 3): 2, (3, 4): 2, (3, 5): 2, (4, 4): 0, (4, 5): 1, (5, 5): 1}
    empty = delivered_users.delivery_sketches(feed.limit(0))
    assert delivered_users.distinct_users_by_period(empty).count() == 0
