"""Aggregates over whole tables take tasks of even size, whatever the files' splits hold."""

from __future__ import annotations

import datetime as dt

from subscriber_lake import schemas
from subscriber_lake.operators.merge import replace_merge, without_overtaken
from subscriber_lake.plans import deliveries, feed_audit, layers, payments


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_classes_gather_lines_before_keeping_the_last(spark):
    feed, silver = spark.createDataFrame([], schemas.FEED), spark.createDataFrame([], schemas.SILVER)
    assert "REBALANCE_PARTITIONS_BY_COL" in planned(feed_audit.silver_change_classes(silver, feed))


def test_duplicate_lines_meet_before_they_are_counted(spark):
    plan = planned(feed_audit.feed_duplicate_lines(spark.createDataFrame([], schemas.FEED)))
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_COL" in plan


def test_repair_gathers_lines_before_keeping_the_newest(spark):
    newest = deliveries.newest_by_business_date(spark.createDataFrame([], schemas.FEED))
    assert "REBALANCE_PARTITIONS_BY_COL" in planned(newest)


def test_paid_periods_gather_payments_before_joining_them(spark):
    feed, silver = spark.createDataFrame([], schemas.FEED), spark.createDataFrame([], schemas.SILVER)
    assert "REBALANCE_PARTITIONS_BY_COL" in planned(payments.paid_periods(feed, silver))


def test_bronze_load_deals_lines_out_before_it_aggregates_them(spark):
    plan = planned(layers.load_bronze(None, spark.createDataFrame([], schemas.FEED)))
    assert plan.index("partial_max_by") < plan.index("Exchange hashpartitioning")  # the plan's last step comes first


def test_a_key_on_most_rows_leaves_few_to_shuffle(spark):
    rows = spark.range(50_000, numPartitions=2).selectExpr("if(id % 10 = 0, null, id % 2) AS key", "id AS n")
    left = [tuple(r) for r in without_overtaken(rows, "key", ["n"]).where("key IS NOT NULL").collect()]
    assert {(0, 49_998), (1, 49_999)} <= set(left) and len(left) == 4
    assert without_overtaken(rows, "key", ["n"]).where("key IS NULL").count() == 5_000


def test_delivered_lines_are_dealt_out_before_they_are_aggregated(spark):
    plan = planned(layers.delivered_lines(spark.createDataFrame([], schemas.FEED)))
    assert plan.index("partial_max_by") < plan.index("Exchange hashpartitioning")  # the plan's last step comes first


def test_only_the_last_delivered_line_of_a_user_is_marked(spark):
    """Made-up lines: user 1 comes in three deliveries, twice in the last; an older file of user 2 comes late; lines without a user all count as last."""
    lines = [("b", 1, 1, 1), ("a", 1, 2, 1), ("b", 1, 2, 1), ("b", 2, 2, 1), ("a", 3, 1, 2), ("0", 5, 2, 2), ("a", 1, 1, None), ("b", 3, 2, None)]
    feed = spark.createDataFrame(
        [{**dict.fromkeys(schemas.FEED.fieldNames()), "file_name": name, "line_no": number, "user_id": user,
          "received_at": dt.datetime(2024, 1, day)} for name, number, day, user in lines], schemas.FEED)
    marked = layers.mark_last_lines(layers.delivered_lines(feed)).collect()
    assert len(marked) == 7
    assert {(r.file_name, r.line_no, r.user_id) for r in marked if r.is_last} == {
        ("b", 2, 1), ("0", 5, 2), ("a", 1, None), ("b", 3, None)}


def test_merges_do_not_broadcast_the_subscribers(spark):
    silver, fact = spark.createDataFrame([], schemas.SILVER), spark.createDataFrame([], schemas.FACT)
    source = fact.drop("id")
    for merged in (replace_merge(silver, silver, "user_id"), layers.load_sales_fact(fact, source)):
        assert "SortMergeJoin" in planned(merged) and "BroadcastHashJoin [account_id" not in planned(merged)
