"""Payment history on hand-made deliveries with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_lake import schemas
from subscriber_lake.plans import payments

D = dt.date


def feed_of(spark, lines):
    """Made-up feed lines: (file, line_no, received, user, price, joined, paid, duration)."""
    rows = [{"file_name": f"incoming/{f}.csv", "line_no": n, "received_at": dt.datetime.fromisoformat(at), "user_id": user,
             "monthly_revenue": price, "join_date": joined, "last_payment_date": paid, "plan_duration": duration}
            for f, n, at, user, price, joined, paid, duration in lines]
    return spark.createDataFrame([{**dict.fromkeys(schemas.FEED.fieldNames()), **r} for r in rows], schemas.FEED)


def silver_of(spark, rows):
    """Made-up subscribers: (user, price, joined, paid, months)."""
    keys = ["user_id", "monthly_revenue", "join_date", "last_payment_date", "plan_duration"]
    return spark.createDataFrame(
        [{**dict.fromkeys(schemas.SILVER.fieldNames()), **dict(zip(keys, r, strict=True))} for r in rows], schemas.SILVER)


def test_price_is_the_newest_one_known_on_the_day(spark):
    feed = feed_of(spark, [
        ("2024-01-10/a", 2, "2024-01-11", 1, 12, None, "05.01.2024", "1 Month"),
        ("2024-01-10/a", 3, "2024-01-11", 1, 13, None, "10.1.2024", "1 Month"),  # later line of the same day
        ("2024-02-01/a", 2, "2024-02-02", 1, None, None, "01.03.2024", "1 Month"),  # a missing price is the price
        ("2024-01-09/b", 2, "2024-02-20", 1, 99, None, None, "1 Month"),  # late file with an older business date
        ("2024-01-10/a", 4, "2024-01-11", 2, 10, None, "09.01.2024", "1 Month"),  # paid before any known price
        ("2024-01-10/a", 5, "2024-01-11", None, 10, None, "09.01.2024", "1 Month"),
    ])
    silver = silver_of(spark, [(1, 11, None, D(2024, 1, 9), 1), (3, 15, None, D(2020, 2, 29), 1), (4, 15, None, None, 1)])
    got = {(r.user_id, r.payment_date): (r.price, r.price_date) for r in payments.payment_prices(feed, silver).collect()}
    assert got == {
        (1, D(2024, 1, 5)): (11, None), (1, D(2024, 1, 9)): (99, D(2024, 1, 9)), (1, D(2024, 1, 10)): (13, D(2024, 1, 10)),
        (1, D(2024, 3, 1)): (None, D(2024, 2, 1)), (2, D(2024, 1, 9)): (None, None), (3, D(2020, 2, 29)): (15, None)}


def test_periods_join_when_they_touch(spark):
    feed = feed_of(spark, [
        ("2024-01-10/a", n, "2024-05-11", 1, 12, None, paid, duration) for n, (paid, duration) in enumerate([
            ("31.01.2024", "1 Month"), ("29.02.2024", "1 Month"), ("29.02.2024", "0 Month"), ("30.03.2024", "1 Year"),
            ("5.2.2024", None), (None, "1 Month")], 2)])
    silver = silver_of(spark, [(1, 1, None, D(2023, 1, 1), 12), (1, 1, None, D(2023, 3, 1), 2), (2, 1, None, D(2020, 12, 1), 3)])
    periods = payments.paid_periods(feed, silver)
    assert sorted(map(tuple, periods.collect())) == [
        (1, 1, D(2023, 1, 1), D(2024, 1, 1), 2, None), (1, 2, D(2024, 1, 31), D(2024, 3, 29), 2, 30),
        (1, 3, D(2024, 3, 30), D(2024, 4, 30), 1, 1), (2, 1, D(2020, 12, 1), D(2021, 3, 1), 1, None)]
    days = spark.createDataFrame([(D(2021, 1, 1),), (D(2021, 3, 1),), (D(2024, 3, 29),)], "id date")
    per_day = payments.paying_subscribers_per_day(periods, days)
    assert sorted(map(tuple, per_day.collect())) == [
        (D(2021, 1, 1), 1, 0, 0), (D(2021, 3, 1), 0, 0, 1), (D(2024, 3, 29), 0, 0, 1)]


def test_text_that_does_not_parse_fails(spark):
    feed = feed_of(spark, [("2024-01-10/a", 2, "2024-01-11", 1, 12, None, None, "soon")])
    with pytest.raises(Exception, match="unparsable plan_duration"):
        payments.paid_periods(feed, silver_of(spark, [])).collect()


def test_active_subscribers_count_as_at_risk(spark):
    feed = feed_of(spark, [
        ("2024-03-09/a", 2, "2024-03-10", 1, 1, "15.01.2024", "20.01.2024", "1 Month"),  # lapsed after 1 month
        ("2024-03-09/a", 3, "2024-03-10", 2, 1, "1.1.2024", "20.02.2024", "1 Month"),  # active on 10 March: 2 months
        ("2024-03-09/a", 4, "2024-03-10", 3, 1, "1.1.2024", "10.02.2024", "1 Month"),  # ends that day: lapsed
        ("2024-03-09/a", 5, "2024-03-10", 4, 1, "1.5.2024", "10.02.2024", "1 Month"),  # joined after its end
        ("2024-03-09/a", 6, "2024-03-10", 5, 1, None, "10.02.2024", "1 Month"),
    ])
    silver = silver_of(spark, [(2, 1, D(2020, 1, 1), None, None), (6, 1, D(2024, 1, 1), D(2024, 1, 1), 1),
                               (5, 1, D(2024, 1, 1), None, None)])
    periods = payments.paid_periods(feed, silver)
    got = payments.retention_curve(feed, silver, periods).orderBy("months").collect()
    assert [tuple(r)[:5] for r in got] == [(D(2024, 1, 1), 1, 4, 2, 0), (D(2024, 1, 1), 2, 2, 1, 1)]
    assert [r.survival for r in got] == pytest.approx([0.5, 0.25])
    none = feed.where(F.lit(False))
    assert payments.retention_curve(none, silver, payments.paid_periods(none, silver)).count() == 0
