"""Spelling groups and plan moves on a few made-up feed lines with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from subscriber_lake import schemas
from subscriber_lake.plans import feed_audit


def lines(spark, rows):
    """Feed lines from (day, line_no, user, plan type, country)."""
    data = [{**dict.fromkeys(schemas.FEED.fieldNames()), "file_name": f"incoming/2024-01-0{day}/a.csv", "line_no": n,
             "received_at": dt.datetime(2024, 1, day), "user_id": user, "subscription_type": kind, "country": country}
            for day, n, user, kind, country in rows]
    return spark.createDataFrame(data, schemas.FEED)


def test_spellings_that_differ_in_case_or_outer_blanks(spark):
    feed = lines(spark, [
        (1, 2, 1, "Basic", "España"), (1, 3, 2, "basic ", "ESPAÑA"), (1, 3, 2, "basic ", "USA"), (1, 4, 3, "Premium", None),
        (1, 5, 4, "\tBasic", "United States"), (1, 6, 5, "Ba sic", "usa ")])
    got = {(r.column_name, r.spelling, r.normalized, r.lines) for r in feed_audit.text_variant_groups(feed).collect()}
    assert got == {("subscription_type", "Basic", "basic", 1), ("subscription_type", "basic ", "basic", 2),
                   ("subscription_type", "\tBasic", "basic", 1), ("country", "España", "españa", 1),
                   ("country", "ESPAÑA", "españa", 1), ("country", "USA", "usa", 1), ("country", "usa ", "usa", 1)}
