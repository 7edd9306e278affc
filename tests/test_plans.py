"""Physical plans: columns pruned at the scan, filters pushed down, no Python rows in reports."""

from __future__ import annotations

import pytest

from subscriber_lake.plans import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["most_profitable_country", "popular_plan_per_country", "household_fee_potential",
                                  "viewing_by_segment", "account_country_profit", "revenue_by_payment_month"])
def test_reports_stay_in_the_jvm(spark, sf_small, name):
    plan = executed(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, sf_small):
    plan = executed(jobs.most_profitable_country(spark, sf_small))
    fact_scan = [line for line in plan.splitlines() if "sales_fact" in line and "FileScan" in line]
    assert fact_scan and all("movies_watched" not in line for line in fact_scan)


def test_country_totals_use_no_window(spark, sf_small):
    plan = executed(jobs.account_country_profit(spark, sf_small))
    assert "Window" not in plan


def test_bronze_load_scans_and_shuffles_once(spark, sf_small):
    from subscriber_lake.plans import layers
    from subscriber_lake.sources.tables import read_table

    plan = executed(layers.load_bronze(None, read_table(spark, sf_small, "subscriber_feed")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan
