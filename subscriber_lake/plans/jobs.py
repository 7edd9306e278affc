"""Runnable jobs: each takes a session and the folder holding the warehouse tables.

A job reads the tables it needs from ``folder`` (Parquet, one file or folder
per table, named after the table), runs one plan of this library and returns
the result as a DataFrame.  Jobs that write tables do so under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from subscriber_lake import constants
from subscriber_lake.constants import MAX_PLAUSIBLE_AGE
from subscriber_lake.plans import (
    analytics, delivered_users, deliveries, delivery_drift as drift, feed_audit, history, models, payments, plan_paths,
    reports, warehouse_audit,
)
from subscriber_lake.functions.calendar import calendar_dim
from subscriber_lake.operators import dependencies
from subscriber_lake.plans.layers import bronze_fields, set_aside, star_rows
from subscriber_lake.plans.refresh import WarehouseState, incremental_refresh, load_steps, refresh
from subscriber_lake.session import new_run_dir
from subscriber_lake.sources.store import WarehouseStore
from subscriber_lake.sources.tables import read_table


def _gold(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "sales_fact"), read_table(spark, folder, "account_dim"),
            read_table(spark, folder, "plan_dim"), read_table(spark, folder, "device_dim"))


def most_profitable_country(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.most_profitable_country(fact, account, plan)


def country_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.country_profit_ranking(fact, account, plan)


def popular_plan_per_country(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.popular_plan_per_country(fact, account, plan)


def plan_rank_per_country(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.plan_rank_per_country(fact, account, plan)


def household_fee_potential(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.household_fee_potential(fact, account, plan, min_households=1)


def household_fee_potential_labelled(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.household_fee_potential(fact, account, plan, min_households=2)


def household_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.household_revenue_by_country(fact, account, plan)


def account_country_profit(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.account_country_profit(fact, account, plan)


def viewing_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, _, device = _gold(spark, folder)
    return reports.viewing_by_segment(fact, account, device)


def revenue_by_payment_month(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, _ = _gold(spark, folder)
    return reports.revenue_by_payment_month(fact, account, plan)


def payment_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and plan revenue by weekday of the last payment."""
    fact, _, plan, _ = _gold(spark, folder)
    return reports.payment_weekday_profile(fact, plan)


def gold_star_view(spark: SparkSession, folder: str) -> DataFrame:
    fact, account, plan, device = _gold(spark, folder)
    return reports.gold_star_view(fact, account, plan, device)


# ---------------------------------------------------------------- layer loads

def _given_state(spark: SparkSession, folder: str):
    t = {n: read_table(spark, folder, n) for n in
         ("subscriber_silver", "account_dim", "device_dim", "plan_dim", "sales_fact")}
    return WarehouseState(t["subscriber_silver"], t["account_dim"], t["device_dim"], t["plan_dim"],
                          t["sales_fact"], None)


def _run_steps(spark: SparkSession, folder: str, job: str, upto: str, max_age: int | None = None):
    store = WarehouseStore(spark, new_run_dir(spark, job))
    feed = read_table(spark, folder, "subscriber_feed")
    return load_steps(store, store.new_version_dir(), feed, _given_state(spark, folder), max_age, upto)


def bronze_upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every delivered line into an empty bronze table; the last line per user wins."""
    return bronze_fields(_run_steps(spark, folder, "bronze_upsert_load", "bronze")["bronze"])


def silver_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type bronze and merge it into silver on user_id."""
    return _run_steps(spark, folder, "silver_merge_load", "subscriber_silver")["subscriber_silver"]


def silver_merge_load_max_age(spark: SparkSession, folder: str) -> DataFrame:
    """The silver merge leaving out source subscribers older than 110."""
    return _run_steps(spark, folder, "silver_merge_load_max_age", "subscriber_silver",
                      MAX_PLAUSIBLE_AGE)["subscriber_silver"]


def silver_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """The silver merge with lines that cannot be loaded set aside, with their reasons, in a quarantine table."""
    store = WarehouseStore(spark, new_run_dir(spark, "silver_quarantine_load"))
    vdir = store.new_version_dir()
    good, bad = set_aside(_feed(spark, folder))
    store.write(vdir, "quarantine", bad)
    return load_steps(store, vdir, good, _given_state(spark, folder), target="subscriber_silver")["subscriber_silver"]


def calendar_dim_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar dimension and return it with the number of fact rows paid last on each day."""
    store = WarehouseStore(spark, new_run_dir(spark, "calendar_dim_build"))
    calendar = store.write(store.new_version_dir(), "calendar_dim", calendar_dim(spark))
    return reports.calendar_usage(calendar, read_table(spark, folder, "sales_fact"))


def account_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge refreshed silver attributes into the account dimension (type 1)."""
    return _run_steps(spark, folder, "account_dim_merge", "account_dim")["account_dim"]


def device_dim_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Add device names of refreshed silver that the device dimension lacks."""
    return _run_steps(spark, folder, "device_dim_extend", "device_dim")["device_dim"]


def plan_dim_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Add plans of refreshed silver that the subscription dimension lacks."""
    return _run_steps(spark, folder, "plan_dim_extend", "plan_dim")["plan_dim"]


def sales_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve plan and device ids for refreshed silver and merge into the fact table."""
    return _run_steps(spark, folder, "sales_fact_merge", "sales_fact")["sales_fact"]


def _full_refresh(spark: SparkSession, folder: str, job: str):
    store = WarehouseStore(spark, new_run_dir(spark, job))
    feed = read_table(spark, folder, "subscriber_feed")
    return refresh(spark, store, feed, _given_state(spark, folder))


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load, check and publish it, and return the fact table read through its dimensions."""
    return _full_refresh(spark, folder, "warehouse_full_refresh").star_rows()


def most_profitable_country_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from the feed, then report the most profitable country."""
    s = _full_refresh(spark, folder, "most_profitable_country_after_refresh").state
    return reports.most_profitable_country(s.fact, s.account, s.plan)


def viewing_by_segment_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from the feed, then report viewing per country, gender and device."""
    s = _full_refresh(spark, folder, "viewing_by_segment_after_refresh").state
    return reports.viewing_by_segment(s.fact, s.account, s.device)


# ---------------------------------------------------------------- feed audits

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriber_feed")


def feed_field_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Type the dates and duration of every delivered line, failing on unparsable text."""
    return feed_audit.feed_field_typing(_feed(spark, folder))


def feed_device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Device dimension id of every delivered line's device name."""
    return feed_audit.feed_device_lookup(_feed(spark, folder), read_table(spark, folder, "device_dim"))


def plan_id_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed plan id of every silver subscriber's (type, price)."""
    return feed_audit.plan_id_mapping(read_table(spark, folder, "subscriber_silver"))


def silver_change_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which subscribers the coming silver merge updates, inserts or leaves untouched."""
    return feed_audit.silver_change_classes(read_table(spark, folder, "subscriber_silver"), _feed(spark, folder))


def bronze_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as it stood on 2024-01-01 00:00 UTC, rebuilt from the deliveries received by then."""
    return feed_audit.bronze_state_as_of(_feed(spark, folder), dt.datetime(2024, 1, 1))


def feed_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the delivered lines that break a load rule, with their reasons."""
    bad = feed_audit.feed_line_validation(_feed(spark, folder), read_table(spark, folder, "plan_dim"),
                                          read_table(spark, folder, "device_dim"))
    path = f"{new_run_dir(spark, 'feed_line_validation')}/quarantine"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def feed_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines stored more than once with identical content."""
    return feed_audit.feed_duplicate_lines(_feed(spark, folder))


def delivery_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file delivery with lateness, repeat number and counts."""
    return feed_audit.delivery_file_summary(_feed(spark, folder))


def new_plan_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Silver plan triples the subscription dimension lacks (NULL parts never match)."""
    return feed_audit.new_plan_candidates(read_table(spark, folder, "subscriber_silver"),
                                          read_table(spark, folder, "plan_dim"))


def new_device_candidates_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Feed device names outside the device dimension, by NULL-aware NOT IN."""
    return feed_audit.new_device_candidates_not_in(_feed(spark, folder), read_table(spark, folder, "device_dim"))


def distinct_plan_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivered plan descriptions with their line counts."""
    return feed_audit.distinct_plan_members(_feed(spark, folder))


def text_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings differing only in case or outer blanks, with line counts."""
    return feed_audit.text_variant_groups(_feed(spark, folder))


def plan_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How each plan type's subscribers spread over monthly prices."""
    return feed_audit.plan_price_spread(read_table(spark, folder, "subscriber_silver"))


def join_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, revenue and viewing by join-month cohort and country."""
    return feed_audit.join_cohort_summary(read_table(spark, folder, "subscriber_silver"))


def feed_top_resent_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty users delivered on the most feed lines."""
    return feed_audit.feed_top_resent_users(_feed(spark, folder))


def stale_subscriber_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze with each user's newest line by business date; return the users that this repairs."""
    store = WarehouseStore(spark, new_run_dir(spark, "stale_subscriber_repair"))
    repaired = deliveries.newest_by_business_date(_feed(spark, folder))
    return deliveries.stale_subscribers(store.write(store.new_version_dir(), "bronze", repaired))


def delivery_recall_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and monthly revenue that withdrawing each delivery would change."""
    return deliveries.delivery_recall_impact(_feed(spark, folder), read_table(spark, folder, "subscriber_silver"))


def monthly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's monthly revenue from month to month, explained by its causes."""
    return deliveries.monthly_revenue_bridge(_feed(spark, folder), read_table(spark, folder, "subscriber_silver"))


# ---------------------------------------------------------------- payments

def payment_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Write the payment history: every known payment with the plan price valid when it was made."""
    store = WarehouseStore(spark, new_run_dir(spark, "payment_price_as_of"))
    prices = payments.payment_prices(_feed(spark, folder), read_table(spark, folder, "subscriber_silver"))
    return store.write(store.new_version_dir(), "payment_history", prices)


def paid_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's unbroken paid periods and the gaps between them."""
    return payments.paid_periods(_feed(spark, folder), read_table(spark, folder, "subscriber_silver"))


def paying_subscribers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers who were paid up on each calendar day, and those who started or stopped."""
    return payments.paying_subscribers_per_day(paid_periods(spark, folder), calendar_dim(spark))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each join-month cohort still subscribed after each number of months."""
    return payments.retention_curve(_feed(spark, folder), read_table(spark, folder, "subscriber_silver"),
                                    paid_periods(spark, folder))


# ---------------------------------------------------------------- warehouse audits

def gold_checks_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 gold column rules exactly as configured."""
    fact, account, plan, device = _gold(spark, folder)
    return warehouse_audit.gold_checks(account, device, plan, fact, intended=False)


def gold_checks_intended(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 gold column rules as intended (age cap, distinct plan and device counts)."""
    fact, account, plan, device = _gold(spark, folder)
    return warehouse_audit.gold_checks(account, device, plan, fact, intended=True)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL keys of the warehouse tables and of the fact merge key."""
    fact, account, plan, device = _gold(spark, folder)
    return warehouse_audit.key_checks(read_table(spark, folder, "subscriber_silver"), account, device, plan, fact)


def fact_foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references that point at no dimension row or calendar day."""
    fact, account, plan, device = _gold(spark, folder)
    return warehouse_audit.foreign_key_orphans(fact, account, plan, device)


def text_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value and over-limit count of each length-limited text column."""
    return warehouse_audit.length_profile({t: read_table(spark, folder, t) for t in constants.TEXT_LIMITS})


def gold_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table profile of every gold column."""
    fact, account, plan, device = _gold(spark, folder)
    return warehouse_audit.gold_column_profile(account, device, plan, fact)


def account_silver_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose attributes differ from their silver subscriber."""
    return warehouse_audit.account_silver_drift(read_table(spark, folder, "account_dim"),
                                                read_table(spark, folder, "subscriber_silver"))


def silver_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Silver against gold per country: subscriber counts and viewing totals."""
    fact, account, _, _ = _gold(spark, folder)
    return warehouse_audit.silver_gold_reconciliation(read_table(spark, folder, "subscriber_silver"), fact, account)


# ---------------------------------------------------------------- histories

def attribute_switch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plan type, device and country switches between consecutive delivered lines."""
    return history.attribute_switch_counts(_feed(spark, folder))


def subscriber_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of plan, price, country and device per subscriber."""
    return history.subscriber_change_history(_feed(spark, folder))


def late_delivery_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that move a subscriber's last payment date backwards in load order."""
    return history.late_delivery_regressions(_feed(spark, folder))


def plan_transition_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run plan type shares from observed plan-to-plan moves."""
    return history.plan_transition_steady_state(_feed(spark, folder))


# ---------------------------------------------------------------- approximate and statistical views

def approx_distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers delivered per country."""
    return analytics.approx_distinct_users_by_country(_feed(spark, folder))


def distinct_users_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch per delivery; from these, estimate the distinct subscribers of every span of months."""
    path = f"{new_run_dir(spark, 'distinct_users_any_period')}/delivery_sketches"
    delivered_users.delivery_sketches(_feed(spark, folder)).write.parquet(path)
    return delivered_users.distinct_users_by_period(spark.read.parquet(path))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Store quantile sketches per delivery; from these, compare each delivery with all earlier ones."""
    path = f"{new_run_dir(spark, 'delivery_drift')}/delivery_summaries"
    drift.delivery_summaries(_feed(spark, folder)).write.parquet(path)
    return drift.delivery_drift(spark.read.parquet(path))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the cleaned subscribers determine others in at least 99 percent of the rows."""
    return dependencies.column_dependencies(read_table(spark, folder, "subscriber_silver"))


def common_plan_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of plan types that at least one percent of the subscribers move through."""
    return plan_paths.common_paths(plan_paths.plan_lines(
        _feed(spark, folder), read_table(spark, folder, "subscriber_silver")))


def approx_viewing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of viewing per country among current subscribers."""
    return analytics.approx_viewing_quantiles(read_table(spark, folder, "subscriber_silver"))


def approx_resent_user_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers holding at least one percent of all feed lines, with estimated counts."""
    return analytics.approx_resent_user_heavy_hitters(_feed(spark, folder))


def stratified_subscriber_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of current subscribers within each country."""
    silver = read_table(spark, folder, "subscriber_silver")
    return analytics.stratified_sample(silver, "country", 0.01, seed=20240101, id_cols=["user_id"])


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's deliveries in order on top of the given tables; return the final fact rows.

    Every layer's changes are written per delivery, with a record of each
    applied delivery from which a restart resumes.
    """
    store = WarehouseStore(spark, new_run_dir(spark, "warehouse_incremental_refresh"))
    result = incremental_refresh(spark, store, _feed(spark, folder), _given_state(spark, folder))
    if result is None:
        s = _given_state(spark, folder)
        return star_rows(s.fact, s.account, s.plan, s.device)
    return result.star_rows()


# ---------------------------------------------------------------- models

def viewer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing segments of current subscribers by k-means."""
    return models.viewer_segments(read_table(spark, folder, "subscriber_silver"))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's risk of not paying again."""
    return models.churn_risk(read_table(spark, folder, "subscriber_silver"), _feed(spark, folder))


def revenue_forecast_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's plan revenue per country from the delivered payment history."""
    return models.revenue_forecast(_feed(spark, folder))
