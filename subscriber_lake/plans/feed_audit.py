"""Audits of the delivered feed: typing, lookups, validation, duplicates, deliveries, variants.

All of these read the feed once, reduce it with partial aggregates before
any shuffle, and leave it to Spark which dimensions are small enough to broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake import constants, schemas
from subscriber_lake.functions.calendar import in_calendar
from subscriber_lake.functions.parsing import (
    business_date, length_after_rtrim, parse_dotted_date, parse_plan_duration, try_dotted_date,
    try_plan_duration, utc_date,
)
from subscriber_lake.functions.plan_ids import fixed_plan_id
from subscriber_lake.operators.joins import (
    anti_join_outer_test, lookup_id, not_in_values,
)
from subscriber_lake.operators.merge import gathered, latest_per_key
from subscriber_lake.operators.ranking import rank_all
from subscriber_lake.plans import layers

_FIELDS = ", ".join(schemas.SUBSCRIBER_FIELDS)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line: copies (equal in file, line and arrival) collapse."""
    return feed.dropDuplicates(schemas.LINE_ID)


def feed_field_typing(feed: DataFrame) -> DataFrame:
    """Dates and duration of every line typed; unparsable text fails the job."""
    return distinct_lines(feed).select(
        *schemas.LINE_ID,
        parse_dotted_date(F.col("join_date"), "join_date").alias("join_date"),
        parse_dotted_date(F.col("last_payment_date"), "last_payment_date").alias("last_payment_date"),
        parse_plan_duration(F.col("plan_duration")).alias("plan_duration"))


FEED_FIELD_TYPING_SQL = """
SELECT DISTINCT file_name, line_no, received_at,
       CAST(strptime(join_date, '%d.%m.%Y') AS DATE) AS join_date,
       CAST(strptime(last_payment_date, '%d.%m.%Y') AS DATE) AS last_payment_date,
       CAST(split_part(plan_duration, ' ', 1) AS INTEGER) AS plan_duration
FROM subscriber_feed
"""


def feed_device_lookup(feed: DataFrame, device: DataFrame) -> DataFrame:
    """Device dimension id of each line's device name, NULL when unknown or NULL."""
    lines = distinct_lines(feed).select(*schemas.LINE_ID, "device")
    return lookup_id(lines, device, ["device"], out_col="device_id")


FEED_DEVICE_LOOKUP_SQL = """
SELECT l.file_name, l.line_no, l.received_at, l.device, d.device_id
FROM (SELECT DISTINCT file_name, line_no, received_at, device FROM subscriber_feed) l
LEFT JOIN (SELECT device, MIN(id) AS device_id FROM device_dim GROUP BY device) d ON l.device = d.device
"""


def plan_id_mapping(silver: DataFrame) -> DataFrame:
    """Each subscriber's fixed plan id from exact (type, price); NULL for other pairs."""
    return silver.select("user_id", "subscription_type", "monthly_revenue",
                         fixed_plan_id(F.col("subscription_type"), F.col("monthly_revenue")).alias("plan_id"))


PLAN_ID_MAPPING_SQL = "SELECT user_id, subscription_type, monthly_revenue, CAST(CASE " + " ".join(
    f"WHEN subscription_type = '{t}' AND monthly_revenue = {r} THEN {pid}"
    for (t, r), pid in constants.FIXED_PLAN_IDS.items()) + " END AS BIGINT) AS plan_id FROM subscriber_silver"


def typed_source(feed: DataFrame) -> DataFrame:
    """Bronze from the whole feed (NULL-id lines left out), typed as silver."""
    latest = latest_per_key(gathered(layers.feed_lines(feed), "user_id"), "user_id", schemas.LOAD_ORDER)
    return layers.type_subscribers(layers.bronze_fields(latest))


def silver_change_classes(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Per subscriber: updated, inserted or untouched by the coming merge, and whether values change."""
    src = typed_source(feed)
    value_cols = [c for c in layers.SILVER_COLUMNS if c != "user_id"]
    s = silver.select("user_id", F.lit(True).alias("__in_t"), *[F.col(c).alias(f"t_{c}") for c in value_cols])
    n = src.select("user_id", F.lit(True).alias("__in_s"), *[F.col(c).alias(f"s_{c}") for c in value_cols])
    j = s.join(n, "user_id", "full_outer")
    same = None
    for c in value_cols:
        eq = F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
        same = eq if same is None else same & eq
    in_t, in_s = F.col("__in_t").isNotNull(), F.col("__in_s").isNotNull()
    cls = F.when(in_t & in_s, "updated").when(in_s, "inserted").otherwise("untouched")
    return j.select("user_id", cls.alias("change_class"), F.when(in_t & in_s, ~same).alias("changed"))


SILVER_CHANGE_CLASSES_SQL = f"""
WITH src AS (SELECT * FROM ({layers.TYPED_SOURCE_SQL}) WHERE user_id IS NOT NULL)
SELECT COALESCE(t.user_id, s.user_id) AS user_id,
       CASE WHEN t.user_id IS NOT NULL AND s.user_id IS NOT NULL THEN 'updated'
            WHEN s.user_id IS NOT NULL THEN 'inserted' ELSE 'untouched' END AS change_class,
       CASE WHEN t.user_id IS NOT NULL AND s.user_id IS NOT NULL THEN NOT (
            t.subscription_type IS NOT DISTINCT FROM s.subscription_type
        AND t.monthly_revenue IS NOT DISTINCT FROM s.monthly_revenue
        AND t.join_date IS NOT DISTINCT FROM s.join_date
        AND t.last_payment_date IS NOT DISTINCT FROM s.last_payment_date
        AND t.country IS NOT DISTINCT FROM s.country AND t.age IS NOT DISTINCT FROM s.age
        AND t.gender IS NOT DISTINCT FROM s.gender AND t.device IS NOT DISTINCT FROM s.device
        AND t.plan_duration IS NOT DISTINCT FROM s.plan_duration
        AND t.active_profiles IS NOT DISTINCT FROM s.active_profiles
        AND t.household_profile_ind IS NOT DISTINCT FROM s.household_profile_ind
        AND t.movies_watched IS NOT DISTINCT FROM s.movies_watched
        AND t.series_watched IS NOT DISTINCT FROM s.series_watched) END AS changed
FROM subscriber_silver t FULL OUTER JOIN src s ON t.user_id = s.user_id
"""


def bronze_state_as_of(feed: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Bronze as it stood at ``as_of`` (UTC): last line per user among lines received before it."""
    cutoff = int(as_of.replace(tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)
    before = feed.where(F.col("received_at") < F.timestamp_micros(F.lit(cutoff)))
    latest = latest_per_key(gathered(layers.feed_lines(before), "user_id"), "user_id", schemas.LOAD_ORDER)
    return latest.select(*schemas.SUBSCRIBER_FIELDS)


BRONZE_STATE_AS_OF_SQL = f"""
SELECT {_FIELDS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM subscriber_feed
  WHERE user_id IS NOT NULL AND received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
WHERE rn = 1
"""


def feed_line_validation(feed: DataFrame, plan: DataFrame, device: DataFrame) -> DataFrame:
    """Lines breaking a load rule, with the sorted codes of every rule they break.

    Rules are evaluated row by row before any shuffle; only the failing lines
    are then reduced to one row per line (copies are identical).
    """
    lines = feed
    plans = plan.select(F.col("subscription_type").alias("__pt"), F.col("revenue").alias("__pr")).distinct()
    plans = plans.withColumn("__plan_ok", F.lit(True))
    devices = device.select(F.col("device").alias("__dn")).distinct().withColumn("__device_ok", F.lit(True))
    j = (lines.join(plans, (lines["subscription_type"] == plans["__pt"])
                    & (lines["monthly_revenue"] == plans["__pr"]), "left")
         .join(devices, lines["device"] == devices["__dn"], "left"))
    pay = try_dotted_date(F.col("last_payment_date"))
    limits = constants.TEXT_LIMITS["subscriber_feed"]
    too_long = None
    for col, limit in limits.items():
        c = F.coalesce(length_after_rtrim(F.col(col)) > F.lit(limit), F.lit(False))
        too_long = c if too_long is None else too_long | c
    checks = [
        ("null_user_id", F.col("user_id").isNull()),
        ("bad_join_date", F.col("join_date").isNotNull() & try_dotted_date(F.col("join_date")).isNull()),
        ("bad_payment_date", F.col("last_payment_date").isNotNull() & pay.isNull()),
        ("payment_outside_calendar", pay.isNotNull() & ~in_calendar(pay)),
        ("bad_duration", F.col("plan_duration").isNotNull() & try_plan_duration(F.col("plan_duration")).isNull()),
        ("unknown_plan", F.col("__plan_ok").isNull()),
        ("unknown_device", F.col("__device_ok").isNull()),
        ("age_over_110", F.coalesce(F.col("age") > F.lit(constants.MAX_PLAUSIBLE_AGE), F.lit(False))),
        ("too_long", too_long),
    ]
    # Each rule is evaluated once per row; exploding the broken rules drops clean
    # rows, and only (line, rule) pairs of failing lines are shuffled.  Copies of
    # a line give the same rules, which collect_set merges.
    broken = F.explode(F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in checks])))
    pairs = j.select(*schemas.LINE_ID, broken.alias("reason"))
    return pairs.groupBy(*schemas.LINE_ID).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


_DATE_OK = "(regexp_full_match({c}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') AND try_strptime({c}, '%d.%m.%Y') IS NOT NULL)"
_TOO_LONG = " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in constants.TEXT_LIMITS["subscriber_feed"].items())

FEED_LINE_VALIDATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM subscriber_feed),
p AS (SELECT DISTINCT subscription_type AS pt, revenue AS pr FROM plan_dim),
d AS (SELECT DISTINCT device AS dn FROM device_dim),
x AS (
  SELECT file_name, line_no, received_at, list_sort(list_filter([
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN join_date IS NOT NULL AND NOT {_DATE_OK.format(c="join_date")} THEN 'bad_join_date' END,
    CASE WHEN last_payment_date IS NOT NULL AND NOT {_DATE_OK.format(c="last_payment_date")}
         THEN 'bad_payment_date' END,
    CASE WHEN {_DATE_OK.format(c="last_payment_date")}
          AND CAST(strptime(last_payment_date, '%d.%m.%Y') AS DATE) NOT BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
         THEN 'payment_outside_calendar' END,
    CASE WHEN plan_duration IS NOT NULL AND NOT regexp_matches(plan_duration, '^[0-9]+( |$)') THEN 'bad_duration' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.pt = l.subscription_type AND p.pr = l.monthly_revenue)
         THEN 'unknown_plan' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.dn = l.device) THEN 'unknown_device' END,
    CASE WHEN age > 110 THEN 'age_over_110' END,
    CASE WHEN COALESCE({_TOO_LONG}, FALSE) THEN 'too_long' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM l)
SELECT * FROM x WHERE len(reasons) > 0
"""


def feed_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Groups of feed rows identical in all columns (NULL equal to NULL) with more than one copy."""
    # Copies meet before anything is counted, as nearly every line is its own group.
    counted = feed.repartition(*schemas.LINE_ID).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*schemas.LINE_ID, "copies")


FEED_DUPLICATE_LINES_SQL = """
SELECT file_name, line_no, received_at, COUNT(*) AS copies
FROM subscriber_feed GROUP BY ALL HAVING COUNT(*) > 1
"""


def delivery_file_summary(feed: DataFrame) -> DataFrame:
    """One row per delivery (file, arrival): business date, lateness, repeat number, counts."""
    null_cells = sum(F.col(c).isNull().cast("int") for c in schemas.SUBSCRIBER_FIELDS)
    per = feed.groupBy(*schemas.DELIVERY_ID).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum(null_cells).cast("bigint").alias("null_cells"))
    bdate = business_date(F.col("file_name"))
    repeat = F.row_number().over(Window.partitionBy("file_name").orderBy("received_at"))
    return per.select(
        "file_name", "received_at", bdate.alias("business_date"), repeat.alias("delivery_no"),
        (F.datediff(utc_date(F.col("received_at")), bdate) - F.lit(1)).alias("days_late"),
        "lines", "distinct_users", "null_cells")


DELIVERY_FILE_SUMMARY_SQL = """
SELECT file_name, received_at,
       CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS business_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY received_at) AS INTEGER) AS delivery_no,
       CAST(CAST(timezone('UTC', received_at) AS DATE)
            - CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) - 1 AS INTEGER) AS days_late,
       lines, distinct_users, null_cells
FROM (SELECT file_name, received_at, COUNT(*) AS lines, COUNT(DISTINCT user_id) AS distinct_users,
             CAST(SUM((user_id IS NULL)::INT + (subscription_type IS NULL)::INT + (monthly_revenue IS NULL)::INT
                 + (join_date IS NULL)::INT + (last_payment_date IS NULL)::INT + (country IS NULL)::INT
                 + (age IS NULL)::INT + (gender IS NULL)::INT + (device IS NULL)::INT
                 + (plan_duration IS NULL)::INT + (active_profiles IS NULL)::INT
                 + (household_profile_ind IS NULL)::INT + (movies_watched IS NULL)::INT
                 + (series_watched IS NULL)::INT) AS BIGINT) AS null_cells
      FROM subscriber_feed GROUP BY file_name, received_at)
"""


def new_plan_candidates(silver: DataFrame, plan: DataFrame) -> DataFrame:
    """Distinct silver plan triples with no equal plan row; NULL parts never match."""
    triples = silver.select("subscription_type", F.col("monthly_revenue").alias("revenue"), "plan_duration")
    keys = ["subscription_type", "revenue", "plan_duration"]
    return anti_join_outer_test(triples, plan, keys).distinct()


NEW_PLAN_CANDIDATES_SQL = """
SELECT DISTINCT s.subscription_type, s.monthly_revenue AS revenue, s.plan_duration
FROM subscriber_silver s LEFT JOIN plan_dim p
  ON s.subscription_type = p.subscription_type AND s.monthly_revenue = p.revenue
 AND s.plan_duration = p.plan_duration
WHERE p.id IS NULL
"""


def new_device_candidates_not_in(feed: DataFrame, device: DataFrame) -> DataFrame:
    """Feed device names for which ``NOT IN (device_dim names)`` holds, with their line counts."""
    counted = feed.groupBy("device").agg(F.count(F.lit(1)).alias("lines"))
    return not_in_values(counted, "device", device, "device")


NEW_DEVICE_CANDIDATES_NOT_IN_SQL = """
SELECT device, COUNT(*) AS lines FROM subscriber_feed
WHERE device NOT IN (SELECT device FROM device_dim)
GROUP BY device
"""


def distinct_plan_members(feed: DataFrame) -> DataFrame:
    """Distinct delivered (type, revenue, raw duration) triples with their line counts."""
    return feed.groupBy("subscription_type", "monthly_revenue", "plan_duration").agg(
        F.count(F.lit(1)).alias("lines"))


DISTINCT_PLAN_MEMBERS_SQL = """
SELECT subscription_type, monthly_revenue, plan_duration, COUNT(*) AS lines
FROM subscriber_feed GROUP BY ALL
"""


VARIANT_COLUMNS = ["subscription_type", "country", "gender", "device"]
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def text_variant_groups(feed: DataFrame) -> DataFrame:
    """Spellings that differ only in case or surrounding blanks, with their line counts."""
    pairs = feed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in VARIANT_COLUMNS])))
    counted = (pairs.where(F.col("spelling").isNotNull())
               .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("lines")))
    normalized = F.lower(F.regexp_replace(F.col("spelling"), _OUTER_SPACE, ""))
    with_norm = counted.withColumn("normalized", normalized)
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalized"))
    grouped = with_norm.withColumn("__n", spellings)
    return grouped.where(F.col("__n") >= 2).select("column_name", "spelling", "normalized", "lines")


def plan_price_spread(silver: DataFrame) -> DataFrame:
    """Subscribers per (plan type, monthly price) and their share of the type's subscribers."""
    counted = silver.groupBy("subscription_type", "monthly_revenue").agg(F.count(F.lit(1)).alias("subscribers"))
    per_type = F.sum("subscribers").over(Window.partitionBy("subscription_type"))
    return counted.select("subscription_type", "monthly_revenue", "subscribers",
                          (F.col("subscribers") / per_type).cast("double").alias("share"))


PLAN_PRICE_SPREAD_SQL = """
SELECT subscription_type, monthly_revenue, subscribers,
       subscribers / SUM(subscribers) OVER (PARTITION BY subscription_type) AS share
FROM (SELECT subscription_type, monthly_revenue, COUNT(*) AS subscribers FROM subscriber_silver GROUP BY ALL)
"""


def join_cohort_summary(silver: DataFrame) -> DataFrame:
    """Subscribers, revenue and viewing by join-month cohort and country."""
    return silver.groupBy(F.trunc("join_date", "month").alias("join_month"), "country").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("monthly_revenue").alias("revenue"),
        F.sum("movies_watched").alias("movies"), F.sum("series_watched").alias("series"))


JOIN_COHORT_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, country, COUNT(*) AS subscribers,
       CAST(SUM(monthly_revenue) AS BIGINT) AS revenue, CAST(SUM(movies_watched) AS BIGINT) AS movies,
       CAST(SUM(series_watched) AS BIGINT) AS series
FROM subscriber_silver GROUP BY 1, 2
"""


def feed_top_resent_users(feed: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users delivered on the most lines, with their file and delivery counts."""
    per = feed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"),
        F.count_distinct("file_name", "received_at").alias("deliveries"))
    best = per.orderBy(F.col("lines").desc(), F.col("user_id").asc()).limit(top)
    ranked = rank_all(best, "lines", "user_id")
    return ranked.select("rank_no", "user_id", "lines", "files", "deliveries")


FEED_TOP_RESENT_USERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank_no, user_id, lines, files, deliveries
FROM (SELECT user_id, COUNT(*) AS lines, COUNT(DISTINCT file_name) AS files,
             COUNT(DISTINCT (file_name, received_at)) AS deliveries
      FROM subscriber_feed WHERE user_id IS NOT NULL GROUP BY user_id
      ORDER BY lines DESC, user_id LIMIT 20)
"""
