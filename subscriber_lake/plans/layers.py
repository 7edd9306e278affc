"""Layer loads: feed -> bronze -> silver -> account, device and plan dimensions -> fact.

Every function maps input DataFrames to the new table as a DataFrame.  The
refresh writes each result to a new folder and reads it back before the next
step, so each step is one Spark job over files and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake import constants, schemas
from subscriber_lake.functions.calendar import in_calendar
from subscriber_lake.functions.parsing import (
    parse_dotted_date, parse_plan_duration, try_dotted_date, try_plan_duration,
)
from subscriber_lake.operators.joins import lookup_id, many_keys
from subscriber_lake.operators.merge import (
    fail_on_null, insert_new_members, max_id, replace_merge, upsert_last_wins, assign_surrogate_keys,
)

# Bronze as stored: the 14 fields plus the position of the line that set them,
# so a replay of any delivery is recognised and changes nothing.
BRONZE_STORED = schemas.SUBSCRIBER_FIELDS + schemas.LOAD_ORDER
SILVER_COLUMNS = [f.name for f in schemas.SILVER.fields]
FACT_MEASURES = ["active_profiles", "household_profile_ind", "movies_watched", "series_watched"]


def feed_lines(feed: DataFrame) -> DataFrame:
    """Feed rows reduced to bronze's stored columns."""
    return feed.select(*BRONZE_STORED)


def line_faults(with_calendar: bool) -> Column:
    """Names of the reasons why a delivered line cannot be loaded; an empty array for a good line."""
    def unparsable(col: str, parse) -> Column:
        return F.col(col).isNotNull() & parse(F.col(col)).isNull()

    faults = {
        "null_user_id": F.col("user_id").isNull(),
        "bad_join_date": unparsable("join_date", try_dotted_date),
        "bad_payment_date": unparsable("last_payment_date", try_dotted_date),
        "bad_duration": unparsable("plan_duration", try_plan_duration),
    }
    if with_calendar:
        faults["payment_outside_calendar"] = ~in_calendar(try_dotted_date(F.col("last_payment_date")))
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in faults.items()]))


def set_aside(feed: DataFrame, with_calendar: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into the loadable ones and a quarantine of the others with their ``reasons``.

    The quarantine holds each line once, however often it is stored.  With
    ``with_calendar`` a payment date outside the calendar is a reason too, as
    it would stop the fact load.
    """
    faults = line_faults(with_calendar)
    bad = feed.select(*schemas.FEED.fieldNames(), faults.alias("reasons")).where(F.size("reasons") > 0)
    return feed.where(F.size(faults) == 0), bad.dropDuplicates(schemas.LINE_ID)


def load_bronze(bronze: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Upsert delivered lines into bronze on user_id; the last line in load order wins.

    NULL fields overwrite earlier values.  Lines with a NULL user_id never
    match and are kept once each.
    """
    return upsert_last_wins(bronze, feed_lines(feed), "user_id", schemas.LOAD_ORDER, schemas.LINE_ID)


def delivered_lines(feed: DataFrame) -> DataFrame:
    """What each delivery leaves in bronze: its last line of each user, and each line without a user id."""
    keys = ["user_id", *schemas.DELIVERY_ID]
    rest = [c for c in BRONZE_STORED if c not in keys]
    id_less = F.when(F.col("user_id").isNull(), F.col("line_no"))
    # Few users come twice in a delivery, so lines are dealt out first and sorted once, in even parts.
    dealt = feed_lines(feed).withColumn("__line", id_less).repartition(*keys, "__line")
    last = dealt.groupBy(*keys, "__line").agg(F.max_by(F.struct(*rest), F.col("line_no")).alias("__r"))
    return last.select(*keys, "__r.*")


def mark_last_lines(delivered: DataFrame) -> DataFrame:
    """Add ``is_last`` to the :func:`delivered_lines`: no later delivery has a line of the same user.

    A user has one line in each delivery, so even a frequent one has few.
    """
    id_less = F.when(F.col("user_id").isNull(), F.struct(*schemas.LINE_ID))
    by_delivery = Window.partitionBy("user_id", id_less).orderBy("received_at", "file_name")
    return delivered.withColumn("is_last", F.lead(F.lit(True)).over(by_delivery).isNull())


def bronze_fields(bronze: DataFrame) -> DataFrame:
    """The 14 bronze fields, without the stored line position."""
    return bronze.select(*schemas.SUBSCRIBER_FIELDS)


def type_subscribers(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows typed as silver: dotted dates and the plan duration parsed.

    Unparsable text fails the job, and so does a NULL user_id, which could
    not be merged on.  ``keep`` names further columns to carry along.
    """
    return bronze.select(
        fail_on_null("user_id", "bronze row without user_id cannot be merged into silver"),
        "subscription_type", "monthly_revenue",
        parse_dotted_date(F.col("join_date"), "join_date").alias("join_date"),
        parse_dotted_date(F.col("last_payment_date"), "last_payment_date").alias("last_payment_date"),
        "country", "age", "gender", "device",
        parse_plan_duration(F.col("plan_duration")).alias("plan_duration"),
        "active_profiles", "household_profile_ind", "movies_watched", "series_watched", *keep,
    )


def age_allowed(age: Column, max_age: int | None) -> Column:
    """Age rule of the documented silver load: above ``max_age`` is dropped, NULL kept."""
    return F.lit(True) if max_age is None else F.coalesce(age <= F.lit(max_age), F.lit(True))


def load_silver(silver: DataFrame, bronze: DataFrame, max_age: int | None = None) -> DataFrame:
    """Merge typed bronze rows into silver on user_id.

    Matched subscribers take all 13 columns from bronze (NULLs included), new
    ones are inserted, and everyone else is kept.  With ``max_age`` the source
    rows older than that are left out of the merge; rows already in silver
    stay.
    """
    source = type_subscribers(bronze_fields(bronze))
    if max_age is not None:
        # The sum needs the typed values, so a row that cannot be typed fails the load even if its age drops it.
        typed = F.xxhash64("user_id", "join_date", "last_payment_date", "plan_duration") % 1
        source = source.where(typed + age_allowed(F.col("age"), max_age).cast("int") == 1)
    return replace_merge(silver.select(*SILVER_COLUMNS), source, "user_id")


def load_account_dim(account: DataFrame, silver: DataFrame) -> DataFrame:
    """Type 1 merge of personal attributes from silver into the account dimension."""
    source = silver.select(F.col("user_id").alias("id"), "join_date", "age", "gender", "country")
    return replace_merge(account.select("id", "join_date", "age", "gender", "country"), source, "id")


def load_device_dim(device: DataFrame, silver: DataFrame) -> DataFrame:
    """Add device names from silver that the dimension lacks; ids of existing rows stay."""
    return insert_new_members(device.select("id", "device"), silver, ["device"])


def load_plan_dim(plan: DataFrame, silver: DataFrame) -> DataFrame:
    """Add (type, revenue, duration) plans from silver that the dimension lacks."""
    triples = silver.select("subscription_type", F.col("monthly_revenue").alias("revenue"), "plan_duration")
    return insert_new_members(plan.select("id", "subscription_type", "plan_duration", "revenue"),
                              triples, ["subscription_type", "revenue", "plan_duration"])


def resolve_dimension_ids(silver: DataFrame, plan: DataFrame, device: DataFrame) -> DataFrame:
    """Silver rows with ``subscription_id`` and ``device_id`` resolved exactly (NULL equal to NULL)."""
    with_plan = lookup_id(silver, plan, ["subscription_type", "monthly_revenue", "plan_duration"],
                          ["subscription_type", "revenue", "plan_duration"],
                          out_col="subscription_id", null_safe=True)
    return lookup_id(with_plan, device, ["device"], out_col="device_id", null_safe=True)


def _checked_payment(pay):
    return F.when(
        pay.isNotNull() & ~in_calendar(pay),
        F.raise_error(F.concat(F.lit("payment date outside the calendar: "), pay.cast("string"),
                               F.lit(" for user "), F.col("user_id").cast("string"))),
    ).otherwise(pay)


def fact_source(silver: DataFrame, plan: DataFrame, device: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact merge source: one row per silver user, payment dates checked against the calendar.

    ``keep`` names further columns to carry along.
    """
    resolved = resolve_dimension_ids(silver, plan, device)
    checked_pay = _checked_payment(F.col("last_payment_date"))
    return resolved.select(
        F.col("user_id").alias("account_id"), "subscription_id", checked_pay.alias("last_payment_date"),
        "device_id", *FACT_MEASURES, *keep)


def load_sales_fact(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Merge the source into the fact table on account_id, keeping fact ids.

    Every fact row of a source account (two, if the account has two) takes
    the seven source columns, NULLs overwriting, and keeps its id; accounts
    without a fact row get one new row with a fresh id above every id used
    so far.  Other rows are unchanged.
    """
    updated_cols = ["subscription_id", "last_payment_date", "device_id", *FACT_MEASURES]
    src = source.select(F.col("account_id").alias("__acct"), F.lit(True).alias("__hit"),
                        *[F.col(c).alias(f"__s_{c}") for c in updated_cols])
    fact = fact.select(*[f.name for f in schemas.FACT.fields])
    joined = fact.join(many_keys(src), fact["account_id"] == src["__acct"], "left")
    updated = joined.select(
        "id", "account_id",
        *[F.when(F.col("__hit"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in updated_cols])
    existing_accounts = fact.select(F.col("account_id").alias("account_id")).where(F.col("account_id").isNotNull())
    new_rows = source.join(many_keys(existing_accounts), "account_id", "left_anti")
    new_rows = assign_surrogate_keys(new_rows, max_id(fact), ["account_id"])
    cols = [f.name for f in schemas.FACT.fields]
    return updated.select(*cols).unionByName(new_rows.select(*cols))


def star_rows(fact: DataFrame, account: DataFrame, plan: DataFrame, device: DataFrame) -> DataFrame:
    """The fact table read through its dimensions by id (left joins; NULL when unknown).

    Spark broadcasts plan and device by their size in bytes; the account
    dimension grows with the fact table and is joined by shuffle on its id.
    """
    p = plan.select(F.col("id").alias("__pid"), "subscription_type", "revenue", "plan_duration")
    d = device.select(F.col("id").alias("__did"), "device")
    a = account.select(F.col("id").alias("__aid"), "country", "gender")
    f = fact.alias("f")
    out = (f.join(p, F.col("f.subscription_id") == p["__pid"], "left")
           .join(d, F.col("f.device_id") == d["__did"], "left")
           .join(many_keys(a), F.col("f.account_id") == a["__aid"], "left"))
    return out.select(
        F.col("f.id").alias("fact_id"), F.col("f.account_id").alias("account_id"), "country", "gender",
        "subscription_type", "revenue", "plan_duration", "device",
        F.col("f.last_payment_date").alias("last_payment_date"),
        *[F.col(f"f.{c}").alias(c) for c in FACT_MEASURES])


# Reference SQL (DuckDB) stating what the loads produce from the given tables.
_FIELDS = ", ".join(schemas.SUBSCRIBER_FIELDS)

BRONZE_UPSERT_LOAD_SQL = f"""
SELECT {_FIELDS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM subscriber_feed WHERE user_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT {_FIELDS} FROM (SELECT DISTINCT * FROM subscriber_feed WHERE user_id IS NULL)
"""

TYPED_SOURCE_SQL = f"""
SELECT user_id, subscription_type, monthly_revenue,
       CAST(strptime(join_date, '%d.%m.%Y') AS DATE) AS join_date,
       CAST(strptime(last_payment_date, '%d.%m.%Y') AS DATE) AS last_payment_date,
       country, age, gender, device,
       CAST(split_part(plan_duration, ' ', 1) AS INTEGER) AS plan_duration,
       active_profiles, household_profile_ind, movies_watched, series_watched
FROM ({BRONZE_UPSERT_LOAD_SQL})
"""


def silver_merge_load_sql(max_age: int | None = None) -> str:
    age_rule = "TRUE" if max_age is None else f"(age IS NULL OR age <= {max_age})"
    return f"""
WITH src AS (SELECT * FROM ({TYPED_SOURCE_SQL}) WHERE {age_rule})
SELECT * FROM subscriber_silver s WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.user_id = s.user_id)
UNION ALL
SELECT * FROM src
"""


SILVER_MERGE_LOAD_SQL = silver_merge_load_sql()
SILVER_MERGE_LOAD_MAX_AGE_SQL = silver_merge_load_sql(constants.MAX_PLAUSIBLE_AGE)

ACCOUNT_DIM_MERGE_SQL = f"""
WITH silver AS ({SILVER_MERGE_LOAD_SQL})
SELECT id, join_date, age, gender, country FROM account_dim a
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.user_id = a.id)
UNION ALL
SELECT user_id AS id, join_date, age, gender, country FROM silver
"""

_LOADABLE = """
  SELECT * FROM (SELECT *, try_strptime(last_payment_date, '%d.%m.%Y') AS pay FROM subscriber_feed)
  WHERE user_id IS NOT NULL
    AND (join_date IS NULL OR try_strptime(join_date, '%d.%m.%Y') IS NOT NULL)
    AND (last_payment_date IS NULL OR pay IS NOT NULL)
    AND (plan_duration IS NULL OR TRY_CAST(split_part(plan_duration, ' ', 1) AS INTEGER) IS NOT NULL)
"""

SILVER_QUARANTINE_LOAD_SQL = f"""
WITH subscriber_feed AS ({_LOADABLE})
{SILVER_MERGE_LOAD_SQL.replace("WITH src", ", src", 1).strip()}
"""

WAREHOUSE_FIRST_LOAD_SQL = f"""
SELECT user_id AS account_id, country, gender, subscription_type, monthly_revenue AS revenue,
       CAST(split_part(plan_duration, ' ', 1) AS INTEGER) AS plan_duration, device, CAST(pay AS DATE) AS last_payment_date,
       active_profiles, household_profile_ind, movies_watched, series_watched
FROM ({_LOADABLE}) WHERE pay IS NULL OR pay BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
"""
