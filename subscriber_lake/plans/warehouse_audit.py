"""Checks and profiles of the warehouse tables: column rules, keys, references, lengths, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_lake import constants
from subscriber_lake.operators.quality import (
    GOLD_RULES_AS_CODED, GOLD_RULES_INTENDED, column_profile, evaluate_rules, fact_foreign_key_orphans,
    primary_key_violations, text_length_profile,
)


def gold_checks(account: DataFrame, device: DataFrame, plan: DataFrame, fact: DataFrame,
                intended: bool = True) -> DataFrame:
    """The 23 configured column rules of the gold tables, one result row per rule."""
    tables = {"account_dim": account, "device_dim": device, "plan_dim": plan, "sales_fact": fact}
    return evaluate_rules(tables, GOLD_RULES_INTENDED if intended else GOLD_RULES_AS_CODED)


def _rules_sql(rules) -> str:
    metric_sql = {
        "null_count": "COUNT(*) FILTER (WHERE {c} IS NULL)",
        "distinct_count": "COUNT(DISTINCT {c})",
        "surplus_count": "COUNT({c}) - COUNT(DISTINCT {c})",
        "min": "MIN({c})", "max": "MAX({c})",
    }
    parts = []
    for r in rules:
        obs = f"CAST((SELECT {metric_sql[r.metric].format(c=r.column)} FROM {r.table}) AS BIGINT)"
        parts.append(
            f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.metric}' AS metric, "
            f"{obs} AS observed, '{r.op}' AS op, CAST({r.bound} AS BIGINT) AS bound, "
            f"COALESCE({obs} {r.op} {r.bound}, FALSE) AS passed")
    return "\nUNION ALL\n".join(parts)


GOLD_CHECKS_AS_CODED_SQL = _rules_sql(GOLD_RULES_AS_CODED)
GOLD_CHECKS_INTENDED_SQL = _rules_sql(GOLD_RULES_INTENDED)


def key_checks(silver: DataFrame, account: DataFrame, device: DataFrame, plan: DataFrame,
               fact: DataFrame) -> DataFrame:
    """Repeated or NULL primary keys, and repeated fact merge keys (account_id)."""
    return primary_key_violations([
        ("subscriber_silver", silver, "user_id"), ("account_dim", account, "id"), ("device_dim", device, "id"),
        ("plan_dim", plan, "id"), ("sales_fact", fact, "id"), ("sales_fact", fact, "account_id"),
    ])


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS key_value, COUNT(*) AS occurrences "
    f"FROM {t} GROUP BY {c} HAVING {c} IS NULL OR COUNT(*) > 1"
    for t, c in [("subscriber_silver", "user_id"), ("account_dim", "id"), ("device_dim", "id"),
                 ("plan_dim", "id"), ("sales_fact", "id"), ("sales_fact", "account_id")])


def foreign_key_orphans(fact: DataFrame, account: DataFrame, plan: DataFrame, device: DataFrame) -> DataFrame:
    """Fact references with no target row (NULL references allowed)."""
    return fact_foreign_key_orphans(fact, account, plan, device)


FACT_FOREIGN_KEY_ORPHANS_SQL = """
SELECT id, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value FROM sales_fact f
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_dim a WHERE a.id = f.account_id)
UNION ALL
SELECT id, 'subscription_id', CAST(subscription_id AS VARCHAR) FROM sales_fact f
WHERE subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_dim p WHERE p.id = f.subscription_id)
UNION ALL
SELECT id, 'device_id', CAST(device_id AS VARCHAR) FROM sales_fact f
WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM device_dim d WHERE d.id = f.device_id)
UNION ALL
SELECT id, 'last_payment_date', strftime(last_payment_date, '%Y-%m-%d') FROM sales_fact
WHERE last_payment_date IS NOT NULL AND last_payment_date NOT BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
"""


def length_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Longest value and over-limit count of every length-limited text column."""
    return text_length_profile(tables, constants.TEXT_LIMITS)


TEXT_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS limit_chars, "
    f"CAST(MAX(length(rtrim({c}, ' '))) AS INTEGER) AS max_length, "
    f"COUNT(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS violations FROM {t}"
    for t, cols in constants.TEXT_LIMITS.items() for c, n in cols.items())


def gold_column_profile(account: DataFrame, device: DataFrame, plan: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every gold column."""
    return column_profile({"account_dim": account, "device_dim": device, "plan_dim": plan, "sales_fact": fact})


def _profile_sql() -> str:
    from subscriber_lake import schemas

    parts = []
    for table in ("account_dim", "device_dim", "plan_dim", "sales_fact"):
        for f in schemas.ALL_TABLES[table].fields:
            c = f.name
            text = (lambda e: f"strftime({e}, '%Y-%m-%d')") if f.dataType.simpleString() == "date" else (
                lambda e: f"CAST({e} AS VARCHAR)")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(DISTINCT {c}) AS distinct_count, "
                f"{text(f'MIN({c})')} AS min_value, {text(f'MAX({c})')} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


GOLD_COLUMN_PROFILE_SQL = _profile_sql()


def silver_gold_reconciliation(silver: DataFrame, fact: DataFrame, account: DataFrame) -> DataFrame:
    """Per country: subscribers and viewing in silver against the gold fact table, flagged when they differ."""
    s = silver.groupBy(F.col("country").alias("__sc")).agg(
        F.count(F.lit(1)).alias("silver_rows"), F.sum("movies_watched").alias("silver_movies"),
        F.sum("series_watched").alias("silver_series"))
    a = account.select(F.col("id").alias("__aid"), "country")
    g = (fact.join(a, fact["account_id"] == a["__aid"])
         .groupBy(F.col("country").alias("__gc")).agg(
             F.count(F.lit(1)).alias("gold_rows"), F.sum("movies_watched").alias("gold_movies"),
             F.sum("series_watched").alias("gold_series")))
    j = s.join(g, s["__sc"].eqNullSafe(g["__gc"]), "full_outer")
    present_s, present_g = F.col("silver_rows").isNotNull(), F.col("gold_rows").isNotNull()
    country = F.when(present_s, F.col("__sc")).otherwise(F.col("__gc"))
    out = j.select(
        country.alias("country"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"), "silver_movies", "silver_series",
        F.coalesce("gold_rows", F.lit(0)).cast("bigint").alias("gold_rows"), "gold_movies", "gold_series")
    same = (F.col("silver_rows").eqNullSafe(F.col("gold_rows"))
            & F.col("silver_movies").eqNullSafe(F.col("gold_movies"))
            & F.col("silver_series").eqNullSafe(F.col("gold_series")))
    return out.withColumn("matches", same)


SILVER_GOLD_RECONCILIATION_SQL = """
WITH s AS (SELECT country, COUNT(*) AS n, CAST(SUM(movies_watched) AS BIGINT) AS m,
                  CAST(SUM(series_watched) AS BIGINT) AS r FROM subscriber_silver GROUP BY country),
     g AS (SELECT a.country, COUNT(*) AS n, CAST(SUM(f.movies_watched) AS BIGINT) AS m,
                  CAST(SUM(f.series_watched) AS BIGINT) AS r
           FROM sales_fact f JOIN account_dim a ON f.account_id = a.id GROUP BY a.country)
SELECT CASE WHEN s.n IS NOT NULL THEN s.country ELSE g.country END AS country,
       COALESCE(s.n, 0) AS silver_rows, s.m AS silver_movies, s.r AS silver_series,
       COALESCE(g.n, 0) AS gold_rows, g.m AS gold_movies, g.r AS gold_series,
       (COALESCE(s.n, 0) = COALESCE(g.n, 0) AND s.m IS NOT DISTINCT FROM g.m
        AND s.r IS NOT DISTINCT FROM g.r) AS matches
FROM s FULL OUTER JOIN g ON s.country IS NOT DISTINCT FROM g.country
"""


ACCOUNT_ATTRIBUTES = ["join_date", "age", "gender", "country"]


def account_silver_drift(account: DataFrame, silver: DataFrame) -> DataFrame:
    """Accounts whose attributes differ from their silver subscriber, with the differing columns.

    Compared exactly, NULL equal to NULL.  Accounts without a silver
    subscriber and subscribers without an account are not listed (the key
    and reconciliation checks cover them).  One shuffle join on the id.
    """
    a = account.select("id", *[F.col(c).alias(f"a_{c}") for c in ACCOUNT_ATTRIBUTES])
    s = silver.select(F.col("user_id").alias("id"), *[F.col(c).alias(f"s_{c}") for c in ACCOUNT_ATTRIBUTES])
    j = a.join(s, "id")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in ACCOUNT_ATTRIBUTES]))
    return (j.select("id", differing.alias("columns"), *[f"a_{c}" for c in ACCOUNT_ATTRIBUTES],
                     *[f"s_{c}" for c in ACCOUNT_ATTRIBUTES])
            .where(F.size("columns") > 0)
            .select(F.col("id").alias("account_id"), "columns",
                    F.col("a_country").alias("account_country"), F.col("s_country").alias("silver_country"),
                    F.col("a_age").alias("account_age"), F.col("s_age").alias("silver_age")))


ACCOUNT_SILVER_DRIFT_SQL = """
SELECT a.id AS account_id,
       list_filter([CASE WHEN a.join_date IS DISTINCT FROM s.join_date THEN 'join_date' END,
                    CASE WHEN a.age IS DISTINCT FROM s.age THEN 'age' END,
                    CASE WHEN a.gender IS DISTINCT FROM s.gender THEN 'gender' END,
                    CASE WHEN a.country IS DISTINCT FROM s.country THEN 'country' END], lambda c: c IS NOT NULL) AS columns,
       a.country AS account_country, s.country AS silver_country, a.age AS account_age, s.age AS silver_age
FROM account_dim a JOIN subscriber_silver s ON a.id = s.user_id
WHERE a.join_date IS DISTINCT FROM s.join_date OR a.age IS DISTINCT FROM s.age
   OR a.gender IS DISTINCT FROM s.gender OR a.country IS DISTINCT FROM s.country
"""
