"""Business reports over the gold star schema.

All reports join the fact table to the account dimension by shuffle (the two
grow together) and to the plan, device and calendar dimensions by a
broadcast when small enough; aggregation is partial before the shuffle, and
rankings run on the aggregated rows only.  Each report has a reference SQL
text (DuckDB dialect, over views named after the tables) stating its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_lake.functions.calendar import calendar_dim
from subscriber_lake.operators.joins import many_keys
from subscriber_lake.operators.ranking import rank_all, rank_within, top1


def _account_plan_rows(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Fact rows inner-joined to their account and plan (NULL or unknown keys drop out)."""
    p = plan.select(F.col("id").alias("__pid"), "subscription_type", "revenue")
    a = account.select(F.col("id").alias("__aid"), "country", "gender")
    f = fact.select(F.col("id").alias("fact_id"), "account_id", "subscription_id", "device_id",
                    "last_payment_date", "household_profile_ind", "movies_watched", "series_watched")
    return (f.join(p, f["subscription_id"] == p["__pid"])
            .join(many_keys(a), f["account_id"] == a["__aid"])
            .drop("__pid", "__aid"))


def country_profit(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Summed plan revenue per country (NULL revenues ignored)."""
    rows = _account_plan_rows(fact, account, plan)
    return rows.groupBy("country").agg(F.sum("revenue").alias("profit"))


def most_profitable_country(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """The one country with the highest profit; NULL profit first, ties to the smallest name."""
    return top1(country_profit(fact, account, plan), "profit", "country").select("country", "profit")


MOST_PROFITABLE_COUNTRY_SQL = """
SELECT a.country, CAST(SUM(p.revenue) AS BIGINT) AS profit
FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
GROUP BY a.country
ORDER BY profit DESC NULLS FIRST, a.country ASC NULLS LAST
LIMIT 1
"""


def country_profit_ranking(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Every country's profit with its rank (1 = most profitable)."""
    ranked = rank_all(country_profit(fact, account, plan), "profit", "country")
    return ranked.select("country", "profit", "rank_no")


COUNTRY_PROFIT_RANKING_SQL = """
SELECT country, profit,
       CAST(ROW_NUMBER() OVER (ORDER BY profit DESC NULLS FIRST, country ASC NULLS LAST) AS INTEGER) AS rank_no
FROM (SELECT a.country, CAST(SUM(p.revenue) AS BIGINT) AS profit
      FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
      GROUP BY a.country)
"""


def plan_counts(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Surviving fact rows per (country, plan type)."""
    rows = _account_plan_rows(fact, account, plan)
    return rows.groupBy("country", "subscription_type").agg(F.count(F.lit(1)).alias("number_of_users"))


def plan_rank_per_country(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan types numbered within each country from most to least fact rows."""
    ranked = rank_within(plan_counts(fact, account, plan), ["country"], "number_of_users", "subscription_type")
    return ranked.select("country", "subscription_type", "number_of_users", "rank_no")


PLAN_RANK_PER_COUNTRY_SQL = """
SELECT country, subscription_type, number_of_users,
       CAST(ROW_NUMBER() OVER (PARTITION BY country
            ORDER BY number_of_users DESC, subscription_type ASC NULLS LAST) AS INTEGER) AS rank_no
FROM (SELECT a.country, p.subscription_type, COUNT(*) AS number_of_users
      FROM sales_fact f JOIN plan_dim p ON f.subscription_id = p.id JOIN account_dim a ON f.account_id = a.id
      GROUP BY a.country, p.subscription_type)
"""


def popular_plan_per_country(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """For every country, the plan type held by the most fact rows, with that count."""
    ranked = rank_within(plan_counts(fact, account, plan), ["country"], "number_of_users", "subscription_type")
    return ranked.where(F.col("rank_no") == 1).select("country", "subscription_type", "number_of_users")


POPULAR_PLAN_PER_COUNTRY_SQL = f"""
SELECT country, subscription_type, number_of_users FROM ({PLAN_RANK_PER_COUNTRY_SQL}) WHERE rank_no = 1
"""


def household_revenue(fact: DataFrame, account: DataFrame, plan: DataFrame, min_households: int = 1) -> DataFrame:
    """Per country: revenue of rows with at least ``min_households`` and with exactly one household."""
    rows = _account_plan_rows(fact, account, plan)
    hh, rev = F.col("household_profile_ind"), F.col("revenue")
    return rows.groupBy("country").agg(
        F.sum(F.when(hh >= F.lit(min_households), rev).otherwise(F.lit(0))).alias("profit_more_than_1_household"),
        F.sum(F.when(hh == F.lit(1), rev).otherwise(F.lit(0))).alias("profit_1_household"),
    )


def household_fee_potential(fact: DataFrame, account: DataFrame, plan: DataFrame,
                            min_households: int = 1, factor: int = 2) -> DataFrame:
    """The country with the most revenue from multi-household accounts and the fee it could earn.

    ``min_households=1`` counts every account with a household indicator of at
    least one (as the report was first written); pass 2 for accounts spread
    over more than one household.
    """
    per_country = household_revenue(fact, account, plan, min_households)
    best = top1(per_country, "profit_more_than_1_household", "country")
    return best.select("country", "profit_more_than_1_household", "profit_1_household",
                       (F.col("profit_more_than_1_household") * F.lit(factor)).alias("earnable_profit"))


def household_fee_potential_sql(min_households: int = 1, factor: int = 2) -> str:
    return f"""
SELECT country, m AS profit_more_than_1_household, o AS profit_1_household, m * {factor} AS earnable_profit
FROM (SELECT a.country,
             CAST(SUM(CASE WHEN f.household_profile_ind >= {min_households} THEN p.revenue ELSE 0 END) AS BIGINT) AS m,
             CAST(SUM(CASE WHEN f.household_profile_ind = 1 THEN p.revenue ELSE 0 END) AS BIGINT) AS o
      FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
      GROUP BY a.country)
ORDER BY m DESC NULLS FIRST, country ASC NULLS LAST
LIMIT 1
"""


HOUSEHOLD_FEE_POTENTIAL_SQL = household_fee_potential_sql(1)
HOUSEHOLD_FEE_POTENTIAL_LABELLED_SQL = household_fee_potential_sql(2)


def household_revenue_by_country(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Per country: revenue with one household, at least one and at least two, with doubled-fee potential."""
    rows = _account_plan_rows(fact, account, plan)
    hh, rev = F.col("household_profile_ind"), F.col("revenue")
    agg = rows.groupBy("country").agg(
        F.sum(F.when(hh >= 1, rev).otherwise(F.lit(0))).alias("revenue_ge1"),
        F.sum(F.when(hh == 1, rev).otherwise(F.lit(0))).alias("revenue_eq1"),
        F.sum(F.when(hh >= 2, rev).otherwise(F.lit(0))).alias("revenue_ge2"),
    )
    return agg.select("country", "revenue_ge1", "revenue_eq1", "revenue_ge2",
                      (F.col("revenue_ge1") * 2).alias("earnable_ge1"),
                      (F.col("revenue_ge2") * 2).alias("earnable_ge2"))


HOUSEHOLD_REVENUE_BY_COUNTRY_SQL = """
SELECT country, revenue_ge1, revenue_eq1, revenue_ge2, revenue_ge1 * 2 AS earnable_ge1, revenue_ge2 * 2 AS earnable_ge2
FROM (SELECT a.country,
             CAST(SUM(CASE WHEN f.household_profile_ind >= 1 THEN p.revenue ELSE 0 END) AS BIGINT) AS revenue_ge1,
             CAST(SUM(CASE WHEN f.household_profile_ind = 1 THEN p.revenue ELSE 0 END) AS BIGINT) AS revenue_eq1,
             CAST(SUM(CASE WHEN f.household_profile_ind >= 2 THEN p.revenue ELSE 0 END) AS BIGINT) AS revenue_ge2
      FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
      GROUP BY a.country)
"""


def account_country_profit(fact: DataFrame, account: DataFrame, plan: DataFrame) -> DataFrame:
    """Each joined fact row with its plan revenue and its country's total alongside.

    The country total is a ``groupBy`` joined back by broadcast rather than a
    window over the country: a window would send all rows of a country (a
    quarter of everything, for the largest market) to one task.
    """
    rows = _account_plan_rows(fact, account, plan).select("fact_id", "country", "revenue")
    totals = rows.groupBy(F.col("country").alias("__c")).agg(F.sum("revenue").alias("country_profit"))
    joined = rows.join(totals, rows["country"].eqNullSafe(totals["__c"]))
    return joined.select("fact_id", "country", "revenue", "country_profit")


ACCOUNT_COUNTRY_PROFIT_SQL = """
SELECT f.id AS fact_id, a.country, p.revenue, CAST(SUM(p.revenue) OVER (PARTITION BY a.country) AS BIGINT) AS country_profit
FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
"""


def viewing_by_segment(fact: DataFrame, account: DataFrame, device: DataFrame) -> DataFrame:
    """Movies and series watched per country, gender and device, sorted by those three."""
    d = device.select(F.col("id").alias("__did"), "device")
    a = account.select(F.col("id").alias("__aid"), "country", "gender")
    f = fact.select("account_id", "device_id", "movies_watched", "series_watched")
    rows = f.join(many_keys(a), f["account_id"] == a["__aid"]).join(d, f["device_id"] == d["__did"])
    agg = rows.groupBy("country", "gender", "device").agg(
        F.sum("movies_watched").alias("movies_watched"), F.sum("series_watched").alias("series_watched"))
    return agg.orderBy(F.col("country").asc_nulls_last(), F.col("gender").asc_nulls_last(),
                       F.col("device").asc_nulls_last())


VIEWING_BY_SEGMENT_SQL = """
SELECT a.country, a.gender, d.device,
       CAST(SUM(f.movies_watched) AS BIGINT) AS movies_watched, CAST(SUM(f.series_watched) AS BIGINT) AS series_watched
FROM account_dim a JOIN sales_fact f ON a.id = f.account_id JOIN device_dim d ON f.device_id = d.id
GROUP BY a.country, a.gender, d.device
ORDER BY a.country ASC NULLS LAST, a.gender ASC NULLS LAST, d.device ASC NULLS LAST
"""


def revenue_by_payment_month(fact: DataFrame, account: DataFrame, plan: DataFrame,
                             calendar: DataFrame | None = None) -> DataFrame:
    """Accounts and plan revenue per country and calendar month of last payment."""
    rows = _account_plan_rows(fact, account, plan)
    cal = calendar if calendar is not None else calendar_dim(fact.sparkSession)
    cal = cal.select(F.col("id").alias("__day"), "year", "month")
    joined = rows.join(cal, rows["last_payment_date"] == cal["__day"])
    return joined.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").alias("revenue"))


REVENUE_BY_PAYMENT_MONTH_SQL = """
SELECT a.country, CAST(year(f.last_payment_date) AS INTEGER) AS year,
       CAST(month(f.last_payment_date) AS INTEGER) AS month,
       COUNT(*) AS fact_rows, CAST(SUM(p.revenue) AS BIGINT) AS revenue
FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
WHERE f.last_payment_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3
"""


def gold_star_view(fact: DataFrame, account: DataFrame, plan: DataFrame, device: DataFrame) -> DataFrame:
    """Each fact row with its account's country and gender, its plan and its device (inner joins)."""
    rows = _account_plan_rows(fact, account, plan)
    d = device.select(F.col("id").alias("__did"), "device")
    joined = rows.join(d, rows["device_id"] == d["__did"])
    return joined.select("fact_id", "account_id", "country", "gender", "subscription_type", "revenue",
                         "device", "household_profile_ind", "movies_watched", "series_watched")


GOLD_STAR_VIEW_SQL = """
SELECT f.id AS fact_id, f.account_id, a.country, a.gender, p.subscription_type, p.revenue, d.device,
       f.household_profile_ind, f.movies_watched, f.series_watched
FROM sales_fact f JOIN account_dim a ON f.account_id = a.id JOIN plan_dim p ON f.subscription_id = p.id
JOIN device_dim d ON f.device_id = d.id
"""


def payment_weekday_profile(fact: DataFrame, plan: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Fact rows and plan revenue by ISO weekday of the last payment, through the calendar dimension.

    Payments outside the calendar and fact rows without a known plan drop out.
    """
    cal = calendar if calendar is not None else calendar_dim(fact.sparkSession)
    cal = cal.select(F.col("id").alias("__day"), "weekday", "day_of_week_name", "is_weekend")
    p = plan.select(F.col("id").alias("__pid"), "revenue")
    f = fact.select("subscription_id", "last_payment_date")
    rows = f.join(p, f["subscription_id"] == p["__pid"]).join(cal, f["last_payment_date"] == cal["__day"])
    return (rows.groupBy("weekday", "day_of_week_name", "is_weekend")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").alias("revenue"))
            .orderBy("weekday"))


PAYMENT_WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(f.last_payment_date) AS INTEGER) AS weekday,
       rpad(dayname(f.last_payment_date), 9, ' ') AS day_of_week_name,
       isodow(f.last_payment_date) IN (6, 7) AS is_weekend,
       COUNT(*) AS fact_rows, CAST(SUM(p.revenue) AS BIGINT) AS revenue
FROM sales_fact f JOIN plan_dim p ON f.subscription_id = p.id
WHERE f.last_payment_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3 ORDER BY 1
"""


# Presentation labels of the report columns, as the reports were first published.
REPORT_LABELS = {
    "country": "Country",
    "profit": "Profit",
    "subscription_type": "Subscription type",
    "number_of_users": "Number of users",
    "profit_more_than_1_household": "Profit of more than 1 household",
    "profit_1_household": "Profit of 1 household",
    "earnable_profit": "Earnable profit",
    "gender": "Gender",
    "device": "Device",
    "movies_watched": "Number of watched movies",
    "series_watched": "Number of watched series",
}


def labelled(df: DataFrame, labels: dict[str, str] = REPORT_LABELS) -> DataFrame:
    """The report with its presentation labels (spaces included) as column names."""
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])


def calendar_usage(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Every calendar day with the number of fact rows whose last payment fell on it."""
    used = fact.groupBy(F.col("last_payment_date").alias("id")).agg(F.count(F.lit(1)).alias("fact_rows"))
    return calendar.join(used, "id", "left").fillna(0, ["fact_rows"])


CALENDAR_DIM_BUILD_SQL = """
SELECT CAST(d AS DATE) AS id, CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month,
       rpad(monthname(d), 9, ' ') AS month_name, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(isodow(d) AS INT) AS weekday, rpad(dayname(d), 9, ' ') AS day_of_week_name, isodow(d) > 5 AS is_weekend,
       (SELECT COUNT(*) FROM sales_fact f WHERE f.last_payment_date = CAST(d AS DATE)) AS fact_rows
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(d)
"""
