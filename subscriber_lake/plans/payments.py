"""Payments known from the deliveries: the price at each payment, paid periods, paying subscribers and retention.

A delivered line names the subscriber's last payment and how many months it
pays for, so the feed and the cleaned subscribers together hold a payment
history.  It ends with the last delivery: later payments are unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake import schemas
from subscriber_lake.functions.parsing import business_date, parse_dotted_date, parse_plan_duration, utc_date
from subscriber_lake.operators.intervals import daily_coverage, merge_periods, value_as_of

BEFORE_ALL = "0001-01-01"


def payment_prices(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Every known payment with the plan price valid on that day and the day from which it was known.

    A delivered price holds from its delivery's business date on; the cleaned
    subscriber's price stands in before the first one, without a date.
    """
    lines = feed.where("user_id IS NOT NULL").select(
        "user_id", "monthly_revenue", business_date(F.col("file_name")).alias("day"), *schemas.LOAD_ORDER,
        parse_dotted_date(F.col("last_payment_date"), "last_payment_date").alias("payment_date"))
    payments = (lines.select("user_id", "payment_date")
                .unionByName(silver.select("user_id", F.col("last_payment_date").alias("payment_date")))
                .where("user_id IS NOT NULL AND payment_date IS NOT NULL").distinct())
    delivered = lines.where("day IS NOT NULL").groupBy("user_id", "day").agg(
        F.max_by("monthly_revenue", F.struct(*schemas.LOAD_ORDER)).alias("price"))
    given = silver.where("user_id IS NOT NULL").select(
        "user_id", F.lit(BEFORE_ALL).cast("date").alias("day"), F.col("monthly_revenue").alias("price"))
    known_from = F.when(F.col("day") > F.lit(BEFORE_ALL).cast("date"), F.col("day"))
    states = delivered.unionByName(given).select(
        "user_id", "day", F.struct("price", known_from.alias("price_date")).alias("state"))
    found = value_as_of(payments.withColumnRenamed("payment_date", "day"), states, "user_id", "day")
    return found.select("user_id", F.col("day").alias("payment_date"), "state.price", "state.price_date")


def paid_spans(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """The days each payment covers: from ``paid_from`` to before ``paid_until``."""
    typed = feed.select("user_id", parse_dotted_date(F.col("last_payment_date"), "last_payment_date").alias("paid_from"),
                        parse_plan_duration(F.col("plan_duration")).alias("months"))
    given = silver.select("user_id", F.col("last_payment_date").alias("paid_from"), F.col("plan_duration").alias("months"))
    # As elements of an array all three are evaluated, so text that does not parse is never skipped.
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in ("user_id", "paid_from", "months")]), True)
    paid = typed.unionByName(given).where(~missing).where("months >= 1")
    return paid.select("user_id", "paid_from", F.add_months("paid_from", "months").alias("paid_until"))


def paid_periods(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Each subscriber's unbroken paid periods and the gaps between them."""
    return merge_periods(paid_spans(feed, silver), "user_id", "paid_from", "paid_until").select(
        "user_id", "period_no", "paid_from", "paid_until", F.col("starts").alias("payments"), "gap_days")


def paying_subscribers_per_day(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each calendar day the subscribers who were paid up, and those who started or stopped."""
    covered = daily_coverage(periods, calendar.select(F.col("id").alias("day")), "paid_from", "paid_until")
    return covered.select("day", F.col("covering").alias("paying"), "started", "stopped")


def retention_curve(feed: DataFrame, silver: DataFrame, periods: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of each join-month cohort still subscribed after each number of months.

    Subscribers whose paid time reaches beyond the last delivery are still
    active: they count as at risk until then and never as lapsed.  Without
    any delivery there is no such day and no row.
    """
    joined = F.col("join_date")
    order = F.struct(*schemas.LOAD_ORDER)
    lines = feed.select("user_id", parse_dotted_date(joined, "join_date").alias("join_date"), order.alias("place"))
    given = silver.select("user_id", "join_date", F.struct(  # a struct of NULLs comes before every line
        *[F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in schemas.LOAD_ORDER]).alias("place"))
    joins = lines.unionByName(given).where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max_by("join_date", "place").alias("join_date"))
    ends = periods.groupBy("user_id").agg(F.max("paid_until").alias("end"))
    today = F.lit(feed.agg(utc_date(F.max("received_at"))).first()[0]).cast("date")

    last = F.least("end", today)
    months = (F.year(last) - F.year("join_date")) * 12 + F.month(last) - F.month("join_date")
    counts = joins.join(ends, "user_id").where(today.isNotNull()).select(
        F.trunc("join_date", "month").alias("cohort_month"), months.alias("months"), (F.col("end") <= today).alias("ended"))
    counts = counts.where("months >= 0").groupBy("cohort_month", "months").agg(
        F.count_if("ended").alias("lapsed"), F.count_if(~F.col("ended")).alias("active"))
    cohort = Window.partitionBy("cohort_month")
    at_risk = F.sum(F.col("lapsed") + F.col("active")).over(cohort.orderBy(F.desc("months")))
    stayed = 1 - F.col("lapsed") / F.col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        "cohort_month", "months", "at_risk", "lapsed", "active",
        F.product(stayed).over(cohort.orderBy("months")).alias("survival"))


# Reference SQL (DuckDB).  Paid periods are found day by day here.
PAYMENT_PRICE_AS_OF_SQL = """
WITH line AS (
  SELECT *, CAST(strptime(last_payment_date, '%d.%m.%Y') AS DATE) AS paid,
         CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS day
  FROM subscriber_feed WHERE user_id IS NOT NULL),
payment AS (
  SELECT user_id, paid FROM line WHERE paid IS NOT NULL
  UNION SELECT user_id, last_payment_date FROM subscriber_silver WHERE last_payment_date IS NOT NULL),
priced AS (
  SELECT p.user_id, p.paid, l.monthly_revenue, l.day FROM payment p JOIN line l ON l.user_id = p.user_id AND l.day <= p.paid
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.user_id, p.paid
                             ORDER BY l.day DESC, l.received_at DESC, l.file_name DESC, l.line_no DESC) = 1)
SELECT p.user_id, p.paid AS payment_date, CASE WHEN d.day IS NULL THEN s.monthly_revenue ELSE d.monthly_revenue END AS price,
       d.day AS price_date
FROM payment p LEFT JOIN priced d ON d.user_id = p.user_id AND d.paid = p.paid
LEFT JOIN subscriber_silver s ON s.user_id = p.user_id
"""

_PERIODS = """
WITH span AS (
  SELECT DISTINCT user_id, paid, CAST(paid + to_months(months) AS DATE) AS until FROM (
    SELECT user_id, CAST(strptime(last_payment_date, '%d.%m.%Y') AS DATE) AS paid,
           CAST(split_part(plan_duration, ' ', 1) AS INTEGER) AS months FROM subscriber_feed
    UNION ALL SELECT user_id, last_payment_date, plan_duration FROM subscriber_silver)
  WHERE user_id IS NOT NULL AND paid IS NOT NULL AND months >= 1),
covered AS (
  SELECT DISTINCT user_id, CAST(day AS DATE) AS day
  FROM (SELECT user_id, unnest(generate_series(paid, until - 1, INTERVAL 1 DAY)) AS day FROM span)),
period AS (
  SELECT user_id, MIN(day) AS paid_from, MAX(day) + 1 AS paid_until FROM (
    SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM covered)
  GROUP BY user_id, island)
"""

PAID_PERIODS_SQL = _PERIODS + """
SELECT p.user_id, CAST(ROW_NUMBER() OVER own AS INTEGER) AS period_no, paid_from, paid_until, payments,
       CAST(paid_from - LAG(paid_until) OVER own AS INTEGER) AS gap_days
FROM (SELECT p.user_id, paid_from, paid_until, COUNT(DISTINCT paid) AS payments
      FROM period p JOIN span s ON s.user_id = p.user_id AND s.paid >= paid_from AND s.paid < paid_until
      GROUP BY ALL) p
WINDOW own AS (PARTITION BY p.user_id ORDER BY paid_from)
"""

PAYING_SUBSCRIBERS_PER_DAY_SQL = _PERIODS + """
SELECT d.day, (SELECT COUNT(*) FROM covered c WHERE c.day = d.day) AS paying,
       (SELECT COUNT(*) FROM period WHERE paid_from = d.day) AS started,
       (SELECT COUNT(*) FROM period WHERE paid_until = d.day) AS stopped
FROM (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
"""

RETENTION_CURVE_SQL = _PERIODS + """,
joined AS (
  SELECT user_id, CAST(strptime(join_date, '%d.%m.%Y') AS DATE) AS join_date FROM subscriber_feed WHERE user_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
  UNION ALL SELECT user_id, join_date FROM subscriber_silver
  WHERE user_id NOT IN (SELECT user_id FROM subscriber_feed WHERE user_id IS NOT NULL)),
today AS (SELECT CAST(timezone('UTC', MAX(received_at)) AS DATE) AS today FROM subscriber_feed),
person AS (
  SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, last <= today AS lapsed,
         datediff('month', join_date, LEAST(last, today)) AS months
  FROM joined JOIN (SELECT user_id, MAX(paid_until) AS last FROM period GROUP BY user_id) USING (user_id), today
  WHERE join_date IS NOT NULL),
step AS (
  SELECT cohort_month, CAST(months AS INTEGER) AS months, COUNT(*) FILTER (lapsed) AS lapsed,
         COUNT(*) FILTER (NOT lapsed) AS active,
         (SELECT COUNT(*) FROM person o WHERE o.cohort_month = p.cohort_month AND o.months >= p.months) AS at_risk
  FROM person p WHERE months >= 0 GROUP BY cohort_month, months)
SELECT cohort_month, months, at_risk, lapsed, active,
       PRODUCT(1 - lapsed / at_risk) OVER (PARTITION BY cohort_month ORDER BY months) AS survival
FROM step
"""
