"""What single deliveries do to the subscribers: overwritten newer values, recalls, revenue by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake import schemas
from subscriber_lake.functions.parsing import business_date, utc_date
from subscriber_lake.operators.merge import gathered

REPAIR_DATES = ["loaded_business_date", "newest_business_date"]
FLOWS = ["new_revenue", "repriced", "moved_in", "moved_out"]


def newest_by_business_date(feed: DataFrame) -> DataFrame:
    """Bronze by business date: each user's newest line, with the business date that load order had left.

    A late or repeated file is loaded after newer ones and overwrites their
    values; here the line with the latest business date wins, then load order.
    Lines without a user id are kept once each.
    """
    rows = feed.withColumn("business_date", business_date(F.col("file_name")))
    line = F.when(F.col("user_id").isNull(), F.struct(*schemas.LINE_ID))
    kept = [c for c in [*schemas.SUBSCRIBER_FIELDS, *schemas.LOAD_ORDER, "business_date"] if c != "user_id"]
    newest = gathered(rows, "user_id").groupBy("user_id", line.alias("__line")).agg(
        F.max_by(F.struct(*kept), F.struct("business_date", *schemas.LOAD_ORDER)).alias("n"),
        F.max_by("business_date", F.struct(*schemas.LOAD_ORDER)).alias("loaded_business_date"))
    return newest.select("user_id", *[F.col(f"n.{c}").alias(c) for c in kept if c != "business_date"],
                         "loaded_business_date", F.col("n.business_date").alias("newest_business_date"))


def stale_subscribers(repaired: DataFrame) -> DataFrame:
    """Users of :func:`newest_by_business_date` whose loaded values were older than their newest."""
    stale = F.col("user_id").isNotNull() & (F.col("loaded_business_date") < F.col("newest_business_date"))
    return repaired.where(stale).select(*schemas.SUBSCRIBER_FIELDS, *REPAIR_DATES)


def delivery_recall_impact(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """For every delivery, the subscribers and monthly revenue that change if it alone is withdrawn.

    A subscriber's last line lies in its last delivery, and the line it falls
    back to in the delivery before, so two deliveries per subscriber decide.
    Lines are reduced to one row per subscriber and delivery first.
    """
    per_delivery = feed.where(F.col("user_id").isNotNull()).groupBy("user_id", *schemas.DELIVERY_ID).agg(
        F.max_by("monthly_revenue", "line_no").alias("revenue"))
    latest = Window.partitionBy("user_id").orderBy(F.desc("received_at"), F.desc("file_name"))
    last_two = per_delivery.withColumn("n", F.row_number().over(latest)).where("n <= 2")
    row = F.struct(*schemas.DELIVERY_ID, "revenue")
    users = last_two.groupBy("user_id").agg(F.max(F.when(F.col("n") == 1, row)).alias("now"),
                                            F.max(F.when(F.col("n") == 2, row)).alias("before"))
    given = silver.select("user_id", F.col("monthly_revenue").alias("given_revenue"), F.lit(True).alias("given"))
    users = users.join(given, "user_id", "left")
    reverts = F.col("before").isNotNull() | F.col("given").isNotNull()
    after = F.when(F.col("before").isNotNull(), F.col("before.revenue")).otherwise(F.col("given_revenue"))
    change = (F.coalesce(after, F.lit(0)) - F.coalesce("now.revenue", F.lit(0))).cast("bigint")
    impact = users.select("now.file_name", "now.received_at", F.lit(1).alias("current_users"),
                          reverts.cast("int").alias("reverted_users"), (~reverts).cast("int").alias("removed_users"),
                          change.alias("revenue_change"))
    counts = ["current_users", "reverted_users", "removed_users", "revenue_change"]
    every = feed.select(*schemas.DELIVERY_ID).distinct().select("*", *[F.lit(0).alias(c) for c in counts])
    return impact.unionByName(every).groupBy(*schemas.DELIVERY_ID).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts])


def monthly_revenue_bridge(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Each country's monthly revenue at the start and end of every month, and what changed it.

    Only subscribers delivered in a month can change it, so the lines are
    reduced to one state per subscriber and month, compared with the state
    before, and summed per country; opening and closing revenue are running
    totals of these changes over the given subscribers.
    """
    month = F.trunc(utc_date(F.col("received_at")), "month")
    first, last = feed.agg(F.min(month), F.max(month)).first()
    state = F.struct("country", F.coalesce("monthly_revenue", F.lit(0)).cast("bigint").alias("revenue"))
    states = feed.where(F.col("user_id").isNotNull()).groupBy("user_id", month.alias("month")).agg(
        F.max_by(state, F.struct(*schemas.LOAD_ORDER)).alias("new"))
    states = states.unionByName(silver.select("user_id", F.lit(None).cast("date").alias("month"), state.alias("new")))
    steps = states.withColumn("old", F.lag("new").over(Window.partitionBy("user_id").orderBy("month")))

    def entry(side: str, users, change, **flows):
        return F.struct(F.col(f"{side}.country").alias("country"), F.lit(users).cast("bigint").alias("users"),
                        change.alias("change"),
                        *[flows.get(f, F.lit(0)).cast("bigint").alias(f) for f in FLOWS])

    new, old = F.col("new.revenue"), F.col("old.revenue")
    entries = (F.when(F.col("old").isNull(), F.array(entry("new", 1, new, new_revenue=new)))
               .when(F.col("old.country").eqNullSafe(F.col("new.country")),
                     F.array(entry("new", 0, new - old, repriced=new - old)))
               .otherwise(F.array(entry("new", 1, new, moved_in=new), entry("old", -1, -old, moved_out=old))))
    sums = ["users", "change", *FLOWS]
    totals = steps.select("month", F.explode(entries).alias("e")).groupBy("e.country", "month").agg(
        *[F.sum(f"e.{c}").alias(c) for c in sums])
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    every = totals.select("country").distinct().select(
        "country", F.explode(months).alias("month"), *[F.lit(0).cast("bigint").alias(c) for c in sums])
    totals = totals.unionByName(every).groupBy("country", "month").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = totals.withColumn("closing", F.sum("change").over(so_far)).withColumn(
        "users_after", F.sum("users").over(so_far))
    present = (F.col("users_after") > 0) | (F.col("users_after") - F.col("users") > 0)
    return running.where(F.col("month").isNotNull() & present).select(
        "month", "country", (F.col("closing") - F.col("change")).alias("opening"), *FLOWS, "closing")


# Reference SQL (DuckDB over the given tables).
_FIELDS = ", ".join(schemas.SUBSCRIBER_FIELDS)

STALE_SUBSCRIBER_REPAIR_SQL = f"""
WITH d AS (
  SELECT *, CAST(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2) AS DATE) AS bd
  FROM subscriber_feed WHERE user_id IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY bd DESC, received_at DESC, file_name DESC, line_no DESC) n,
         FIRST_VALUE(bd) OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) loaded
  FROM d)
SELECT {_FIELDS}, loaded AS loaded_business_date, bd AS newest_business_date FROM r WHERE n = 1 AND loaded < bd
"""

DELIVERY_RECALL_IMPACT_SQL = """
WITH f AS (SELECT DISTINCT user_id, file_name, received_at, line_no, monthly_revenue FROM subscriber_feed
           WHERE user_id IS NOT NULL),
cur AS (SELECT * FROM f QUALIFY
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1),
fall AS (SELECT f.* FROM f JOIN cur c ON f.user_id = c.user_id
         AND (f.file_name <> c.file_name OR f.received_at <> c.received_at) QUALIFY
         ROW_NUMBER() OVER (PARTITION BY f.user_id ORDER BY f.received_at DESC, f.file_name DESC, f.line_no DESC) = 1),
u AS (
  SELECT c.file_name, c.received_at, b.user_id IS NOT NULL OR s.user_id IS NOT NULL AS reverts,
         COALESCE(CASE WHEN b.user_id IS NOT NULL THEN b.monthly_revenue ELSE s.monthly_revenue END, 0)
           - COALESCE(c.monthly_revenue, 0) AS change
  FROM cur c LEFT JOIN fall b ON b.user_id = c.user_id LEFT JOIN subscriber_silver s ON s.user_id = c.user_id)
SELECT d.file_name, d.received_at, COUNT(u.reverts) AS current_users, COUNT(*) FILTER (WHERE u.reverts) AS reverted_users,
       COUNT(*) FILTER (WHERE NOT u.reverts) AS removed_users, CAST(COALESCE(SUM(u.change), 0) AS BIGINT) AS revenue_change
FROM (SELECT DISTINCT file_name, received_at FROM subscriber_feed) d
LEFT JOIN u ON u.file_name = d.file_name AND u.received_at = d.received_at GROUP BY 1, 2
"""

MONTHLY_REVENUE_BRIDGE_SQL = """
WITH ev AS (
  SELECT user_id, TIMESTAMP '1900-01-01' AS t, '' AS f, 0 AS l, country, COALESCE(monthly_revenue, 0) AS r
  FROM subscriber_silver
  UNION ALL
  SELECT user_id, timezone('UTC', received_at), file_name, line_no, country, COALESCE(monthly_revenue, 0)
  FROM subscriber_feed WHERE user_id IS NOT NULL),
m AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(timezone('UTC', received_at))),
                                         date_trunc('month', MAX(timezone('UTC', received_at))), INTERVAL 1 MONTH)) AS DATE)
             AS month FROM subscriber_feed),
b AS (SELECT month AS at FROM m UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM m),
st AS (SELECT b.at, ev.* FROM ev JOIN b ON ev.t < b.at
       QUALIFY ROW_NUMBER() OVER (PARTITION BY b.at, user_id ORDER BY t DESC, f DESC, l DESC) = 1),
p AS (SELECT m.month, o.user_id IS NOT NULL AS was, o.country AS c0, o.r AS r0, e.country AS c1, e.r AS r1
      FROM m JOIN st e ON e.at = CAST(m.month + INTERVAL 1 MONTH AS DATE)
      LEFT JOIN st o ON o.at = m.month AND o.user_id = e.user_id),
x AS (
  SELECT month, c1 AS country, 0 AS opening, CASE WHEN NOT was THEN r1 ELSE 0 END AS new_revenue,
         CASE WHEN was AND c0 IS NOT DISTINCT FROM c1 THEN r1 - r0 ELSE 0 END AS repriced,
         CASE WHEN was AND c0 IS DISTINCT FROM c1 THEN r1 ELSE 0 END AS moved_in, 0 AS moved_out, r1 AS closing FROM p
  UNION ALL
  SELECT month, c0, r0, 0, 0, 0, CASE WHEN c0 IS DISTINCT FROM c1 THEN r0 ELSE 0 END, 0 FROM p WHERE was)
SELECT month, country, CAST(SUM(opening) AS BIGINT) AS opening, CAST(SUM(new_revenue) AS BIGINT) AS new_revenue,
       CAST(SUM(repriced) AS BIGINT) AS repriced, CAST(SUM(moved_in) AS BIGINT) AS moved_in,
       CAST(SUM(moved_out) AS BIGINT) AS moved_out, CAST(SUM(closing) AS BIGINT) AS closing
FROM x GROUP BY 1, 2
"""
