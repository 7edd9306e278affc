"""Declared schemas of every table the warehouse reads or writes."""

from pyspark.sql import types as T

# The 14 subscriber fields, in file order; bronze keeps dates and duration as text.
SUBSCRIBER_FIELDS = [
    "user_id", "subscription_type", "monthly_revenue", "join_date", "last_payment_date",
    "country", "age", "gender", "device", "plan_duration", "active_profiles",
    "household_profile_ind", "movies_watched", "series_watched",
]

# Columns that identify one delivered line: rows equal in these are copies.
LINE_ID = ["file_name", "line_no", "received_at"]
# Load order of delivered lines: arrival, then file, then line.
LOAD_ORDER = ["received_at", "file_name", "line_no"]
# One delivery is one file received at one moment.
DELIVERY_ID = ["file_name", "received_at"]

BRONZE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("monthly_revenue", T.IntegerType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("last_payment_date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("plan_duration", T.StringType()),
    T.StructField("active_profiles", T.IntegerType()),
    T.StructField("household_profile_ind", T.IntegerType()),
    T.StructField("movies_watched", T.IntegerType()),
    T.StructField("series_watched", T.IntegerType()),
])

FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + list(BRONZE.fields)
)

SILVER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("monthly_revenue", T.IntegerType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("last_payment_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("plan_duration", T.IntegerType()),
    T.StructField("active_profiles", T.IntegerType()),
    T.StructField("household_profile_ind", T.IntegerType()),
    T.StructField("movies_watched", T.IntegerType()),
    T.StructField("series_watched", T.IntegerType()),
])

ACCOUNT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
])

DEVICE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device", T.StringType()),
])

PLAN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("plan_duration", T.IntegerType()),
    T.StructField("revenue", T.IntegerType()),
])

FACT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("last_payment_date", T.DateType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("active_profiles", T.IntegerType()),
    T.StructField("household_profile_ind", T.IntegerType()),
    T.StructField("movies_watched", T.IntegerType()),
    T.StructField("series_watched", T.IntegerType()),
])

CALENDAR = T.StructType([
    T.StructField("id", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("day_of_week_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# Warehouse table name -> schema, as stored in a warehouse folder.
WAREHOUSE_TABLES = {
    "subscriber_silver": SILVER,
    "account_dim": ACCOUNT,
    "device_dim": DEVICE,
    "plan_dim": PLAN,
    "sales_fact": FACT,
}

ALL_TABLES = {"subscriber_feed": FEED, **WAREHOUSE_TABLES}
