"""Alerts, while deliveries stream in, for subscribers whose paid time has run out without a new payment.

The stream's clock is the arrival time of the deliveries.  Timers are
set to the days on which paid time ends, so an alert is raised even if no
further line of that subscriber ever arrives.  Spark keeps the timers with the
stream's checkpoint: after a stop, no alert is lost or raised again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from subscriber_lake import schemas
from subscriber_lake.functions.parsing import parse_dotted_date, parse_plan_duration

DAY = 86_400_000_000  # microseconds
BEHIND = 1  # milliseconds from the watermark to the clock, so that lines of the latest moment are not late
GROUPS = 1000


def known_subscribers_as_lines(silver: DataFrame, received_at) -> DataFrame:
    """Cleaned subscribers as one delivery received at ``received_at``, to be landed before or with the first one."""
    text = {"join_date": F.date_format("join_date", "d.M.yyyy"), "plan_duration": F.col("plan_duration").cast("string"),
            "last_payment_date": F.date_format("last_payment_date", "d.M.yyyy")}
    return silver.select(F.lit("subscriber_silver").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
                         F.lit(received_at).cast("timestamp").alias("received_at"),
                         *[text.get(c, F.col(c)).alias(c) for c in schemas.SUBSCRIBER_FIELDS])


def _latest_end_per_arrival(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per subscriber and arrival, so that an account on very many lines sends few."""
    for lines in batches:
        yield lines.groupby(["user_id", "received_at"], as_index=False, dropna=False)[["arrived", "ends"]].max()


def _follow(_: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts of a group of subscribers: whose paid time ended when, and when that was noticed, in microseconds.

    The state holds, for each of them, the end of the paid time and whether
    its alert is out.  The group's timer is set to the earliest end without one.
    """
    paid = {user: (ends, alerted) for user, ends, alerted in zip(*state.get, strict=True)} if state.exists else {}
    alerts = []
    watermark = state.getCurrentWatermarkMs()
    if state.hasTimedOut:
        due = [user for user, (ends, alerted) in paid.items() if not alerted and ends // 1000 <= watermark + BEHIND]
        alerts += [(user, paid[user][0], paid[user][0]) for user in due]
        paid |= {user: (paid[user][0], True) for user in due}
    else:
        latest: dict[tuple[int, int], int] = {}
        for batch in batches:
            for user, arrived, end in zip(*(batch[c].tolist() for c in ("user_id", "arrived", "ends")), strict=True):
                latest[arrived, user] = max(end, latest.get((arrived, user), end))
        for (arrived, user), end in sorted(latest.items()):
            ends, alerted = paid.get(user, (None, True))
            if ends is not None and end <= ends:
                continue
            if not alerted and ends < arrived:
                alerts.append((user, ends, ends))
            paid[user] = end, end <= arrived
            if end <= arrived:  # it had run out before it arrived
                alerts.append((user, end, arrived))
    state.update(([*paid], [ends for ends, _ in paid.values()], [alerted for _, alerted in paid.values()]))
    waiting = [ends for ends, alerted in paid.values() if not alerted]
    if waiting:  # a timer goes off once the watermark has passed it
        state.setTimeoutTimestamp(max(min(waiting) // 1000 - BEHIND - 1, watermark + 1))
    if alerts:
        yield pd.DataFrame(alerts, columns=["user_id", "ends", "alerted"], dtype="int64")


def lapse_alerts(lines: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``user_id``, ``overdue_since`` and ``alerted_at`` for each time a subscriber's paid time runs out.

    ``lines`` is a stream of feed lines.  Micro-batches must follow each other
    in order of arrival time, and lines that arrived at the same moment belong
    in one; their order within a batch does not matter.  Subscribers share
    ``groups`` states and timers, as calls to Python cost more than the work in
    them; choose it so that each has up to a few thousand, and keep it for the
    life of a checkpoint.
    """
    months = parse_plan_duration(F.col("plan_duration"))
    paid = parse_dotted_date(F.col("last_payment_date"), "last_payment_date")
    # As fields of one struct both texts are read, so text that does not parse is never skipped.
    typed = lines.select("user_id", "received_at", F.struct(paid.alias("paid"), months.alias("months")).alias("p"))
    end = F.when(F.col("p.months") >= 1, F.unix_date(F.add_months("p.paid", F.col("p.months"))).cast("bigint") * DAY)
    payments = typed.select("user_id", "received_at", F.unix_micros("received_at").alias("arrived"), end.alias("ends"))
    reduced = payments.mapInPandas(_latest_end_per_arrival, payments.schema).withWatermark(
        "received_at", f"{BEHIND} milliseconds")
    # Naming the arrival time keeps this condition behind the clock, which lines without a payment move on too.
    payment = F.when(F.col("received_at").isNotNull(), F.col("user_id").isNotNull() & F.col("ends").isNotNull())
    alerts = reduced.where(payment).withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups))).groupBy(
        "group").applyInPandasWithState(
        _follow, "user_id bigint, ends bigint, alerted bigint",
        "users array<bigint>, ends array<bigint>, alerted array<boolean>", "append",
        GroupStateTimeout.EventTimeTimeout)
    return alerts.select("user_id", F.date_from_unix_date((F.col("ends") / DAY).cast("int")).alias("overdue_since"),
                         F.timestamp_micros("alerted").alias("alerted_at"))


def start_lapse_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, groups: int = GROUPS) -> StreamingQuery:
    """Append alerts to ``table`` as deliveries of Parquet feed files land in ``landing``, a folder or a glob."""
    alerts = lapse_alerts(spark.readStream.schema(schemas.FEED).parquet(landing), groups)
    writer = alerts.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def raised_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts of all committed micro-batches."""
    return spark.read.schema("user_id bigint, overdue_since date, alerted_at timestamp").parquet(table)
