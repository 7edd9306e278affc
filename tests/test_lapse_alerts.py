"""Alerts for lapsed subscribers on made-up deliveries, with a stop after each of them."""

from __future__ import annotations

import datetime as dt
import tempfile

from subscriber_lake import schemas
from subscriber_lake.streaming import lapse_alerts


def test_alerts_over_three_runs(spark):
    base = tempfile.mkdtemp(prefix="run-")
    known = spark.createDataFrame(
        [{**dict.fromkeys(schemas.SILVER.fieldNames()), "user_id": user, "last_payment_date": dt.date(2023, 12, day),
          "plan_duration": 1} for user, day in [(1, 5), (2, 20), (3, 1)]], schemas.SILVER)
    waves = [
        [("2024-01-02 10:00", 4, "1.1.2024", "1 Month"), ("2024-01-02 10:00", 4, "1.1.2024", "1 Month"),
         ("2024-01-02 10:00", None, "1.1.2024", "1 Month"), ("2024-01-04 10:00", 3, "03.01.2024", "1 Month")],
        [("2024-01-20 00:00", 2, "20.01.2024", "1 Month"),  # paid at the very moment its time runs out
         ("2024-01-19 09:00", 4, None, "1 Month"), ("2024-01-19 09:00", 5, "1.1.2023", "0 Month")],
        [("2024-02-01 08:00", 1, "31.1.2024", "1 Month"), ("2024-02-01 08:00", 4, "1.1.2024", "1 Month"),
         ("2024-02-03 00:00", 6, None, None)],  # moves the clock to the moment subscriber 3 runs out
    ]
    raised = []
    for number, wave in enumerate(waves):
        lines = spark.createDataFrame(
            [{**dict.fromkeys(schemas.FEED.fieldNames()), "file_name": "a", "line_no": i, "user_id": user,
              "received_at": dt.datetime.fromisoformat(at), "last_payment_date": paid, "plan_duration": duration}
             for i, (at, user, paid, duration) in enumerate(wave)], schemas.FEED)
        if number == 0:
            lines = lines.unionByName(lapse_alerts.known_subscribers_as_lines(known, dt.datetime(2024, 1, 2, 10)))
        lines.write.parquet(f"{base}/landing/{number}")
        lapse_alerts.start_lapse_alerts(spark, f"{base}/landing/*", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
        raised.append(sorted((r.user_id, str(r.overdue_since), str(r.alerted_at))
                             for r in lapse_alerts.raised_alerts(spark, f"{base}/alerts").collect()))
    first = [(3, "2024-01-01", "2024-01-02 10:00:00")]
    second = [(1, "2024-01-05", "2024-01-05 00:00:00"), *first]
    assert raised == [first, second, [*second, (3, "2024-02-03", "2024-02-03 00:00:00"), (4, "2024-02-01", "2024-02-01 00:00:00")]]
