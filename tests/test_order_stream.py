"""Lateness on an order stream derived from the shared ``events`` table, with fixed disorder.

Each event becomes an order (seq = event_id, money in cents) whose event time is pushed back by
``(event_id * 7 % 10)`` hours, and windows, delay and lateness are scaled from seconds to hours.
The expected counts were worked out independently of this code.
"""

import os

from pyspark.sql import functions as F

from rivulet.operators.lateness import classify_lateness
from rivulet.operators.windows import window_firings

HOUR = 3_600_000


def order_stream(spark, table_dir):
    events = spark.read.parquet(os.path.join(table_dir, "events.parquet"))
    return events.select(
        F.col("event_id").alias("seq"),
        F.col("event_id").cast("string").alias("order_id"),
        F.col("user_id"),
        F.round(F.col("value") * 100).cast("bigint").alias("money"),
        (F.unix_millis(F.to_utc_timestamp(F.col("ts").cast("timestamp"), "UTC")) - (F.col("event_id") * 7 % 10) * HOUR)
        .alias("event_ms"),
    )


def test_lateness_counts_on_the_derived_order_stream(spark, sf001):
    classified = classify_lateness(order_stream(spark, sf001), 5 * HOUR, 3 * HOUR, 3 * HOUR, rows_per_bucket=1500)
    counts = {r["class"]: r["count"] for r in classified.groupBy("class").count().collect()}
    assert counts == {"on_time": 6314, "allowed_late": 2667, "too_late": 1019}
    firings = window_firings(classified, ["user_id"])
    assert firings.count() == 8153
    assert firings.select("user_id", "window_start_ms").distinct().count() == 7350
    windows = order_stream(spark, sf001).select("user_id", (F.col("event_ms") - F.pmod("event_ms", F.lit(5 * HOUR))).alias("w"))
    assert windows.distinct().count() == 8000
