"""Tumbling event-time windows with Spark's own watermark (``withWatermark`` + ``window``).

This is the cheapest streaming form: the state is one partial sum per open window (and the
recent record ids for de-duplication), evicted when Spark's watermark (the highest event time
of earlier micro-batches minus the delay) passes, and results are appended once per window.
Spark decides lateness per micro-batch against that watermark: a record whose event time is
behind it is dropped, even when the exact per-record rule of :mod:`rivulet.operators.lateness`
(which compares the window end, not the record's time) would keep it. Windows still open when
input stops are not emitted until later data moves the watermark. Use
:mod:`rivulet.streaming.window_spend` when results must equal the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def native_window_spend(orders: DataFrame, window: str = "5 seconds", delay: str = "3 seconds") -> DataFrame:
    """Spend per user per tumbling event-time window, with Spark's watermark; redelivered copies
    (same ``seq``) count once."""
    timed = orders.filter(F.col("user_id").isNotNull() & F.col("event_ms").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("event_ms")
    )
    # Copies share seq and event time, so de-duplicating on both drops them exactly while the
    # watermark lets Spark evict the de-duplication state.
    return (
        timed.withWatermark("event_time", delay)
        .dropDuplicates(["seq", "event_time"])
        .groupBy("user_id", F.window("event_time", window))
        .agg(F.sum("money").cast("bigint").alias("money_sum"))
        .select("user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "money_sum")
    )


def run_native_window_spend(spark: SparkSession, orders: DataFrame, out_dir: str, checkpoint: str,
                            window: str = "5 seconds", delay: str = "3 seconds") -> None:
    """Append each window's spend, once it is final, to a Parquet table (exactly once through
    the file sink's commit log), processing all available input and then stopping."""
    query = (
        native_window_spend(orders, window, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
