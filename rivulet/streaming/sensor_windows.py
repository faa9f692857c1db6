"""Cars per sensor per window of arrival time, as a stream, with a quarantine of bad lines.

The window is taken from the stored arrival column or, live, from the wall clock. Every micro-batch
writes what its own lines add to each window, and its rejected lines with their reason, under its
batch id. The results are the sums of these parts. So a line counts in its window however late it
lands, windows that are still open can be read at any time, and a batch that runs again replaces
its part. Redelivered lines (equal ``seq``) count once; the stream's state keeps their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, parse_sensor_line
from rivulet.streaming.ledger import BatchLedger

SENSOR_SCHEMA = "seq bigint, arrival_ms bigint, line string"
_PARTS = "sensor_id string, window_start_ms bigint, car_count bigint"
_REJECTS = "seq bigint, arrival_ms bigint, line string, status string"


def sensor_batch(spark: SparkSession, root: str, window_ms: int = 5000, arrival_col: str | None = "arrival_ms"):
    """The ``foreachBatch`` function; without ``arrival_col`` lines arrive when their batch is processed."""
    ledger = BatchLedger(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrival = F.col(arrival_col) if arrival_col else F.unix_millis(F.current_timestamp())
        parsed = parse_sensor_line(batch).withColumn("window_start_ms", floor_to(arrival, window_ms))
        ledger.write(parsed.filter("status = 'ok'").groupBy("sensor_id", "window_start_ms").agg(
            F.sum("car_count").alias("car_count")), "sums", batch_id)
        ledger.write(parsed.filter("status <> 'ok'").select("seq", "arrival_ms", "line", "status"), "rejects", batch_id)

    return process


def run_sensor_windows(spark: SparkSession, landing: str, root: str, checkpoint: str, window_ms: int = 5000,
                       arrival_col: str | None = "arrival_ms", files_per_batch: int = 1000) -> None:
    """Process the lines that have landed since the last run, then stop."""
    lines = spark.readStream.schema(SENSOR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = lines.dropDuplicates(["seq"]).writeStream.foreachBatch(sensor_batch(spark, root, window_ms, arrival_col)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def sensor_window_sums(spark: SparkSession, root: str, window_ms: int = 5000) -> DataFrame:
    """Cars per sensor and window over all lines so far."""
    parts = BatchLedger(root).read_all(spark, "sums", _PARTS)
    return parts.groupBy("sensor_id", "window_start_ms").agg(F.sum("car_count").alias("car_count")).select(
        "sensor_id", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"), "car_count")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return BatchLedger(root).read_all(spark, "rejects", _REJECTS).drop("batch_id")
