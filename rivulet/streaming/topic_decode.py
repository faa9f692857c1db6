"""Topic records decoded into text lines as a stream, undecodable records quarantined.

Redelivered copies of a record (same partition and offset) are dropped with Spark's streaming
de-duplication (state in the checkpoint). Decoded lines and tombstones go to one file sink,
records whose value is not valid UTF-8 go, unchanged, to a quarantine sink; both file sinks
commit exactly once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.topic import TOPIC_COLUMNS, decode_records


def run_topic_decode(spark: SparkSession, records: DataFrame, lines_dir: str, quarantine_dir: str,
                     checkpoint: str) -> None:
    """Decode every available record of the stream ``records`` (a Kafka source or landed record
    files), then stop."""
    decoded = decode_records(records.dropDuplicates(["partition", "offset"]))
    lines = (
        decoded.filter(F.col("status") != "invalid")
        .select("topic", "partition", "offset", "key_text", "line", "timestamp", "status")
        .writeStream.format("parquet").option("path", lines_dir)
        .option("checkpointLocation", f"{checkpoint}/lines").trigger(availableNow=True).start()
    )
    quarantine = (
        decoded.filter(F.col("status") == "invalid").select(*TOPIC_COLUMNS)
        .writeStream.format("parquet").option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start()
    )
    lines.awaitTermination()
    quarantine.awaitTermination()
