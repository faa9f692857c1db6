"""Copy topic records into a table so that each (partition, offset) lands exactly once.

Redelivered copies are dropped by Spark's streaming de-duplication, whose state lives in the
checkpoint together with the source offsets; each micro-batch is written under its batch id,
so a batch replayed after a crash overwrites its own output. The table therefore holds every
offset once, whatever the stops, crashes and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.topic import TOPIC_COLUMNS
from rivulet.streaming.ledger import BatchLedger

TOPIC_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def offset_ingest_batch(table_root: str):
    ledger = BatchLedger(table_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch.select(*TOPIC_COLUMNS), "records", batch_id)

    return process


def run_offset_ingest(spark: SparkSession, source: DataFrame, table_root: str, checkpoint: str, batch_fn=None) -> None:
    """Run the ingest over a streaming DataFrame of topic records (a Kafka source, or landed
    record files) until no new input is available."""
    fn = batch_fn or offset_ingest_batch(table_root)
    deduped = source.dropDuplicates(["partition", "offset"])
    query = (
        deduped.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def landed_records(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Topic records landed as Parquet files, read as a stream in order of arrival."""
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def ingested_records(spark: SparkSession, table_root: str) -> DataFrame:
    return BatchLedger(table_root).read_all(spark, "records", TOPIC_SCHEMA).drop("batch_id")
