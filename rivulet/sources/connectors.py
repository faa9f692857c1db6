"""Sources and sinks of external systems: a bounded range, Kafka topics and JDBC tables.

The Kafka connector and JDBC drivers are deployment dependencies. These functions only build
the readers and writers; they fail at run time when the connector or driver is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """A parallel range of longs ``value`` with **both** ends included."""
    return spark.range(first, last + 1, numPartitions=partitions).withColumnRenamed("id", "value")


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A topic as a stream of records (``topic, partition, offset, key, value, timestamp``).

    Offsets are tracked in the query's checkpoint, not in a consumer group, so a restarted
    query resumes exactly where its last committed batch ended.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("topic", "partition", "offset", "key", "value", "timestamp")
    )


def kafka_message_batch(bootstrap_servers: str, topic: str, key_col: str, value_col: str):
    """A ``foreachBatch`` writer that sends a batch's rows to a topic (key and value as text).

    Spark's Kafka writer is at-least-once: a replayed batch may send its messages again. Keys
    and values are deterministic per batch (for the word count, ``word`` and ``word:count``), so
    a consumer can drop repeats by ``(key, value)``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )

    return write


def jdbc_snapshot(spark: SparkSession, url: str, table: str, columns: list[str], snapshot_id: int, loaded_ms: int,
                  properties: dict | None = None, partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 1) -> DataFrame:
    """One full read of a dimension table as snapshot rows (``snapshot_id``, ``loaded_ms``,
    ``row_no`` and ``columns``). Large tables are read in ``partitions`` ranges of
    ``partition_column``. ``row_no`` orders the rows of the read."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    rows = reader.load().select(*columns)
    return rows.select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        F.lit(loaded_ms).cast("bigint").alias("loaded_ms"),
        F.monotonically_increasing_id().alias("row_no"),
        *columns,
    )


def append_jdbc_snapshot(spark: SparkSession, url: str, table: str, columns: list[str], snapshots_path: str,
                         snapshot_id: int, loaded_ms: int, properties: dict | None = None, **partitioning) -> None:
    """Take one full read of a JDBC dimension table and append it, at once, to the Parquet
    snapshots table. A DataFrame over JDBC re-reads the table whenever it is used, so a read
    must be written when it is taken to stay the snapshot of that moment."""
    read = jdbc_snapshot(spark, url, table, columns, snapshot_id, loaded_ms, properties, **partitioning)
    read.write.mode("append").parquet(snapshots_path)
