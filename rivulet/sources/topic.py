"""Records of a message topic (Kafka-shaped rows) as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import utf8_text

TOPIC_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: redelivered copies are equal and count once."""
    return records.dropDuplicates(["partition", "offset"])


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``line`` (UTF-8 text, NULL for NULL bytes) and ``status``: ``ok``,
    ``tombstone`` (NULL value) or ``invalid`` (value not valid UTF-8; ``line`` is NULL)."""
    as_text = F.col("value").cast("string")
    valid = F.is_valid_utf8(as_text)
    status = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~valid, F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return records.select(
        *records.columns,
        utf8_text("key").alias("key_text"),
        F.when(status == "ok", as_text).alias("line"),
        status.alias("status"),
    )


def record_lines(records: DataFrame) -> DataFrame:
    """Non-NULL values decoded as lines, each invalid byte sequence replaced by U+FFFD."""
    return records.filter(F.col("value").isNotNull()).withColumn("line", utf8_text("value"))
