"""Load the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_EVENTS = "order_events"
CLICK_LOG = "click_log"
USER_SNAPSHOTS = "user_snapshots"
SENSOR_LINES = "sensor_lines"
TEXT_LINES = "text_lines"
TOPIC_MESSAGES = "topic_messages"
PRODUCT_ORDERS = "product_orders"
WORD_FREQ = "word_freq"


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into this scan."""
    return spark.read.parquet(table_path(table_dir, name))
