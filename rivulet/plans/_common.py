"""Inputs shared by the jobs: the order events with the cleaning every windowed job applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import ORDER_EVENTS, read_table

ORDER_COLUMNS = ["seq", "order_id", "user_id", "money", "event_ms", "arrival_ms"]


def order_events(spark: SparkSession, table_dir: str, need_user: bool = True, need_time: bool = True) -> DataFrame:
    """Order events without rows lacking a user (when windows are per user) or an event time.

    Copies of a record (equal ``seq``) are left in; the operators drop them inside their own
    exchange. The filters reach the Parquet scan as pushed filters.
    """
    df = read_table(spark, table_dir, ORDER_EVENTS)
    if need_user:
        df = df.filter(F.col("user_id").isNotNull())
    if need_time:
        df = df.filter(F.col("event_ms").isNotNull())
    return df


# DuckDB: the order events with copies removed (copies are equal in every column).
DEDUPED_ORDERS_SQL = "SELECT DISTINCT * FROM order_events"


def duck_classified(window_ms: int, delay_ms: int, lateness_ms: int, need_user: bool = True) -> str:
    """DuckDB text of the lateness classification, for the SQL constants of the jobs."""
    user_filter = "user_id IS NOT NULL AND " if need_user else ""
    return f"""
    d AS (SELECT DISTINCT * FROM order_events WHERE {user_filter}event_ms IS NOT NULL),
    s AS (
      SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi_before_ms,
             event_ms - (((event_ms % {window_ms}) + {window_ms}) % {window_ms}) AS window_start_ms
      FROM d),
    c AS (
      SELECT *, window_start_ms + {window_ms} AS window_end_ms,
             CASE WHEN hi_before_ms IS NULL OR hi_before_ms < window_start_ms + {window_ms} + {delay_ms} THEN 'on_time'
                  WHEN hi_before_ms < window_start_ms + {window_ms} + {delay_ms + lateness_ms} THEN 'allowed_late'
                  ELSE 'too_late' END AS class
      FROM s)"""
