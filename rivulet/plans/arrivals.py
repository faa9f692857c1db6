"""Jobs over the arrival of both streams, orders and clicks: how late rows come, and how far the streams are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, millis_to_ts, strict_utc_datetime
from rivulet.operators.quantiles import exact_quantiles
from rivulet.session import store
from rivulet.sources.tables import CLICK_LOG, ORDER_EVENTS, read_table

MINUTE, HOUR = 60_000, 3_600_000


def _arrived(spark: SparkSession, table_dir: str) -> DataFrame:
    """``stream``, ``arrival_ms`` and ``at_ms`` (event time) of each record with a valid event time, counted once."""
    orders = read_table(spark, table_dir, ORDER_EVENTS).select(
        F.lit("orders").alias("stream"), "seq", "arrival_ms", F.col("event_ms").alias("at_ms"))
    clicks = read_table(spark, table_dir, CLICK_LOG).select(
        F.lit("clicks").alias("stream"), "seq", "arrival_ms", F.unix_millis(strict_utc_datetime("event_time")).alias("at_ms"))
    both = orders.unionByName(clicks).filter("at_ms IS NOT NULL").dropDuplicates(["stream", "seq"])
    return store(both.drop("seq"), "arrivals")


_ARRIVED_SQL = """a AS (
      SELECT DISTINCT 'orders' AS stream, seq, arrival_ms, event_ms AS at_ms FROM order_events WHERE event_ms IS NOT NULL
      UNION ALL
      SELECT * FROM (SELECT DISTINCT 'clicks', seq, arrival_ms,
             epoch_ms(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) AS at_ms
      FROM click_log) WHERE at_ms IS NOT NULL)"""


def arrival_lag_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact median and 99th percentile of how late orders and clicks arrive, per hour of arrival."""
    lags = _arrived(spark, table_dir).select(
        "stream", floor_to("arrival_ms", HOUR).alias("hour_ms"), (F.col("arrival_ms") - F.col("at_ms")).alias("lag_ms"))
    found = exact_quantiles(lags, ["stream", "hour_ms"], "lag_ms", {"median_lag_ms": 50, "p99_lag_ms": 99})
    return found.select("stream", millis_to_ts("hour_ms").alias("hour_start"), "rows", "median_lag_ms", "p99_lag_ms")


ARRIVAL_LAG_PERCENTILES_SQL = f"""WITH {_ARRIVED_SQL},
    l AS (SELECT stream, arrival_ms - arrival_ms % {HOUR} AS hour_ms, arrival_ms - at_ms AS lag_ms FROM a),
    r AS (SELECT *, row_number() OVER (PARTITION BY stream, hour_ms ORDER BY lag_ms) AS i,
                 count(*) OVER (PARTITION BY stream, hour_ms) AS n FROM l)
    SELECT stream, epoch_ms(hour_ms) AS hour_start, n AS rows, min(lag_ms) FILTER (WHERE 2 * i >= n) AS median_lag_ms,
           min(lag_ms) FILTER (WHERE 100 * i >= 99 * n) AS p99_lag_ms
    FROM r GROUP BY stream, hour_ms, n"""


def joint_stream_watermark(spark: SparkSession, table_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Minute by minute, how far both streams have come together, and the rows that arrive too late for it.

    A stream that is idle in a minute doesn't hold the watermark back. All that is ordered is one row per
    stream and minute.
    """
    rows = _arrived(spark, table_dir).withColumn("minute_ms", floor_to("arrival_ms", MINUTE))
    per_stream = rows.groupBy("stream", "minute_ms").agg(F.count(F.lit(1)).alias("n"), F.max("at_ms").alias("top_ms"))
    so_far = Window.partitionBy("stream").orderBy("minute_ms")
    placed = per_stream.withColumn("position_ms", F.max("top_ms").over(so_far))
    minutes = placed.groupBy("minute_ms").agg(
        *[F.coalesce(F.sum(F.when(F.col("stream") == s, F.col("n"))), F.lit(0)).alias(s) for s in ("orders", "clicks")],
        (F.min("position_ms") - delay_ms - 1).alias("limit_ms"))
    in_order = Window.orderBy("minute_ms")
    marked = minutes.withColumn("watermark_ms", F.max("limit_ms").over(in_order))
    marked = marked.withColumn("before_ms", F.lag("watermark_ms").over(in_order))
    late = rows.join(marked.select("minute_ms", "before_ms"), "minute_ms").filter("at_ms <= before_ms").groupBy("minute_ms").agg(
        F.count(F.lit(1)).alias("late_rows"))
    return marked.join(late, "minute_ms", "left").select(
        millis_to_ts("minute_ms").alias("minute_start"), "orders", "clicks", "watermark_ms",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


JOINT_STREAM_WATERMARK_SQL = f"""WITH {_ARRIVED_SQL},
    m AS (SELECT *, arrival_ms - arrival_ms % {MINUTE} AS minute_ms FROM a),
    p AS (SELECT stream, minute_ms, count(*) AS n,
                 max(max(at_ms)) OVER (PARTITION BY stream ORDER BY minute_ms) AS position_ms FROM m GROUP BY stream, minute_ms),
    l AS (SELECT minute_ms, CAST(coalesce(sum(n) FILTER (WHERE stream = 'orders'), 0) AS BIGINT) AS orders,
                 CAST(coalesce(sum(n) FILTER (WHERE stream = 'clicks'), 0) AS BIGINT) AS clicks,
                 max(min(position_ms) - 3001) OVER (ORDER BY minute_ms) AS watermark_ms FROM p GROUP BY minute_ms),
    w AS (SELECT *, lag(watermark_ms) OVER (ORDER BY minute_ms) AS before_ms FROM l)
    SELECT epoch_ms(minute_ms) AS minute_start, orders, clicks, watermark_ms,
           (SELECT count(*) FROM m WHERE m.minute_ms = w.minute_ms AND m.at_ms <= w.before_ms) AS late_rows FROM w"""
