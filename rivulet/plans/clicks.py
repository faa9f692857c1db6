"""Jobs over the click log: event-time text validation per-minute click counts, trending products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, millis_to_ts, strict_utc_datetime
from rivulet.sources.tables import CLICK_LOG, read_table


def _clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, CLICK_LOG).dropDuplicates(["seq"])


def click_time_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each click's event time parsed as a UTC timestamp and flagged ok / malformed / null."""
    clicks = _clicks(spark, table_dir)
    ts = strict_utc_datetime("event_time")
    status = (
        F.when(F.col("event_time").isNull(), F.lit("null"))
        .when(ts.isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return clicks.select("seq", "event_time", ts.alias("event_ts"), status.alias("status"))


CLICK_TIME_VALIDATION_SQL = """WITH c AS (SELECT DISTINCT seq, event_time FROM click_log),
    p AS (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_ts FROM c)
    SELECT seq, event_time, event_ts,
           CASE WHEN event_time IS NULL THEN 'null' WHEN event_ts IS NULL THEN 'malformed' ELSE 'ok' END AS status
    FROM p"""


def write_click_time_quarantine(spark: SparkSession, table_dir: str, out_path: str) -> None:
    """Write the clicks whose event time is malformed to their own quarantine table."""
    clicks = _clicks(spark, table_dir)
    bad = clicks.filter(F.col("event_time").isNotNull() & strict_utc_datetime("event_time").isNull())
    bad.write.mode("overwrite").parquet(out_path)


def click_window_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks, distinct users and distinct products per event type per one-minute window.

    A redelivered click repeats its ``seq``, so counting distinct ``seq`` counts each click once
    and no separate de-duplication shuffle is needed (the other two counts ignore copies anyway).
    """
    clicks = read_table(spark, table_dir, CLICK_LOG).withColumn("ts", strict_utc_datetime("event_time"))
    return (
        clicks.filter(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("minute", "ts").alias("window_start"), "event_type")
        .agg(
            F.count_distinct("seq").alias("clicks"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("products"),
        )
    )


CLICK_WINDOW_COUNTS_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log),
    p AS (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM c)
    SELECT date_trunc('minute', ts) AS window_start, event_type, count(*) AS clicks,
           count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
    FROM p WHERE ts IS NOT NULL GROUP BY 1, 2"""


def click_window_lateness(spark: SparkSession, table_dir: str, window_ms: int = 60_000, delay_ms: int = 5_000) -> DataFrame:
    """Clicks per event type per one-minute event-time window under a 5 s watermark delay, with
    the clicks that arrived after their window closed counted separately instead of dropped.

    Clicks with a valid event time are taken in arrival (``seq``) order; a click is late when the
    highest event time among earlier clicks (all types) has reached its window end plus the delay.
    """
    from rivulet.operators.lateness import ON_TIME, classify_lateness

    parsed = _clicks(spark, table_dir).withColumn("ts", strict_utc_datetime("event_time")).filter(F.col("ts").isNotNull())
    timed = parsed.select("seq", "event_type", F.unix_millis("ts").alias("event_ms"))
    classified = classify_lateness(timed, window_ms, delay_ms)
    on_time = F.col("class") == ON_TIME
    return (
        classified.groupBy("window_start_ms", "event_type")
        .agg(F.count(F.when(on_time, 1)).alias("clicks"), F.count(F.when(~on_time, 1)).alias("late_clicks"))
        .select(F.timestamp_millis("window_start_ms").alias("window_start"), "event_type", "clicks", "late_clicks")
    )


CLICK_WINDOW_LATENESS_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log),
    p AS (SELECT seq, event_type,
                 CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM c),
    t AS (SELECT seq, event_type, epoch_ms(ts) AS event_ms FROM p WHERE ts IS NOT NULL),
    s AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi,
                 event_ms - (((event_ms % 60000) + 60000) % 60000) AS ws FROM t)
    SELECT epoch_ms(ws) AS window_start, event_type,
           count(*) FILTER (WHERE hi IS NULL OR hi < ws + 60000 + 5000) AS clicks,
           count(*) FILTER (WHERE NOT (hi IS NULL OR hi < ws + 60000 + 5000)) AS late_clicks
    FROM s GROUP BY ws, event_type"""


def trending_products(spark: SparkSession, table_dir: str, top: int = 10, window_ms: int = 3_600_000,
                      step_ms: int = 300_000) -> DataFrame:
    """The ``top`` most clicked products of each hour, renewed every five minutes of event time.

    Clicks are counted per product and step first; only these counts are copied into the twelve
    windows that hold the step.
    """
    clicks = _clicks(spark, table_dir).filter(F.col("product_id").isNotNull())
    timed = clicks.select("product_id", F.unix_millis(strict_utc_datetime("event_time")).alias("ms")).filter("ms IS NOT NULL")
    steps = timed.groupBy("product_id", floor_to("ms", step_ms).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    starts = F.sequence(F.col("step") - (window_ms - step_ms), F.col("step"), F.lit(step_ms).cast("bigint"))
    counts = steps.select("product_id", "n", F.explode(starts).alias("start")).groupBy("start", "product_id").agg(
        F.sum("n").alias("clicks"))
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("clicks"), "product_id"))
    return counts.withColumn("place", place).filter(F.col("place") <= top).select(
        millis_to_ts("start").alias("window_start"), millis_to_ts(F.col("start") + window_ms).alias("window_end"),
        "place", "product_id", "clicks")


TRENDING_PRODUCTS_SQL = """WITH p AS (
      SELECT product_id, epoch_ms(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                       THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) AS ms
      FROM (SELECT DISTINCT * FROM click_log) WHERE product_id IS NOT NULL),
    w AS (SELECT product_id, ms - (((ms % 300000) + 300000) % 300000) - 300000 * k AS start
          FROM p, range(12) AS r(k) WHERE ms IS NOT NULL),
    n AS (SELECT start, product_id, count(*) AS clicks FROM w GROUP BY ALL)
    SELECT epoch_ms(start) AS window_start, epoch_ms(start + 3600000) AS window_end,
           row_number() OVER (PARTITION BY start ORDER BY clicks DESC, product_id) AS place, product_id, clicks
    FROM n QUALIFY place <= 10"""
