"""Jobs over raw ``sensorId,count`` lines from traffic sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, parse_sensor_line
from rivulet.operators.windows import window_bounds
from rivulet.sources.tables import SENSOR_LINES, read_table


def parsed_sensor_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct sensor lines with ``status``, ``sensor_id`` and ``car_count`` (NULL unless ok)."""
    lines = read_table(spark, table_dir, SENSOR_LINES).dropDuplicates(["seq"])
    return parse_sensor_line(lines.select("seq", "arrival_ms", "line"))


def parse_sensor_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate and parse sensor lines into typed rows, with a reason for every rejected line."""
    return parsed_sensor_lines(spark, table_dir).select("seq", "line", "status", "sensor_id", "car_count")


def write_sensor_quarantine(spark: SparkSession, table_dir: str, out_path: str) -> None:
    """Quarantine rejected lines (with their status) to their own table."""
    parsed_sensor_lines(spark, table_dir).filter(F.col("status") != "ok").write.mode("overwrite").parquet(out_path)


def sensor_processing_time_sum(spark: SparkSession, table_dir: str, window_ms: int = 5000) -> DataFrame:
    """Cars per sensor per 5 s window of arrival time (a stored column, not the wall clock);
    rejected lines are not counted."""
    ok = parsed_sensor_lines(spark, table_dir).filter(F.col("status") == "ok")
    start = floor_to("arrival_ms", window_ms)
    return (
        ok.withColumn("window_start_ms", start)
        .withColumn("window_end_ms", start + F.lit(window_ms))
        .groupBy("sensor_id", "window_start_ms", "window_end_ms")
        .agg(F.sum("car_count").cast("bigint").alias("car_count"))
        .select("sensor_id", *window_bounds(), "car_count")
    )


def sensor_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cars and valid lines per sensor over the whole input, plus one row (sensor NULL) with the
    number of rejected lines, present also when no line was rejected."""
    parsed = parsed_sensor_lines(spark, table_dir)
    ok = F.col("status") == "ok"
    grouped = parsed.groupBy(F.when(ok, F.col("sensor_id")).alias("sensor_id"), ok.alias("_ok")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("car_count").cast("bigint").alias("car_count")
    )
    no_rejects = spark.range(1).select(
        F.lit(None).cast("string").alias("sensor_id"), F.lit(False).alias("_ok"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast("bigint").alias("car_count"),
    )
    # The grouped rows are one per sensor; merging the zero row into them is a small aggregate.
    return (
        grouped.unionByName(no_rejects)
        .groupBy("sensor_id", "_ok")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("car_count").cast("bigint").alias("car_count"))
        .select("sensor_id", "lines", F.when(F.col("_ok"), F.col("car_count")).alias("car_count"))
    )


def _parsed_sensor_sql() -> str:
    """DuckDB text of the line parser; the digit map is the one the Spark parser uses."""
    from rivulet.functions.columns import _DIGITS_FROM, _DIGITS_TO

    return f"""d AS (SELECT DISTINCT seq, arrival_ms, line FROM sensor_lines),
    t AS (SELECT *, regexp_replace(line, ',+$', '') AS tl FROM d),
    f AS (SELECT *, CASE WHEN tl = '' THEN 0 ELSE len(string_split(tl, ',')) END AS nf,
                 string_split(tl, ',')[1] AS f1, string_split(tl, ',')[2] AS raw FROM t),
    g AS (SELECT *, ltrim(translate(regexp_replace(raw, '^[+-]', ''), '{_DIGITS_FROM}', '{_DIGITS_TO}'), '0') AS sig FROM f),
    h AS (SELECT *, CASE WHEN length(sig) <= 10 THEN
                      (CASE WHEN starts_with(raw, '-') THEN -1 ELSE 1 END) * TRY_CAST(CASE WHEN sig = '' THEN '0' ELSE sig END AS BIGINT)
                    END AS v FROM g),
    p AS (SELECT seq, arrival_ms, line,
            CASE WHEN line IS NULL THEN 'null_line' WHEN nf < 2 THEN 'missing_count'
                 WHEN NOT regexp_full_match(raw, '[+-]?\\p{{Nd}}+') THEN 'bad_count'
                 WHEN v IS NULL OR v < -2147483648 OR v > 2147483647 THEN 'out_of_range' ELSE 'ok' END AS status,
            f1, v FROM h),
    parsed AS (SELECT seq, arrival_ms, line, status, CASE WHEN status = 'ok' THEN f1 END AS sensor_id,
                      CASE WHEN status = 'ok' THEN CAST(v AS INTEGER) END AS car_count FROM p)"""


PARSE_SENSOR_LINES_SQL = f"""WITH {_parsed_sensor_sql()}
    SELECT seq, line, status, sensor_id, car_count FROM parsed"""

SENSOR_PROCESSING_TIME_SUM_SQL = f"""WITH {_parsed_sensor_sql()}
    SELECT sensor_id, epoch_ms(arrival_ms - (((arrival_ms % 5000) + 5000) % 5000)) AS window_start,
           epoch_ms(arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) + 5000) AS window_end,
           CAST(sum(car_count) AS BIGINT) AS car_count
    FROM parsed WHERE status = 'ok' GROUP BY 1, 2, 3"""

SENSOR_DAILY_TOTALS_SQL = f"""WITH {_parsed_sensor_sql()}
    SELECT sensor_id, count(*) AS lines, CAST(sum(car_count) AS BIGINT) AS car_count FROM parsed
    WHERE status = 'ok' GROUP BY sensor_id
    UNION ALL SELECT NULL, count(*), NULL FROM parsed WHERE status <> 'ok'"""


def sensor_health_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sensor and arrival hour: lines received, lines rejected (with a sensor id in field 1)
    and cars counted, to watch a sensor feed degrade. Lines without a usable sensor id (NULL or
    fewer than two fields) are grouped under a NULL sensor."""
    parsed = parsed_sensor_lines(spark, table_dir)
    field1 = F.when(F.col("status").isin("ok", "bad_count", "out_of_range"),
                    F.try_element_at(F.split(F.rtrim("line", F.lit(",")), ",", -1), F.lit(1)))
    return (
        parsed.withColumn("hour_ms", floor_to("arrival_ms", 3_600_000))
        .groupBy(field1.alias("sensor_id"), "hour_ms")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") != "ok", 1)).alias("rejected"),
            F.coalesce(F.sum("car_count"), F.lit(0)).cast("bigint").alias("car_count"),
        )
        .select("sensor_id", F.timestamp_millis("hour_ms").alias("hour_start"), "lines", "rejected", "car_count")
    )


SENSOR_HEALTH_HOURLY_SQL = f"""WITH {_parsed_sensor_sql()}
    SELECT CASE WHEN status IN ('ok', 'bad_count', 'out_of_range')
                THEN string_split(regexp_replace(line, ',+$', ''), ',')[1] END AS sensor_id,
           epoch_ms(arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000)) AS hour_start,
           count(*) AS lines, count(*) FILTER (WHERE status <> 'ok') AS rejected,
           CAST(coalesce(sum(car_count), 0) AS BIGINT) AS car_count
    FROM parsed GROUP BY 1, 2"""
