"""Event-time windows over the order stream: watermarks, lateness, firings.

All jobs read ``order_events``, count a redelivered record (same ``seq``) once and take rows in
ascending ``seq`` (arrival order). Event time is ``event_ms``. Windows are epoch-aligned
tumbling windows ``[start, start + W)``. The watermark rule and the three lateness classes are
described in :mod:`rivulet.operators.lateness`; windows fire for the last time at end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, millis_to_ts, utc_hhmmss
from rivulet.operators.lateness import ALLOWED_LATE, ON_TIME, TOO_LATE, classify_lateness, watermark_trace
from rivulet.operators.scan import Running, running_aggregates
from rivulet.operators.windows import firing_changelog, kept_rows, window_bounds, window_firings
from rivulet.plans._common import ORDER_COLUMNS, duck_classified, order_events
from rivulet.session import scratch_uri, store

SECOND = 1000


def _money_sum() -> F.Column:
    return F.sum("money").cast("bigint").alias("money_sum")


def windowed_spend_ms(spark: SparkSession, table_dir: str, window_ms: int, delay_ms: int) -> DataFrame:
    """Spend per user per window (bounds in epoch ms), dropping rows whose window closed before
    they arrived."""
    classified = classify_lateness(order_events(spark, table_dir), window_ms, delay_ms)
    return kept_rows(classified).groupBy("user_id", "window_start_ms", "window_end_ms").agg(_money_sum())


def windowed_spend(spark: SparkSession, table_dir: str, window_ms: int, delay_ms: int) -> DataFrame:
    """Spend per user per window, dropping rows whose window closed before they arrived."""
    return windowed_spend_ms(spark, table_dir, window_ms, delay_ms).select(
        "user_id", *window_bounds(), "money_sum"
    )


def event_time_window_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user per 5 s event-time window with a 5 s watermark delay (late rows dropped)."""
    return windowed_spend(spark, table_dir, 5 * SECOND, 5 * SECOND)


def watermark_window_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user per 5 s event-time window with a 3 s watermark delay (late rows dropped)."""
    return windowed_spend(spark, table_dir, 5 * SECOND, 3 * SECOND)


def _windowed_spend_sql(window_ms: int, delay_ms: int) -> str:
    return f"""WITH {duck_classified(window_ms, delay_ms, 0)}
    SELECT user_id, epoch_ms(window_start_ms) AS window_start, epoch_ms(window_end_ms) AS window_end,
           CAST(sum(money) AS BIGINT) AS money_sum
    FROM c WHERE class = 'on_time' GROUP BY user_id, window_start_ms, window_end_ms"""


EVENT_TIME_WINDOW_SPEND_SQL = _windowed_spend_sql(5000, 5000)

WATERMARK_WINDOW_SPEND_SQL = _windowed_spend_sql(5000, 3000)


def order_id_window_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per order id (exact text) per 5 s window, 5 s delay; rows without a user still count."""
    events = order_events(spark, table_dir, need_user=False)
    classified = classify_lateness(events, 5 * SECOND, 5 * SECOND)
    return (
        kept_rows(classified)
        .groupBy("order_id", "window_start_ms", "window_end_ms")
        .agg(_money_sum())
        .select("order_id", *window_bounds(), "money_sum")
    )


ORDER_ID_WINDOW_SPEND_SQL = f"""WITH {duck_classified(5000, 5000, 0, need_user=False)}
    SELECT order_id, epoch_ms(window_start_ms) AS window_start, epoch_ms(window_end_ms) AS window_end,
           CAST(sum(money) AS BIGINT) AS money_sum
    FROM c WHERE class = 'on_time' GROUP BY order_id, window_start_ms, window_end_ms"""


def user_window_order_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """SQL over the order stream: order count, highest and lowest money per user per 5 s window
    (5 s delay), as an add-only changelog; the window bounds are not selected."""
    kept = kept_rows(classify_lateness(order_events(spark, table_dir), 5 * SECOND, 5 * SECOND))
    return spark.sql(
        """SELECT user_id, count(order_id) AS order_count, max(money) AS money_max, min(money) AS money_min,
                  true AS is_add
           FROM {orders} GROUP BY user_id, window_start_ms""",
        orders=kept,
    )


USER_WINDOW_ORDER_STATS_SQL = f"""WITH {duck_classified(5000, 5000, 0)}
    SELECT user_id, count(order_id) AS order_count, max(money) AS money_max, min(money) AS money_min,
           true AS is_add
    FROM c WHERE class = 'on_time' GROUP BY user_id, window_start_ms"""


def window_event_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user and 5 s window (3 s delay), the HH:mm:ss event times of its rows in arrival order."""
    kept = kept_rows(classify_lateness(order_events(spark, table_dir), 5 * SECOND, 3 * SECOND))
    items = F.array_sort(F.collect_list(F.struct("seq", utc_hhmmss("event_ms").alias("t"))))
    label = F.concat(F.lit("["), utc_hhmmss("window_start_ms"), F.lit("~"), utc_hhmmss("window_end_ms"), F.lit(")"))
    return (
        kept.groupBy("user_id", "window_start_ms", "window_end_ms")
        .agg(items.alias("items"))
        .select("user_id", *window_bounds(), label.alias("window_label"),
                F.transform("items", lambda x: x["t"]).alias("event_times"))
    )


WINDOW_EVENT_TIMES_SQL = f"""WITH {duck_classified(5000, 3000, 0)}
    SELECT user_id, epoch_ms(window_start_ms) AS window_start, epoch_ms(window_end_ms) AS window_end,
           '[' || strftime(epoch_ms(window_start_ms), '%H:%M:%S') || '~' || strftime(epoch_ms(window_end_ms), '%H:%M:%S') || ')' AS window_label,
           list(strftime(epoch_ms(event_ms), '%H:%M:%S') ORDER BY seq) AS event_times
    FROM c WHERE class = 'on_time' GROUP BY user_id, window_start_ms, window_end_ms"""


def watermark_trace_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per order row: the highest event time so far (all users) and the 3 s-delay watermark."""
    traced = watermark_trace(order_events(spark, table_dir, need_user=False), 3 * SECOND)
    return traced.select("seq", "user_id", "event_ms", utc_hhmmss("event_ms").alias("event_time_text"),
                         "max_event_ms", "watermark_ms")


WATERMARK_TRACE_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events WHERE event_ms IS NOT NULL),
    m AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_event_ms FROM d)
    SELECT seq, user_id, event_ms, strftime(epoch_ms(event_ms), '%H:%M:%S') AS event_time_text,
           max_event_ms, max_event_ms - 3001 AS watermark_ms
    FROM m"""


def _classified_333(spark: SparkSession, table_dir: str) -> DataFrame:
    return classify_lateness(order_events(spark, table_dir), 5 * SECOND, 3 * SECOND, 3 * SECOND)


def lateness_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order row labelled on_time, allowed_late or too_late (5 s windows, 3 s delay, 3 s lateness)."""
    return _classified_333(spark, table_dir).select(
        "seq", "user_id", millis_to_ts("window_start_ms").alias("window_start"), "hi_before_ms", "class"
    )


CLASSIFIED_333 = duck_classified(5000, 3000, 3000)

LATENESS_CLASSES_SQL = f"""WITH {CLASSIFIED_333}
    SELECT seq, user_id, epoch_ms(window_start_ms) AS window_start, hi_before_ms, class FROM c"""


def late_order_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order rows that arrive after their window's allowed lateness expired, unchanged."""
    return _classified_333(spark, table_dir).filter(F.col("class") == TOO_LATE).select(
        "seq", "order_id", "user_id", "money", "event_ms", "arrival_ms"
    )


LATE_ORDER_ROWS_SQL = f"""WITH {CLASSIFIED_333}
    SELECT seq, order_id, user_id, money, event_ms, arrival_ms FROM c WHERE class = 'too_late'"""


def late_rate_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user: on-time, allowed-late and too-late row counts and the too-late share."""
    c = F.col("class")
    counted = _classified_333(spark, table_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(c == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(c == ALLOWED_LATE, 1)).alias("allowed_late"),
        F.count(F.when(c == TOO_LATE, 1)).alias("too_late"),
    )
    return counted.withColumn("too_late_share", F.col("too_late").cast("double") / F.col("rows"))


LATE_RATE_PER_USER_SQL = f"""WITH {CLASSIFIED_333}
    SELECT user_id, count(*) AS rows,
           count(*) FILTER (WHERE class = 'on_time') AS on_time,
           count(*) FILTER (WHERE class = 'allowed_late') AS allowed_late,
           count(*) FILTER (WHERE class = 'too_late') AS too_late,
           CAST(count(*) FILTER (WHERE class = 'too_late') AS DOUBLE) / count(*) AS too_late_share
    FROM c GROUP BY user_id"""


def _firings(spark: SparkSession, table_dir: str, window_ms: int, delay_ms: int, lateness_ms: int,
             with_times: bool = False) -> DataFrame:
    classified = classify_lateness(order_events(spark, table_dir), window_ms, delay_ms, lateness_ms)
    if with_times:
        classified = classified.withColumn("t", utc_hhmmss("event_ms"))
    return window_firings(classified, ["user_id"], time_text_col="t" if with_times else None)


def allowed_lateness_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user per 5 s window, 3 s delay and 3 s allowed lateness: one row per firing,
    every allowed-late row re-emitting the window's whole updated sum."""
    return _firings(spark, table_dir, 5 * SECOND, 3 * SECOND, 3 * SECOND).select(
        "user_id", *window_bounds(), "firing_no", "row_count", "money_sum"
    )


def _firings_sql(window_ms: int, delay_ms: int, lateness_ms: int, extra: str = "") -> str:
    """DuckDB: firing 1 over the on-time rows; one firing per allowed-late row over all rows
    accepted up to it."""
    return f"""WITH {duck_classified(window_ms, delay_ms, lateness_ms)},
    a AS (SELECT * FROM c WHERE class <> 'too_late'),
    ot AS (SELECT user_id, window_start_ms, max(window_end_ms) AS window_end_ms FROM a WHERE class = 'on_time'
           GROUP BY user_id, window_start_ms),
    trig AS (
      SELECT user_id, window_start_ms, window_end_ms, CAST(NULL AS BIGINT) AS upto, 1 AS firing_no FROM ot
      UNION ALL
      SELECT l.user_id, l.window_start_ms, l.window_end_ms, l.seq AS upto,
             CAST(row_number() OVER (PARTITION BY l.user_id, l.window_start_ms ORDER BY l.seq)
                  + CASE WHEN ot.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS firing_no
      FROM a l LEFT JOIN ot ON l.user_id = ot.user_id AND l.window_start_ms = ot.window_start_ms
      WHERE l.class = 'allowed_late')
    SELECT t.user_id, epoch_ms(t.window_start_ms) AS window_start, epoch_ms(t.window_end_ms) AS window_end,
           t.firing_no, count(*) AS row_count, CAST(sum(a.money) AS BIGINT) AS money_sum{extra}
    FROM trig t JOIN a ON a.user_id = t.user_id AND a.window_start_ms = t.window_start_ms
      AND (a.class = 'on_time' OR (t.upto IS NOT NULL AND a.seq <= t.upto))
    GROUP BY t.user_id, t.window_start_ms, t.window_end_ms, t.firing_no"""


ALLOWED_LATENESS_SPEND_SQL = _firings_sql(5000, 3000, 3000)


def late_window_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Window contents per user with 3 s delay and 3 s allowed lateness: one row per firing with
    the HH:mm:ss event times of all rows accepted by then. Too-late rows are the separate late
    output (:func:`late_order_rows`); :func:`write_late_window_report` writes both."""
    return _firings(spark, table_dir, 5 * SECOND, 3 * SECOND, 3 * SECOND, with_times=True).select(
        "user_id", *window_bounds(), "firing_no", "row_count", "event_times"
    )


LATE_WINDOW_REPORT_SQL = f"""SELECT user_id, window_start, window_end, firing_no, row_count, event_times FROM (
    {_firings_sql(5000, 3000, 3000, extra=", list(strftime(epoch_ms(a.event_ms), '%H:%M:%S') ORDER BY a.seq) AS event_times")})"""


def write_late_window_report(spark: SparkSession, table_dir: str, out_dir: str) -> dict[str, str]:
    """Write the main output (firings) and the late output (too-late rows, unchanged) as two
    Parquet tables under their labels. Returns label -> path.

    Rows are classified once; the classified rows are checkpointed to the session's checkpoint
    folder (lineage cut, safe against lost executors) and both outputs are built from them.
    """
    from rivulet.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    classified = classify_lateness(order_events(spark, table_dir), 5 * SECOND, 3 * SECOND, 3 * SECOND)
    classified = classified.withColumn("t", utc_hhmmss("event_ms")).checkpoint()
    paths = {"main": f"{out_dir.rstrip('/')}/label=main", "late": f"{out_dir.rstrip('/')}/label=late"}
    firings = window_firings(classified, ["user_id"], time_text_col="t")
    firings.select("user_id", *window_bounds(), "firing_no", "row_count", "event_times") \
        .write.mode("overwrite").parquet(paths["main"])
    classified.filter(F.col("class") == TOO_LATE).select("seq", "order_id", "user_id", "money", "event_ms", "arrival_ms") \
        .write.mode("overwrite").parquet(paths["late"])
    return paths


def short_window_late_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user per 3 s window with 5 s delay and 3 s allowed lateness, one row per firing."""
    return _firings(spark, table_dir, 3 * SECOND, 5 * SECOND, 3 * SECOND).select(
        "user_id", *window_bounds(), "firing_no", "money_sum"
    )


SHORT_WINDOW_LATE_SPEND_SQL = f"""SELECT user_id, window_start, window_end, firing_no, money_sum FROM (
    {_firings_sql(3000, 5000, 3000)})"""


def short_window_too_late_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The side output of :func:`short_window_late_spend`: rows past their 3 s window's lateness."""
    classified = classify_lateness(order_events(spark, table_dir), 3 * SECOND, 5 * SECOND, 3 * SECOND)
    return classified.filter(F.col("class") == TOO_LATE).select(
        "seq", "order_id", "user_id", "money", "event_ms", "arrival_ms"
    )


SHORT_WINDOW_TOO_LATE_ROWS_SQL = f"""WITH {duck_classified(3000, 5000, 3000)}
    SELECT seq, order_id, user_id, money, event_ms, arrival_ms FROM c WHERE class = 'too_late'"""


#: Labels of the two outputs of the 3 s window job.
SPEND_LABEL, LATE_LABEL = "WindowSpend", "SeriousLateData"


def write_short_window_outputs(spark: SparkSession, table_dir: str, out_dir: str) -> dict[str, str]:
    """Write both outputs of the 3 s window job (5 s delay, 3 s lateness) under their labels: counts and
    sums of the accepted rows per user and window, and the too-late rows unchanged. Returns label -> path."""
    classified = store(classify_lateness(order_events(spark, table_dir), 3 * SECOND, 5 * SECOND, 3 * SECOND), "short-windows")
    paths = {label: f"{out_dir.rstrip('/')}/label={label}" for label in (SPEND_LABEL, LATE_LABEL)}
    kept_rows(classified, allow_late=True).groupBy("user_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("money").alias("money_sum")).write.mode("overwrite").parquet(paths[SPEND_LABEL])
    classified.filter(F.col("class") == TOO_LATE).select(*ORDER_COLUMNS).write.mode("overwrite").parquet(paths[LATE_LABEL])
    return paths


def late_spend_backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user and 3 s window with the late output added back, so that every window is complete:
    rows and sums of the accepted and the late part, and their total."""
    paths = write_short_window_outputs(spark, table_dir, scratch_uri(spark, "late-spend"))
    return with_late_rows(spark.read.parquet(paths[SPEND_LABEL]), spark.read.parquet(paths[LATE_LABEL]))


def with_late_rows(spend: DataFrame, late_rows: DataFrame) -> DataFrame:
    """The 3 s windows of ``spend`` (``user_id``, ``window_start_ms``, ``rows``, ``money_sum``) with the orders ``late_rows``
    that came too late for them."""
    none, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    accepted = spend.select(
        "user_id", "window_start_ms", F.col("rows").alias("accepted_rows"), zero.alias("late_rows"),
        F.col("money_sum").alias("accepted_sum"), none.alias("late_sum"))
    late = late_rows.select(
        "user_id", floor_to("event_ms", 3 * SECOND).alias("window_start_ms"), zero.alias("accepted_rows"),
        F.lit(1).cast("bigint").alias("late_rows"), none.alias("accepted_sum"), F.col("money").cast("bigint").alias("late_sum"))
    parts = ["accepted_rows", "late_rows", "accepted_sum", "late_sum"]
    both = accepted.unionByName(late).groupBy("user_id", "window_start_ms").agg(*[F.sum(c).alias(c) for c in parts])
    total = F.when(F.coalesce("accepted_sum", "late_sum").isNotNull(),
                   F.coalesce("accepted_sum", F.lit(0)) + F.coalesce("late_sum", F.lit(0)))
    return both.withColumn("window_end_ms", F.col("window_start_ms") + 3 * SECOND).select(
        "user_id", *window_bounds(), *parts, total.alias("corrected_sum"))


LATE_SPEND_BACKFILL_SQL = f"""WITH {duck_classified(3000, 5000, 3000)}
    SELECT user_id, epoch_ms(window_start_ms) AS window_start, epoch_ms(window_end_ms) AS window_end,
           count(*) FILTER (WHERE class <> 'too_late') AS accepted_rows, count(*) FILTER (WHERE class = 'too_late') AS late_rows,
           CAST(sum(money) FILTER (WHERE class <> 'too_late') AS BIGINT) AS accepted_sum,
           CAST(sum(money) FILTER (WHERE class = 'too_late') AS BIGINT) AS late_sum, CAST(sum(money) AS BIGINT) AS corrected_sum
    FROM c GROUP BY user_id, window_start_ms, window_end_ms"""


def window_firing_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repeated firings (5 s windows, 3 s delay, 3 s lateness) as retract-and-add messages."""
    firings = _firings(spark, table_dir, 5 * SECOND, 3 * SECOND, 3 * SECOND)
    return firing_changelog(firings, ["user_id"]).select(
        "user_id", millis_to_ts("window_start_ms").alias("window_start"), "change_no", "is_add", "money_sum"
    )


WINDOW_FIRING_CHANGELOG_SQL = f"""WITH f AS ({ALLOWED_LATENESS_SPEND_SQL}),
    p AS (SELECT *, lag(money_sum) OVER (PARTITION BY user_id, window_start ORDER BY firing_no) AS prev FROM f),
    m AS (
      SELECT user_id, window_start, firing_no, 1 AS pos, true AS is_add, money_sum FROM p WHERE firing_no = 1
      UNION ALL
      SELECT user_id, window_start, firing_no, 1, false, prev FROM p WHERE firing_no > 1 AND prev IS DISTINCT FROM money_sum
      UNION ALL
      SELECT user_id, window_start, firing_no, 2, true, money_sum FROM p WHERE firing_no > 1 AND prev IS DISTINCT FROM money_sum)
    SELECT user_id, window_start,
           CAST(row_number() OVER (PARTITION BY user_id, window_start ORDER BY firing_no, pos) AS INTEGER) AS change_no,
           is_add, money_sum
    FROM m"""


def lateness_profile_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per arrival hour: rows, largest and smallest arrival-minus-event lag, rows lagging over
    10 s, and rows too late for 5 s windows with 3 s delay and 3 s lateness."""
    events = order_events(spark, table_dir, need_user=False)
    classified = classify_lateness(events, 5 * SECOND, 3 * SECOND, 3 * SECOND)
    lag = F.col("arrival_ms") - F.col("event_ms")
    return (
        classified.withColumn("hour_ms", floor_to("arrival_ms", 3_600_000))
        .groupBy("hour_ms")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(lag).alias("max_lag_ms"),
            F.min(lag).alias("min_lag_ms"),
            F.count(F.when(lag > 10_000, 1)).alias("rows_lag_over_10s"),
            F.count(F.when(F.col("class") == TOO_LATE, 1)).alias("too_late"),
        )
        .select(millis_to_ts("hour_ms").alias("hour_start"), "rows", "max_lag_ms", "min_lag_ms",
                "rows_lag_over_10s", "too_late")
    )


LATENESS_PROFILE_HOURLY_SQL = f"""WITH {duck_classified(5000, 3000, 3000, need_user=False)}
    SELECT epoch_ms(arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000)) AS hour_start,
           count(*) AS rows, max(arrival_ms - event_ms) AS max_lag_ms, min(arrival_ms - event_ms) AS min_lag_ms,
           count(*) FILTER (WHERE arrival_ms - event_ms > 10000) AS rows_lag_over_10s,
           count(*) FILTER (WHERE class = 'too_late') AS too_late
    FROM c GROUP BY 1"""


def tumbling_window_spend_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch totals per user per 5 s event-time window over all rows, ignoring lateness."""
    events = order_events(spark, table_dir).dropDuplicates(["seq"])
    return (
        events.withColumn("window_start_ms", floor_to("event_ms", 5 * SECOND))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(5 * SECOND))
        .groupBy("user_id", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("row_count"), _money_sum(), F.max("money").alias("money_max"),
             F.min("money").alias("money_min"))
        .select("user_id", *window_bounds(), "row_count", "money_sum", "money_max", "money_min")
    )


TUMBLING_WINDOW_SPEND_ALL_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events WHERE user_id IS NOT NULL AND event_ms IS NOT NULL),
    w AS (SELECT *, event_ms - (((event_ms % 5000) + 5000) % 5000) AS ws FROM d)
    SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS row_count,
           CAST(sum(money) AS BIGINT) AS money_sum, max(money) AS money_max, min(money) AS money_min
    FROM w GROUP BY user_id, ws"""


def arrival_window_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders and spend per user per 5 s window of arrival time (the processing-time view)."""
    events = order_events(spark, table_dir, need_time=False).dropDuplicates(["seq"])
    return (
        events.withColumn("window_start_ms", floor_to("arrival_ms", 5 * SECOND))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(5 * SECOND))
        .groupBy("user_id", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("row_count"), _money_sum())
        .select("user_id", *window_bounds(), "row_count", "money_sum")
    )


ARRIVAL_WINDOW_SPEND_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events WHERE user_id IS NOT NULL),
    w AS (SELECT *, arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) AS ws FROM d)
    SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS row_count,
           CAST(sum(money) AS BIGINT) AS money_sum
    FROM w GROUP BY user_id, ws"""


def watermark_delay_choice(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders and money that each watermark delay, in whole seconds, would add to 5 s windows, and the
    share of all orders kept with it."""
    classified = classify_lateness(order_events(spark, table_dir), 5 * SECOND, 0)
    behind = F.col("hi_before_ms") - F.col("window_end_ms")
    delay = F.when(behind >= 0, F.floor(behind / SECOND) + 1).otherwise(0).cast("bigint")
    per_delay = store(classified.groupBy(delay.alias("delay_s")).agg(F.count(F.lit(1)).alias("rows"), _money_sum()), "delays")
    everything = F.lit(per_delay.agg(F.sum("rows")).first()[0]).cast("bigint")
    kept = running_aggregates(per_delay, [], ["delay_s"], [Running("rows_kept", "sum", "rows")])
    return kept.select("delay_s", "rows", "money_sum", "rows_kept", (F.col("rows_kept") / everything).alias("kept_share"))


WATERMARK_DELAY_CHOICE_SQL = f"""WITH {duck_classified(5000, 0, 0)},
    l AS (SELECT money, CASE WHEN hi_before_ms >= window_end_ms THEN (hi_before_ms - window_end_ms) // 1000 + 1 ELSE 0 END AS delay_s
          FROM c),
    g AS (SELECT delay_s, count(*) AS rows, CAST(sum(money) AS BIGINT) AS money_sum FROM l GROUP BY delay_s)
    SELECT delay_s, rows, money_sum, CAST(sum(rows) OVER (ORDER BY delay_s) AS BIGINT) AS rows_kept,
           sum(rows) OVER (ORDER BY delay_s) / sum(rows) OVER () AS kept_share FROM g"""
