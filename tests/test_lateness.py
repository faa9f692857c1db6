"""Lateness classes, firings and late rows on a hand-worked sequence of timed orders.

Window 5 s, delay 3 s, allowed lateness 3 s; event_ms = 2024-01-01T00:00:00Z + offset.
"""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.operators.lateness import classify_lateness, watermark_trace
from rivulet.operators.windows import firing_changelog, kept_rows, window_firings

BASE = 1704067200000
# seq, user_id, offset ms, money, expected class
ROWS = [
    (1, 0, 1000, 10, "on_time"),
    (2, 1, 2000, 20, "on_time"),
    (3, 0, 4999, 30, "on_time"),
    (4, 0, 5000, 40, "on_time"),
    (5, 1, 7999, 5, "on_time"),
    (6, 0, 3000, 1, "on_time"),
    (7, 1, 8000, 50, "on_time"),
    (8, 0, 2000, 2, "allowed_late"),
    (9, 0, 11000, 60, "on_time"),
    (10, 0, 4000, 3, "too_late"),
    (11, 1, 6000, 7, "on_time"),
    (12, 0, 1000, 4, "too_late"),
]


def orders(spark, copies=()):
    data = [(s, f"o{s}", u, m, BASE + off, BASE + off) for s, u, off, m, _ in ROWS]
    data += [d for d in data if d[0] in copies]
    return spark.createDataFrame(data, "seq bigint, order_id string, user_id int, money int, event_ms bigint, arrival_ms bigint")


def test_classes(spark):
    classified = classify_lateness(orders(spark, copies=(3, 8)), 5000, 3000, 3000, rows_per_bucket=4)
    got = {r.seq: r["class"] for r in classified.collect()}
    assert got == {s: c for s, _, _, _, c in ROWS}


def test_watermark_trace(spark):
    traced = {r.seq: (r.max_event_ms - BASE, r.watermark_ms - BASE) for r in watermark_trace(orders(spark), 3000).collect()}
    assert traced[1] == (1000, -2001)
    assert traced[7] == (8000, 4999)
    assert traced[12] == (11000, 7999)


def test_firings_and_sums(spark):
    classified = classify_lateness(orders(spark), 5000, 3000, 3000)
    firings = window_firings(classified.withColumn("t", F.col("seq").cast("string")), ["user_id"], time_text_col="t")
    got = {(r.user_id, r.window_start_ms - BASE, r.firing_no): (r.money_sum, r.event_times) for r in firings.collect()}
    assert got == {
        (0, 0, 1): (41, ["1", "3", "6"]),
        (1, 0, 1): (20, ["2"]),
        (0, 0, 2): (43, ["1", "3", "6", "8"]),
        (0, 5000, 1): (40, ["4"]),
        (1, 5000, 1): (62, ["5", "7", "11"]),
        (0, 10000, 1): (60, ["9"]),
    }
    log = firing_changelog(firings, ["user_id"]).filter((F.col("user_id") == 0) & (F.col("window_start_ms") == BASE))
    assert sorted((r.change_no, r.is_add, r.money_sum) for r in log.collect()) == [(1, True, 41), (2, False, 41), (3, True, 43)]


def test_variants_of_the_first_window(spark):
    df = orders(spark)
    no_lateness = kept_rows(classify_lateness(df, 5000, 3000, 0))
    first = no_lateness.filter((F.col("user_id") == 0) & (F.col("window_start_ms") == BASE))
    assert first.agg(F.sum("money")).first()[0] == 41
    with_lateness = kept_rows(classify_lateness(df, 5000, 3000, 3000), allow_late=True)
    first = with_lateness.filter((F.col("user_id") == 0) & (F.col("window_start_ms") == BASE))
    assert first.agg(F.sum("money")).first()[0] == 43


def test_window_without_on_time_rows_fires_from_its_first_late_row(spark):
    data = [(1, 0, 20000, 1), (2, 5, 2000, 7), (3, 5, 3000, 8)]
    df = spark.createDataFrame(
        [(s, f"o{s}", u, m, BASE + off, BASE + off) for s, u, off, m in data],
        "seq bigint, order_id string, user_id int, money int, event_ms bigint, arrival_ms bigint",
    )
    # hi = 20000 >= end(5000) + 3000 + 3000 makes both rows too late; with a longer lateness they are allowed.
    classified = classify_lateness(df, 5000, 3000, 20000)
    got = sorted((r.user_id, r.firing_no, r.row_count, r.money_sum) for r in window_firings(classified, ["user_id"]).collect())
    assert got == [(0, 1, 1, 1), (5, 1, 1, 7), (5, 2, 2, 15)]


def test_timestamps_are_instants(spark):
    from rivulet.functions.columns import millis_to_ts

    ts = spark.range(1).select(millis_to_ts(F.lit(BASE)).alias("t")).first().t
    assert ts == dt.datetime(2024, 1, 1)
