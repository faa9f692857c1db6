"""Streaming jobs: equal to the batch result however the input is cut into batches, and after a
failure and a restart on the same checkpoint."""

import os

import pytest
from pyspark.sql.utils import StreamingQueryException

import compare
from rivulet.plans import event_time, text
from rivulet.streaming.file_ingest import ingested_lines, run_file_ingest
from rivulet.streaming.offset_ingest import ingested_records, landed_records, run_offset_ingest
from rivulet.streaming.window_spend import run_window_spend_stream, window_spend_batch, window_spend_results
from rivulet.streaming.word_count import run_word_count, word_count_batch, word_count_messages


class CrashAfter:
    """Runs a batch function, then fails the given batch ids once (as if the process died
    before the batch was committed)."""

    def __init__(self, fn, ids, marker_dir):
        self.fn, self.ids, self.marker_dir = fn, set(ids), marker_dir

    def __call__(self, batch, batch_id):
        self.fn(batch, batch_id)
        marker = os.path.join(self.marker_dir, f"crashed-{batch_id}")
        if batch_id in self.ids and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("simulated crash")


def land_in_order(spark, df, order_col, n, tmp_path, name):
    staging = str(tmp_path / f"{name}-staging")
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    landing = tmp_path / f"{name}-landing"
    landing.mkdir()
    t = 1_700_000_000
    paths = []
    for f in files:
        target = landing / f
        target.write_bytes((tmp_path / f"{name}-staging" / f).read_bytes())
        os.utime(target, (t, t))
        t += 10
        paths.append(target)
    return str(landing)


@pytest.mark.parametrize("n_files", [1, 5])
def test_window_spend_stream_equals_batch(spark, sf001, tmp_path, n_files):
    events = spark.read.parquet(os.path.join(sf001, "order_events.parquet"))
    landing = land_in_order(spark, events, "seq", n_files, tmp_path, "orders")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(window_spend_batch(spark, root, 5000, 5000), {min(2, n_files - 1)}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_window_spend_stream(spark, landing, root, ckpt, batch_fn=fn)
    run_window_spend_stream(spark, landing, root, ckpt, batch_fn=fn)
    got = compare.spark_rows(window_spend_results(spark, root))[1]
    want = compare.spark_rows(event_time.event_time_window_spend(spark, sf001))[1]
    assert compare.same_bag(got, want)


def test_word_count_stream_equals_batch(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(odd_dir, "text_lines.parquet"))
    landing = land_in_order(spark, lines, "seq", 3, tmp_path, "lines")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    fn = CrashAfter(word_count_batch(spark, root), {1}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_word_count(spark, stream, root, ckpt, batch_fn=fn)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    run_word_count(spark, stream, root, ckpt, batch_fn=fn)
    got = compare.spark_rows(word_count_messages(spark, root))[1]
    want = compare.spark_rows(text.stream_word_count(spark, odd_dir))[1]
    assert compare.same_bag(got, want)


@pytest.mark.parametrize("rows_per_range", [1_000_000, 3])
def test_word_count_reads_a_batch_once(spark, tmp_path, monkeypatch, rows_per_range):
    from rivulet.streaming import word_count

    # With small ranges, words are cut into several.
    monkeypatch.setattr(word_count, "DEFAULT_ROWS_PER_BUCKET", rows_per_range)
    read, process = spark.sparkContext.accumulator(0), word_count_batch(spark, str(tmp_path))

    def seen(row):
        read.add(1)
        return row

    want, total = [], {}
    for batch_id, lines in enumerate([["a b a", "", None, "  "], ["a a", " a", "c b a a"], [None]]):
        rows = [(10 * batch_id + i, line) for i, line in enumerate(lines)]
        for seq, line in rows:
            for i, word in enumerate([] if line in (None, "  ") else line.split(" ")):
                total[word] = total.get(word, 0) + 1
                want.append((seq, i + 1, word, total[word], f"{word}:{total[word]}"))
        for _ in range(2):  # as after a crash
            read.value = 0
            process(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), "seq bigint, line string"), batch_id)
            assert read.value == len(rows)
    assert sorted(tuple(r) for r in word_count_messages(spark, str(tmp_path)).collect()) == sorted(want)
    assert {r["word"]: r["count"] for r in word_count.word_totals(spark, str(tmp_path)).collect()} == total


def test_offset_ingest_lands_each_offset_once(spark, odd_dir, tmp_path):
    records = spark.read.parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    landing = land_in_order(spark, records, "offset", 4, tmp_path, "records")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    from rivulet.streaming.offset_ingest import offset_ingest_batch

    fn = CrashAfter(offset_ingest_batch(root), {1}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_offset_ingest(spark, landed_records(spark, landing), root, ckpt, batch_fn=fn)
    run_offset_ingest(spark, landed_records(spark, landing), root, ckpt, batch_fn=fn)
    got = compare.spark_rows(ingested_records(spark, root))[1]
    want = compare.spark_rows(records.dropDuplicates(["partition", "offset"]))[1]
    assert compare.same_bag(got, want)


def test_file_ingest_reads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "d").mkdir(parents=True)
    (landing / "d" / "one.txt").write_bytes(b"a b\r\n\nc\n")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_file_ingest(spark, str(landing), root, ckpt)
    (landing / "two.txt").write_bytes(b"x\n")
    run_file_ingest(spark, str(landing), root, ckpt)
    run_file_ingest(spark, str(landing), root, ckpt)
    got = sorted(tuple(r) for r in ingested_lines(spark, root).collect())
    assert got == [("d/one.txt", 1, "a b"), ("d/one.txt", 2, ""), ("d/one.txt", 3, "c"), ("two.txt", 1, "x")]


def test_keyed_running_max_stream_equals_batch(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.operators.scan import Running
    from rivulet.plans import orders
    from rivulet.streaming.running import keyed_running_batch, run_keyed_running, running_rows

    events = spark.read.parquet(os.path.join(odd_dir, "order_events.parquet"))
    landing = land_in_order(spark, events, "seq", 3, tmp_path, "orders")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = keyed_running_batch(spark, root, ["user_id"], [Running("max_money", "max", "money")],
                             ["seq", "user_id", "money", "max_money"])

    def stream():
        return (spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(landing)
                .filter(F.col("user_id").isNotNull()))

    with pytest.raises(StreamingQueryException):
        run_keyed_running(spark, stream(), CrashAfter(fn, {1}, str(tmp_path)), ckpt)
    run_keyed_running(spark, stream(), CrashAfter(fn, {1}, str(tmp_path)), ckpt)
    got = compare.spark_rows(running_rows(spark, root, "seq bigint, user_id int, money int, max_money int"))[1]
    want = compare.spark_rows(orders.keyed_running_max(spark, odd_dir))[1]
    assert compare.same_bag(got, want)


def test_click_enrichment_stream_equals_batch(spark, sf001, tmp_path):
    from rivulet.plans import enrichment
    from rivulet.streaming.click_enrichment import (click_enrichment_batch, enriched_clicks, rejected_clicks,
                                                    run_click_enrichment)

    clicks = spark.read.parquet(os.path.join(sf001, "click_log.parquet"))
    landing = land_in_order(spark, clicks, "seq", 3, tmp_path, "clicks")
    snaps = os.path.join(sf001, "user_snapshots.parquet")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(click_enrichment_batch(spark, snaps, root), {1}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_click_enrichment(spark, landing, snaps, root, ckpt, batch_fn=fn)
    run_click_enrichment(spark, landing, snaps, root, ckpt, batch_fn=fn)
    assert compare.same_bag(compare.spark_rows(enriched_clicks(spark, root))[1],
                            compare.spark_rows(enrichment.click_profile_enrichment(spark, sf001))[1])
    assert compare.same_bag(compare.spark_rows(rejected_clicks(spark, root))[1],
                            compare.spark_rows(enrichment.enrichment_rejects(spark, sf001))[1])


def test_native_watermark_windows(spark, tmp_path):
    """Spark's own watermark on the hand-worked timed orders, one row per micro-batch."""
    from rivulet.streaming.native_windows import run_native_window_spend

    base = 1704067200000
    rows = [(1, 0, 1000, 10), (2, 1, 2000, 20), (3, 0, 4999, 30), (4, 0, 5000, 40), (5, 1, 7999, 5), (6, 0, 3000, 1),
            (7, 1, 8000, 50), (8, 0, 2000, 2), (9, 0, 11000, 60), (10, 0, 4000, 3), (11, 1, 6000, 7), (12, 0, 1000, 4),
            (13, 2, 100000, 1)]
    schema = "seq bigint, order_id string, user_id int, money int, event_ms bigint, arrival_ms bigint"
    df = spark.createDataFrame([(s, f"o{s}", u, m, base + off, base + off) for s, u, off, m in rows], schema)
    landing = land_in_order(spark, df, "seq", len(rows), tmp_path, "orders")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    run_native_window_spend(spark, stream, out, ckpt)
    import calendar

    got = {(r.user_id, calendar.timegm(r.window_start.timetuple()) * 1000 - base): r.money_sum
           for r in spark.read.parquet(out).collect()}
    # Spark drops records behind its watermark: rows 8, 10, 11 and 12. The exact rule with no
    # lateness also drops 8, 10 and 12 (41 for user 0's first window) but keeps row 11 (62, not 55).
    assert got == {(0, 0): 41, (1, 0): 20, (0, 5000): 40, (1, 5000): 55, (0, 10000): 60}


def test_late_spend_reads_a_batch_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.streaming.late_firings import corrected_spend, late_firings_batch
    from rivulet.streaming.window_spend import ORDER_SCHEMA

    read, process = spark.sparkContext.accumulator(0), late_firings_batch(spark, str(tmp_path), 3000, 5000, 3000)

    def seen(row):
        read.add(1)
        return row

    # (seq, user_id, money, event_ms): with a copy, rows without user, time or money, and windows with late rows only.
    batches = [[(1, 1, 10, 1000), (1, 1, 10, 1000), (2, 1, None, 2000), (3, None, 5, 90_000), (4, 1, 5, None), (5, 2, 7, 9000), (6, 1, 4, 500)],
               [(6, 1, 4, 500), (7, 3, None, 1500), (8, 2, 1, 12_000), (9, 1, 2, 100), (10, 3, 6, 4000), (11, 2, 3, 9500)],
               [(12, None, 1, 1)]]
    for batch_id, rows in enumerate(batches):
        full = [(seq, str(seq), user_id, money, event_ms, seq) for seq, user_id, money, event_ms in rows]
        for _ in range(2):  # as after a crash
            read.value = 0
            process(spark.createDataFrame(spark.sparkContext.parallelize(full, 2).map(seen), ORDER_SCHEMA), batch_id)
            assert read.value == len(rows)
    spend = corrected_spend(spark, str(tmp_path)).withColumn("window_start", F.unix_seconds("window_start"))
    got = {(r.user_id, r.window_start): tuple(r)[3:] for r in spend.collect()}
    assert got == {(1, 0): (3, 1, 14, 2, 16), (2, 9): (2, 0, 10, None, 10), (3, 0): (1, 0, None, None, None),
                   (2, 12): (1, 0, 1, None, 1), (3, 3): (1, 0, 6, None, 6)}


@pytest.mark.parametrize("n_files", [1, 6])
def test_late_firings_stream_equals_batch(spark, sf001, tmp_path, n_files):
    from rivulet.streaming.late_firings import (late_firing_results, late_firings_batch, late_rows,
                                                run_late_firings_stream)

    events = spark.read.parquet(os.path.join(sf001, "order_events.parquet"))
    landing = land_in_order(spark, events, "seq", n_files, tmp_path, "orders")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(late_firings_batch(spark, root, 5000, 3000, 3000), {min(2, n_files - 1)}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_late_firings_stream(spark, landing, root, ckpt, batch_fn=fn)
    run_late_firings_stream(spark, landing, root, ckpt, batch_fn=fn)
    from pyspark.sql import functions as F

    got = late_firing_results(spark, root).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"), "firing_no", "row_count", "money_sum")
    want = event_time.allowed_lateness_spend(spark, sf001)
    assert compare.same_bag(compare.spark_rows(got)[1], compare.spark_rows(want)[1])
    assert compare.same_bag(compare.spark_rows(late_rows(spark, root))[1],
                            compare.spark_rows(event_time.late_order_rows(spark, sf001))[1])
    from rivulet.streaming.late_firings import late_firing_changelog

    log = late_firing_changelog(spark, root).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"), "change_no", "is_add", "money_sum")
    assert compare.same_bag(compare.spark_rows(log)[1],
                            compare.spark_rows(event_time.window_firing_changelog(spark, sf001))[1])


def test_sensor_arrival_windows_stream(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.plans import sensors
    from rivulet.streaming.sensor_windows import rejected_lines, run_sensor_windows, sensor_window_sums

    lines = spark.read.parquet(os.path.join(odd_dir, "sensor_lines.parquet"))
    landing, root, ckpt = str(tmp_path / "lines"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The later half lands first, and some lines are delivered again.
    middle = lines.approxQuantile("seq", [0.5], 0.01)[0]
    lines.filter(F.col("seq") > middle).write.parquet(landing)
    run_sensor_windows(spark, landing, root, ckpt)
    lines.filter((F.col("seq") <= middle) | (F.col("seq") % 5 == 0)).write.mode("append").parquet(landing)
    run_sensor_windows(spark, landing, root, ckpt, files_per_batch=1)
    want = sensors.sensor_processing_time_sum(spark, odd_dir)
    assert compare.same_bag(compare.spark_rows(sensor_window_sums(spark, root))[1], compare.spark_rows(want)[1])
    assert rejected_lines(spark, root).count() == sensors.parse_sensor_lines(spark, odd_dir).filter(F.col("status") != "ok").count()

    live = str(tmp_path / "live")
    run_sensor_windows(spark, landing, live, str(tmp_path / "live-ckpt"), arrival_col=None)
    assert sensor_window_sums(spark, live).agg(F.sum("car_count")).first() == want.agg(F.sum("car_count")).first()
    assert sensor_window_sums(spark, live).agg(F.min("window_start")).first()[0].year > 2024


@pytest.mark.parametrize("table,keys,value,out,target", [
    ("order_events", ["user_id"], "money", "money_sum", None),
    ("order_events", ["user_id"], "money", "money_sum", 2),
    ("word_freq", ["word"], "frequency", "frequency", None),
])
def test_changelog_stream_equals_batch(spark, odd_dir, tmp_path, table, keys, value, out, target):
    from pyspark.sql import functions as F

    from rivulet.operators.changelog import having_equal, running_changelog
    from rivulet.streaming.running import changelog_batch, run_keyed_running, running_rows

    src = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    if table == "order_events":
        src = src.filter(F.col("user_id").isNotNull())
    landing = land_in_order(spark, src, "seq", 3, tmp_path, table)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(changelog_batch(spark, root, keys, value, out, target=target), {1}, str(tmp_path))

    def stream():
        return spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    with pytest.raises(StreamingQueryException):
        run_keyed_running(spark, stream(), fn, ckpt)
    run_keyed_running(spark, stream(), fn, ckpt)
    key_types = ", ".join(f"{k} {src.schema[k].dataType.simpleString()}" for k in keys)
    got = running_rows(spark, root, f"seq bigint, is_add boolean, {key_types}, {out} bigint")
    want = running_changelog(src, keys, value, out, dedupe=True)
    if target is not None:
        want = having_equal(want, out, target)
    assert compare.same_bag(compare.spark_rows(got)[1], compare.spark_rows(want)[1])


def test_topic_decode_stream_equals_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.plans import text
    from rivulet.streaming.offset_ingest import landed_records
    from rivulet.streaming.topic_decode import run_topic_decode

    records = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    # One record with bytes that are not UTF-8, made up for the test.
    broken = spark.createDataFrame([("lines.raw", 99, 0, None, b"ab\xff\xfecd", None)], records.schema)
    records = records.unionByName(broken)
    records.write.parquet(str(tmp_path / "tables" / "topic_messages.parquet"))
    landing = land_in_order(spark, records, "offset", 3, tmp_path, "records")
    lines, bad, ckpt = str(tmp_path / "lines"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    run_topic_decode(spark, landed_records(spark, landing), lines, bad, ckpt)
    batch = text.decode_topic_lines(spark, str(tmp_path / "tables"))
    assert compare.same_bag(compare.spark_rows(spark.read.parquet(lines))[1],
                            compare.spark_rows(batch.filter(F.col("status") != "invalid"))[1])
    assert spark.read.parquet(bad).count() == batch.filter(F.col("status") == "invalid").count() > 0


def test_late_report_stream_equals_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.streaming.late_firings import late_firings_batch, late_report_results, run_late_firings_stream

    events = spark.read.parquet(os.path.join(sf001, "order_events.parquet"))
    landing = land_in_order(spark, events, "seq", 5, tmp_path, "orders")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(late_firings_batch(spark, root, 5000, 3000, 3000, with_times=True), {2}, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        run_late_firings_stream(spark, landing, root, ckpt, batch_fn=fn)
    run_late_firings_stream(spark, landing, root, ckpt, batch_fn=fn)
    got = late_report_results(spark, root).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"), "firing_no", "row_count", "event_times")
    want = event_time.late_window_report(spark, sf001)
    assert compare.same_bag(compare.spark_rows(got)[1], compare.spark_rows(want)[1])
