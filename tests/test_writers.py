"""Writers that produce labelled or quarantine outputs, on the odd tables."""

import os

from pyspark.sql import functions as F

from rivulet.plans import clicks, enrichment, event_time, orders, sensors, text


def test_labelled_and_quarantine_writers(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    paths = event_time.write_late_window_report(spark, odd_dir, os.path.join(out, "report"))
    assert spark.read.parquet(paths["main"]).count() == event_time.late_window_report(spark, odd_dir).count()
    late = spark.read.parquet(paths["late"])
    assert late.columns == ["seq", "order_id", "user_id", "money", "event_ms", "arrival_ms"]
    assert late.count() == event_time.late_order_rows(spark, odd_dir).count()

    labelled = enrichment.write_click_enrichment(spark, odd_dir, os.path.join(out, "clicks"))
    assert spark.read.parquet(labelled["enriched"]).count() == enrichment.click_profile_enrichment(spark, odd_dir).count()
    assert spark.read.parquet(labelled["rejected"]).count() == enrichment.enrichment_rejects(spark, odd_dir).count()

    orders.write_parity_routing(spark, odd_dir, os.path.join(out, "parity"))
    routed = spark.read.parquet(os.path.join(out, "parity"))
    assert routed.count() == spark.read.parquet(os.path.join(odd_dir, "order_events.parquet")).count()
    assert {r.label for r in routed.select("label").distinct().collect()} <= {"even", "odd", "none"}

    dropped = orders.write_deduped_orders(spark, odd_dir, os.path.join(out, "dedup"))
    raw = spark.read.parquet(os.path.join(odd_dir, "order_events.parquet"))
    assert dropped == raw.count() - raw.select("seq").distinct().count()

    orders.write_order_quarantine(spark, odd_dir, os.path.join(out, "order_q"))
    q = spark.read.parquet(os.path.join(out, "order_q"))
    assert q.count() == orders.order_quality_rejects(spark, odd_dir).select("seq").distinct().count()

    sensors.write_sensor_quarantine(spark, odd_dir, os.path.join(out, "sensor_q"))
    assert spark.read.parquet(os.path.join(out, "sensor_q")).filter(F.col("status") == "ok").count() == 0

    clicks.write_click_time_quarantine(spark, odd_dir, os.path.join(out, "click_q"))
    bad = clicks.click_time_validation(spark, odd_dir).filter(F.col("status") == "malformed").count()
    assert spark.read.parquet(os.path.join(out, "click_q")).count() == bad

    text.write_topic_quarantine(spark, odd_dir, os.path.join(out, "topic_q"))
    invalid = text.decode_topic_lines(spark, odd_dir).filter(F.col("status") == "invalid").count()
    assert spark.read.parquet(os.path.join(out, "topic_q")).count() == invalid


def test_word_count_over_landed_files(spark, tmp_path):
    root = tmp_path / "files"
    (root / "x").mkdir(parents=True)
    (root / "x" / "a.txt").write_bytes(b"b a  b\n\n   \nA\r\n")
    totals = text.word_count_files(spark, str(root), str(tmp_path / "totals"))
    got = {r.word: r["count"] for r in spark.read.parquet(str(tmp_path / "totals")).collect()}
    assert got == {"b": 2, "a": 1, "": 2, "A": 1}
    assert totals.count() == 4
