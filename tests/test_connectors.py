"""Connectors: the inclusive range, JDBC snapshot reads (embedded in-memory Derby, no server),
and the offset-recovery example: offsets 1 to 15 in three files, failures in two batches."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from rivulet.operators.enrich import assign_snapshot, snapshot_rows, snapshot_validity
from rivulet.operators.scan import Running
from rivulet.sources.connectors import append_jdbc_snapshot, sequence
from rivulet.streaming.offset_ingest import ingested_records, landed_records, offset_ingest_batch, run_offset_ingest
from rivulet.streaming.running import keyed_running_batch, run_keyed_running, running_state
from test_streaming import CrashAfter

DERBY = "jdbc:derby:memory:rivulet_dim;create=true"
DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_sequence_includes_both_ends(spark):
    values = sequence(spark, 0, 100, partitions=4)
    assert values.count() == 101
    assert values.filter(F.col("value") >= 10).count() == 91


def test_jdbc_snapshots_refresh_the_dimension(spark, tmp_path):
    cols = ["user_id", "user_name", "user_age"]
    table = str(tmp_path / "snapshots")
    # The user names and ages are made up for the test.
    first = spark.createDataFrame([("user_1", "Ann", 30), ("user_2", "Bo", 40)], "user_id string, user_name string, user_age int")
    first.write.format("jdbc").option("url", DERBY).option("dbtable", "users").options(**DERBY_DRIVER).mode("overwrite").save()
    append_jdbc_snapshot(spark, DERBY, "users", cols, table, 1, 20, properties=DERBY_DRIVER)
    second = spark.createDataFrame([("user_1", "Ann", 31)], "user_id string, user_name string, user_age int")
    second.write.format("jdbc").option("url", DERBY).option("dbtable", "users").options(**DERBY_DRIVER).mode("overwrite").save()
    append_jdbc_snapshot(spark, DERBY, "users", cols, table, 2, 50, properties=DERBY_DRIVER)
    snaps = spark.read.parquet(table)
    clicks = spark.createDataFrame([(1, "user_1", 10), (3, "user_1", 30), (4, "user_2", 40), (6, "user_1", 60), (7, "user_2", 70)],
                                   "seq bigint, user_id string, arrival_ms bigint")
    assigned = assign_snapshot(clicks, "arrival_ms", snapshot_validity(snaps))
    got = {r.seq: (r.user_name, r.user_age) for r in assigned.join(snapshot_rows(snaps), ["snapshot_id", "user_id"]).collect()}
    assert got == {3: ("Ann", 30), 4: ("Bo", 40), 6: ("Ann", 31)}


def _offset_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    t = 1_700_000_000
    for i, chunk in enumerate([range(1, 6), range(6, 11), range(11, 16)]):
        part = str(tmp_path / f"stage{i}")
        rows = [("t", 0, o, None, f"line {o}".encode(), None) for o in chunk]
        spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp") \
            .coalesce(1).write.parquet(part)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        target = landing / f"offsets-{i}.parquet"
        target.write_bytes(open(os.path.join(part, f), "rb").read())
        os.utime(target, (t + 10 * i, t + 10 * i))
    return str(landing)


def test_offsets_land_once_after_two_failures(spark, tmp_path):
    landing = _offset_files(spark, tmp_path)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fn = CrashAfter(offset_ingest_batch(root), {0, 1}, str(tmp_path))
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run_offset_ingest(spark, landed_records(spark, landing), root, ckpt, batch_fn=fn)
    run_offset_ingest(spark, landed_records(spark, landing), root, ckpt, batch_fn=fn)
    assert sorted(r.offset for r in ingested_records(spark, root).collect()) == list(range(1, 16))


def test_running_totals_resume_to_count_15_sum_120(spark, tmp_path):
    landing = _offset_files(spark, tmp_path)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    specs = [Running("rows", "count"), Running("total", "sum", "offset")]
    fn = CrashAfter(keyed_running_batch(spark, root, ["topic"], specs, ["offset", "topic", "rows", "total"],
                                        order_col="offset"), {0, 1}, str(tmp_path))

    def stream():
        return landed_records(spark, landing)

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run_keyed_running(spark, stream(), fn, ckpt)
    run_keyed_running(spark, stream(), fn, ckpt)
    final = running_state(spark, root, ["topic"], "topic string, rows bigint, total bigint").collect()
    assert [(r.rows, r.total) for r in final] == [(15, 120)]
