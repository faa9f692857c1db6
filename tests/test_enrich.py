"""Snapshot enrichment on a hand-worked timeline, and the as-of lookup with many reads."""

from pyspark.sql import functions as F

from rivulet.operators.enrich import assign_snapshot, snapshot_rows, snapshot_validity


def timeline(spark):
    # The user names and ages are made up for the test.
    snaps = spark.createDataFrame(
        [(1, 20, 1, "user_1", "Ann", 30), (1, 20, 2, "user_2", "Bo", 40), (2, 50, 3, "user_1", "Ann", 31),
         (2, 50, 4, "user_1", "Ann B", None)],
        "snapshot_id bigint, loaded_ms bigint, row_no bigint, user_id string, user_name string, user_age int",
    )
    clicks = spark.createDataFrame(
        [(1, "user_1", 10), (3, "user_1", 30), (4, "user_2", 40), (6, "user_1", 60), (7, "user_2", 70), (8, "user_1", 50)],
        "seq bigint, user_id string, arrival_ms bigint",
    )
    return snaps, clicks


def test_assign_and_join(spark):
    snaps, clicks = timeline(spark)
    assigned = assign_snapshot(clicks, "arrival_ms", snapshot_validity(snaps))
    joined = assigned.join(snapshot_rows(snaps), on=["snapshot_id", "user_id"], how="left")
    got = {r.seq: (r.snapshot_id, r.user_name, r.user_age) for r in joined.collect()}
    assert got == {
        1: (None, None, None),
        3: (1, "Ann", 30),
        4: (1, "Bo", 40),
        6: (2, "Ann B", None),
        7: (2, None, None),
        8: (2, "Ann B", None),
    }


def test_validity(spark):
    snaps, _ = timeline(spark)
    got = {r.snapshot_id: (r.loaded_ms, r.next_loaded_ms, r.rows, r.users) for r in snapshot_validity(snaps).collect()}
    assert got == {1: (20, 50, 2, 2), 2: (50, None, 2, 1)}


def test_assign_plan_has_no_join_for_few_snapshots(spark):
    snaps, clicks = timeline(spark)
    out = assign_snapshot(clicks, "arrival_ms", snapshot_validity(snaps))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert out.filter(F.col("snapshot_id").isNull()).count() == 1


def test_many_reads_with_equal_load_times(spark):
    """150 reads, of which every third is loaded together with the one before."""
    loads = {i: 10 * (i - (i % 3 == 2)) for i in range(150)}
    validity = spark.createDataFrame([(t, i) for i, t in loads.items()], "loaded_ms bigint, snapshot_id bigint")
    times = [None, -1, *range(0, 1600, 7)]
    events = spark.createDataFrame(list(enumerate(times)), "seq int, arrival_ms bigint")
    got = {r["seq"]: r["snapshot_id"] for r in assign_snapshot(events, "arrival_ms", validity).collect()}
    assert got == {n: max(((at, i) for i, at in loads.items() if t is not None and at <= t), default=(0, None))[1]
                   for n, t in enumerate(times)}
