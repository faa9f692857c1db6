"""The salted join gives the plain join's rows, with hot keys and many events without one."""

from pyspark.sql import functions as F

from rivulet.operators.joins import hot_values, salted_join


def test_salted_join_equals_plain_join(spark):
    events = [(i, "hot" if i % 3 else f"k{i % 7}", i % 5) for i in range(300)] + [(900 + i, None, 1) for i in range(90)] + [(1000, "gone", 2)]
    ev = spark.createDataFrame(events, "seq bigint, user string, snap int")
    dim = spark.createDataFrame([("hot", 1, "H1"), ("hot", 2, "H2"), ("k1", 1, "K1"), (None, 1, "N")],
                                "user string, snap int, name string")
    counts = hot_values(ev, "user", 0.1)
    assert counts["hot"] == 200 and counts[None] == 90
    for how in ("left", "inner"):
        got = sorted(repr(tuple(r)) for r in salted_join(ev, dim, ["user", "snap"], "user", how=how, support=0.1, rows_per_salt=20).collect())
        want = sorted(repr(tuple(r)) for r in ev.join(dim, ["user", "snap"], how).collect())
        assert got == want


def test_hot_and_missing_keys_are_spread(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ev = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "hot").alias("user"))
        dim = spark.createDataFrame([("hot", "H")], "user string, name string")
        joined = salted_join(ev, dim, ["user"], "user", rows_per_salt=100)
        sizes = joined.groupBy("user", F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in sizes) == 4000
        assert all(r["count"] < 1500 for r in sizes)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
