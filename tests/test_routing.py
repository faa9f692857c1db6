"""Routing, connect, co-map and rebalance on small single-column streams."""

from pyspark.sql import functions as F

from rivulet.operators.routing import co_map, parity_label, partition_profile, tagged_union, write_labelled


def test_parity_routes_and_outputs(spark, tmp_path):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 7, 8, -3, None]], "value int")
    labelled = df.withColumn("label", parity_label("value"))
    got = {r.value: r.label for r in labelled.collect()}
    assert [v for v, lab in got.items() if lab == "even"] == [2, 4, 6, 8]
    assert sorted(v for v, lab in got.items() if lab == "odd") == [-3, 1, 3, 5, 7]
    assert got[None] == "none"
    write_labelled(labelled, "label", str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if p.is_dir()) == ["label=even", "label=none", "label=odd"]


def test_co_map_and_connect(spark):
    a = spark.createDataFrame([("x1",), ("y1",), ("z1",)], "value string")
    b = spark.createDataFrame([("x2",), ("y2",), ("z2",)], "value string")
    c = spark.createDataFrame([(i,) for i in range(1, 6)], "value int")
    mapped = co_map(a, b, lambda d: d.select(F.concat(F.lit("String1:"), "value").alias("v")),
                    lambda d: d.select(F.concat(F.lit("String2:"), "value").alias("v")))
    assert sorted(r.v for r in mapped.collect()) == ["String1:x1", "String1:y1", "String1:z1",
                                                     "String2:x2", "String2:y2", "String2:z2"]
    assert a.unionByName(a).count() == 6
    pairs = tagged_union([("left", a, "left"), ("right", c, "right")])
    counts = {r.side: r["count"] for r in pairs.groupBy("side").count().collect()}
    assert counts == {"left": 3, "right": 5}


def test_rebalance_keeps_rows_and_evens_tasks(spark):
    df = spark.range(0, 101).filter(F.col("id") >= 10)
    skewed = df.repartition(4, (F.col("id") < 80).cast("int"))
    spread = skewed.repartition(4)
    before = {r.task: r.rows for r in partition_profile(skewed, "before").collect()}
    after = {r.task: r.rows for r in partition_profile(spread, "after").collect()}
    assert sum(before.values()) == sum(after.values()) == 91
    assert max(after.values()) - min(after.values()) <= 1
    assert max(before.values()) > max(after.values())
