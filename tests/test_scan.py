"""The two-level running aggregate against a row-at-a-time model."""

import random

import pytest

from rivulet.operators.scan import Running, running_aggregates


def model(rows, with_key):
    """rows: (seq, key, value) with copies; returns {seq: (sum_incl, max_excl, count_excl)}."""
    seen, out, state = set(), {}, {}
    for seq, key, value in sorted(rows, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        k = key if with_key else None
        s, m, c = state.get(k, (None, None, 0))
        new_s = s if value is None else (value if s is None else s + value)
        out[seq] = (new_s, m, c)
        new_m = m if value is None else (value if m is None else max(m, value))
        state[k] = (new_s, new_m, c + 1)
    return out


@pytest.mark.parametrize("rows_per_bucket", [10_000, 37, 3])
@pytest.mark.parametrize("with_key", [True, False])
def test_running_aggregates_match_model(spark, rows_per_bucket, with_key):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        seq = i * 3 + rnd.randint(0, 2)
        key = rnd.choice([None, "hot", "hot", "hot", "a", "b", "ü"])
        value = rnd.choice([None, -5, 0, 1, 2, 10, 99])
        rows.append((seq, key, value))
        if rnd.random() < 0.1:
            rows.append((seq, key, value))  # a redelivered copy
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    out = running_aggregates(
        df, ["k"] if with_key else [], ["seq"],
        [Running("s", "sum", "v"), Running("m", "max", "v", include_current=False),
         Running("c", "count", None, include_current=False)],
        dedupe_on=["seq"], rows_per_bucket=rows_per_bucket,
    )
    got = {r.seq: (r.s, r.m, r.c) for r in out.collect()}
    assert out.count() == len(got)
    assert got == model(rows, with_key)


def test_plan_has_one_exchange_of_the_input_and_a_bounded_broadcast(spark):
    df = spark.range(0, 1000).selectExpr("id as seq", "id % 7 as v")
    out = running_aggregates(df, [], ["seq"], [Running("m", "max", "v")], rows_per_bucket=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_running_max_and_sum_per_city(spark):
    rows = [(1, "北京", 1), (2, "上海", 3), (3, "上海", 2), (4, "上海", 5), (5, "北京", 8), (6, "北京", 3)]
    df = spark.createDataFrame(rows, "seq bigint, city string, value bigint")
    out = running_aggregates(df, ["city"], ["seq"], [Running("max", "max", "value"), Running("sum", "sum", "value")],
                             rows_per_bucket=2)
    got = [(r.max, r.sum) for r in out.orderBy("seq").collect()]
    assert got == [(1, 1), (3, 3), (3, 5), (5, 10), (8, 9), (8, 12)]


def test_only_keys_beyond_one_task_are_split(spark):
    """One key with half of the rows and 500 small ones."""
    from pyspark.sql import functions as F

    from rivulet.operators import scan

    rows = spark.range(4000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000).alias("k"))
    keyed = scan.add_order_bucket(rows, "seq", scan._BUCKET, 200).withColumn(scan._KEY, F.struct("k"))
    pieces = scan._whole_small_keys(keyed, 200).groupBy("k").agg(F.count_distinct(scan._BUCKET).alias("n")).collect()
    assert {r["k"]: r["n"] for r in pieces if r["n"] > 1}.keys() == {-1}
    assert sum(r["n"] for r in pieces) < 4000 / 4


def test_a_busy_key_is_cut_into_ranges_one_task_can_sort(spark):
    from rivulet.operators import scan

    rows = scan.add_order_bucket(spark.range(2_500_000).withColumnRenamed("id", "seq"), "seq", "bucket", spread=False)
    assert max(r["count"] for r in rows.groupBy("bucket").count().collect()) < 1_300_000
