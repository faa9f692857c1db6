"""Exact quantiles, overlapping intervals, live click counts and mergeable user counts against plain Python."""

import math
import random

import compare
from pyspark.sql import functions as F
from rivulet.operators.intervals import overlapping
from rivulet.operators.quantiles import exact_quantiles
from rivulet.plans import activity


def test_quantiles_equal_a_sort(spark):
    rnd = random.Random(2)
    values = {"one": [7], "ties": [3] * 50 + [4] * 51, None: [rnd.randrange(-10**10, 10**10) for _ in range(777)],
              "near": [rnd.randrange(-5, 5000) for _ in range(1000)]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v bigint")
    got = {r["k"]: r for r in exact_quantiles(rows, ["k"], "v", {"mid": 50, "high": 99, "top": 100}).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        want = [sorted(vs)[math.ceil(len(vs) * p / 100) - 1] for p in (50, 99, 100)]
        assert [got[k]["rows"], got[k]["mid"], got[k]["high"], got[k]["top"]] == [len(vs), *want]


def test_overlaps_equal_all_pairs(spark):
    rnd = random.Random(5)
    intervals, spans = [], []
    for key in ("a", "b", "c", None):
        cuts = sorted(rnd.sample(range(0, 5000, 10), 20))
        # Some last for long, some end when the next begins, the last one is open.
        intervals += [(key, a, rnd.choice([b, b - 5]) if b else None) for a, b in zip(cuts, [*cuts[1:], None])]
        spans += [(key, s, s + rnd.choice([0, 5, 40, 900])) for s in rnd.sample(range(0, 6000, 5), 60)]
    left = spark.createDataFrame(spans, "key string, start_ms bigint, end_ms bigint").withColumn("span", F.struct("key", "start_ms"))
    right = spark.createDataFrame(intervals, "key string, from_ms bigint, to_ms bigint").withColumn("interval", F.struct("from_ms"))
    got = sorted((r["span"]["key"], r["span"]["start_ms"], r["interval"]["from_ms"]) for r in overlapping(left, right, 50).collect())
    assert got == sorted((k, s, a) for k, s, e in spans for j, a, b in intervals if k == j and k and a <= e and (b is None or b > s))


def test_active_users_are_close_to_exact(spark, sf001):
    got = {r[:2]: r[2] for r in map(tuple, activity.active_users_any_hours(spark, sf001).collect())}
    want = {r[:2]: r[2] for r in compare.duck_rows(activity.ACTIVE_USERS_ANY_HOURS_SQL, sf001)[1]}
    assert got.keys() == want.keys()
    assert max(abs(got[k] / want[k] - 1) for k in want) < 0.05
