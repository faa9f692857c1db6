import pytest
import rows
from pyspark.sql import functions as F
from rivulet.llm import mixing


def targets_by_hand(sizes, weights, budget, epochs):
    """Clamp, reshare, repeat."""
    target = dict.fromkeys(sizes, 0.0)
    open_, left = {s for s in sizes if weights[s]}, budget
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total >= epochs * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in open_}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 2.0, 5.0])
def test_targets_equal_repeated_clamping(spark, share):
    sizes = {"a": 10, "b": 4000, "c": 700, "d": 0, "e": 90}
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 1.0, "e": 0.5}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size bigint, weight double")
    budget = share * sum(sizes.values())
    got = {r["source"]: r["target"] for r in mixing.fill_to_targets(table, budget, 2.0).collect()}
    assert got == pytest.approx(targets_by_hand(sizes, weights, budget, 2.0))


def test_each_source_meets_its_target(spark):
    texts = [*rows.ODD_TEXTS, *(rows.prose(20 + 13 * i % 300, i) for i in range(200))]
    docs = rows.documents(spark, texts, sources=("é", "a", None, "B", "a"))
    got = mixing.mixed_words(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(texts) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_words(docs.repartition(7)).join(
        docs.select("doc_id", "source"), "doc_id").collect()))
    by_source = {s: [r for r in got if r["source"] == s] for s in ("B", "a", "é", None)}
    sizes = {s: sum(r["size"] for r in g) for s, g in by_source.items()}
    want = targets_by_hand(sizes, {"B": 3, "a": 1, "é": 2, None: 3}, 1.5 * sum(sizes.values()), 2)
    for s, g in by_source.items():
        assert g[0]["source_size"] == sizes[s] and g[0]["target"] == pytest.approx(want[s])
        assert abs(sum(r["taken"] for r in g) - want[s]) <= 0.5
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    times = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(abs(times.get(r["doc_id"], 0) * r["size"] - r["taken"]) <= r["size"] / 2 for r in got if r["size"])


def test_empty_and_wordless_tables(spark):
    assert mixing.mixed_words(rows.documents(spark, [])).count() == 0
    assert mixing.mix_documents(rows.documents(spark, [])).count() == 0
    assert [r["taken"] for r in mixing.mixed_words(rows.documents(spark, [None, ""])).collect()] == [0, 0]


def test_repeated_rows_are_taken_alike(spark):
    docs = rows.documents(spark, [rows.prose(50, i) for i in range(30)], sources=("a",))
    got = mixing.mixed_words(docs.unionByName(docs)).groupBy("doc_id").agg(F.count_distinct("taken").alias("n")).collect()
    assert all(r["n"] == 1 for r in got)
