import hashlib
import zlib

import pytest
import rows
from pyspark.sql import functions as F
from rivulet.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """The root over a list of digests, and for each the digests beside it on the way up."""
    level, beside, spots = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(spots):
            run = level[at // 3 * 3:at // 3 * 3 + 3]
            beside[i].append((run[:at % 3], run[at % 3 + 1:]))
        level, spots = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)], [at // 3 for at in spots]
    return level[0], beside


def by_hand(docs):
    """``docs`` has (doc_id, source, digest). Each row's subroot, root, proof."""
    groups = {}
    for doc_id, source, leaf in sorted(docs, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = {s: tree([leaf for _, leaf in g]) for s, g in groups.items()}
    root, upper = tree([t[0] for t in trees.values()])
    return sorted((doc_id, leaf, trees[s][0], root, [("".join(a), "".join(b)) for a, b in own + above])
                  for (s, g), above in zip(groups.items(), upper) for (doc_id, leaf), own in zip(g, trees[s][1]))


def check(spark, docs):
    table = spark.createDataFrame(docs, "doc_id bigint, source string, leaf string").repartition(3)
    got = merkle.merkle_proofs(table, F.col("source"), F.col("doc_id"), F.col("leaf"), F.col("doc_id"))
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got.collect()) == by_hand(docs)
    assert got.filter(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4}, {"b": 1, "a": 10, "é": 28, "B": 81, None: 2}])
def test_trees_of_all_shapes(spark, sizes):
    check(spark, [(i, s, digest(i, s)) for s, n in sizes.items() for i in range(n)])


def test_source_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    check(spark, [(i * 7 % 1000 - 500, s, digest(i, s)) for s, n in {"a": 85, "b": 9, "c": 10, "d": 28}.items() for i in range(n)])


def test_documents_with_odd_rows(spark, tmp_path):
    docs = rows.documents(spark, [*rows.ODD_TEXTS, "a\nb", "\n"] * 2).withColumn("n_chars", F.length("text").cast("bigint"))
    docs = docs.unionByName(docs.filter("doc_id = 3"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    given = docs.collect()
    leaves = [(r["doc_id"], r["source"], digest(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])) for r in given]
    want = by_hand(leaves)
    got = sorted(queries.document_proofs(spark, str(tmp_path)).collect())
    assert [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got] == [
        (*r[:4], sha("".join(a + b for a, b in r[4]))) for r in want]
    text = {r["doc_id"]: r["text"] or "" for r in given}
    for r in got:
        assert r["verified"] == ("\n" not in text[r["doc_id"]] or zlib.crc32(str(r["doc_id"]).encode()) % 2 == 1)


def test_empty_table(spark):
    none = rows.documents(spark, [])
    assert merkle.merkle_proofs(none, F.col("source"), F.col("doc_id"), F.col("text"), F.col("doc_id")).count() == 0
