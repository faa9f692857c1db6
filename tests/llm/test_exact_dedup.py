import hashlib
import re
from collections import defaultdict

import rows
from pyspark.sql import functions as F
from rivulet.llm import exact_dedup


def by_hand(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


TEXTS = [*rows.ODD_TEXTS, "one\ttwo three", " one two three", "One two three"]


def test_groups_equal_their_definition(spark):
    got = exact_dedup.duplicate_groups(rows.documents(spark, TEXTS)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == by_hand(TEXTS)


def test_texts_with_the_same_hash_stay_apart(spark):
    weak = exact_dedup.duplicate_groups(rows.documents(spark, TEXTS), content_hash=lambda text: F.length(text) % 3)
    assert {r["doc_id"]: tuple(r)[1:] for r in weak.collect()} == by_hand(TEXTS)


def test_one_whole_row_of_each_group_stays(spark):
    docs = rows.documents(spark, TEXTS)
    repeated = docs.unionByName(docs.limit(5)).unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    left = exact_dedup.drop_copies(repeated)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, r in by_hand(TEXTS).items() if r[2])


def test_empty_table(spark):
    docs = rows.documents(spark, [])
    assert exact_dedup.duplicate_groups(docs).count() == exact_dedup.drop_copies(docs).count() == 0
