import hashlib

import corpus_pipeline
import rows
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_tokens_are_decoded_again(spark):
    got = {r["doc_id"]: r for r in corpus_pipeline.tokens(spark, rows.documents(spark, rows.ODD_TEXTS), "").collect()}
    assert len(got) == len(rows.ODD_TEXTS)
    for i, text in enumerate(rows.ODD_TEXTS):
        ids = got[i]["ids"]
        assert got[i]["n_tokens"] == len(ids) and bool(ids) == bool(text)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_whole_run_keeps_one_of_each_text(spark, tmp_path):
    good = [rows.prose(400, i) for i in range(40)]
    near = good[0].rsplit(" ", 1)[0] + " changed."
    texts = [*good, good[1], good[1].replace(" ", "  "), near, None, "", "too short", "again and again " * 100]
    docs = spark.createDataFrame([(i, t, ("en", None)[i % 2], ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    digests = {hashlib.sha256(t.encode()).hexdigest() for t in good}
    found = got.groupBy("doc_id", "decoded_sha256").agg(F.count(F.lit(1)).alias("times")).collect()
    # A mix of one and a half times the words takes most texts, none more than twice.
    assert len(found) > 25 and {r["decoded_sha256"] for r in found} <= digests and max(r["times"] for r in found) <= 2
    assert {r["doc_id"] for r in found} <= set(range(40))


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
