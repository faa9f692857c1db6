"""Landed text files, topic records and word totals against plain-Python models."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from rivulet.plans import text
from rivulet.sources.text_files import read_text_files
from test_functions import java_split_space


def test_line_numbers_across_blocks(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "a" / "b").mkdir(parents=True)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)] + ["", "  ", "tab\there", "cr at end\r", "mid\rcr"]
    (root / "a" / "b" / "big.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    (root / "small.txt").write_bytes("один\r\nzwei\n".encode("utf-8"))
    (root / "odd name+50%.txt").write_bytes(b"q\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_text_files(spark, str(root))
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("a/b/big.txt", i + 1): (s[:-1] if s.endswith("\r") else s) for i, s in enumerate(lines)}
    expected[("small.txt", 1)] = "один"
    expected[("small.txt", 2)] = "zwei"
    expected[("odd name+50%.txt", 1)] = "q"
    assert rows == expected


def _topic_lines(table_dir):
    path = os.path.join(table_dir, "topic_messages.parquet")
    recs = duckdb.sql(f"SELECT DISTINCT partition, \"offset\", value FROM read_parquet('{path}')").fetchall()
    return [bytes(v).decode("utf-8", "replace") for _, _, v in recs if v is not None]


def test_topic_word_totals_match_model(spark, sf001, odd_dir):
    for table_dir in (sf001, odd_dir):
        model = Counter(w for line in _topic_lines(table_dir) for w in java_split_space(line))
        got = {r.word: r["count"] for r in text.topic_word_totals(spark, table_dir).collect()}
        assert got == dict(model)


def test_kafka_messages_are_one_to_total_per_word(spark, odd_dir):
    model = Counter(w for line in _topic_lines(odd_dir) for w in java_split_space(line))
    got = sorted((r.word, r["count"], r.value) for r in text.kafka_word_count(spark, odd_dir).collect())
    assert got == sorted((w, n, f"{w}:{n}") for w, k in model.items() for n in range(1, k + 1))


def test_word_counts_on_three_lines(spark, tmp_path):
    lines = [(1, "f.txt", 1, "hello java", 0), (2, "f.txt", 2, "hello jvm", 0), (3, "f.txt", 3, "hello you", 0)]
    spark.createDataFrame(lines, "seq bigint, file_name string, line_no int, line string, arrival_ms bigint") \
        .write.parquet(str(tmp_path / "text_lines.parquet"))
    totals = {r.word: r["count"] for r in text.batch_word_count(spark, str(tmp_path)).collect()}
    assert totals == {"hello": 3, "java": 1, "jvm": 1, "you": 1}
    running = [r.rendered for r in text.stream_word_count(spark, str(tmp_path)).orderBy("seq", "token_no").collect()]
    assert running == ["hello:1", "java:1", "hello:2", "jvm:1", "hello:3", "you:1"]
