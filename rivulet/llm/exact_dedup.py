"""Exact de-duplication of documents by content.

Texts are equal when they agree after every run of white space is replaced by one space. The
rows are grouped by the 128-bit hash of that form and, inside a hash, by its bytes, so that two
texts with the same hash stay apart. Copies are merged in the scan tasks before the shuffle: a
text that a third of all rows repeat reaches its reducer once per task, not once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_columns import single_spaced


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (smallest id of the equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text, lowercase hex).

    A NULL text counts as empty. Rows repeated with the same id count in ``group_size`` and get
    the same result. A row without an id is kept only where no equal text has one. Other columns
    of the input are ignored, and an empty input gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), single_spaced(F.col(text_col)).alias("text"))
    hashed = texts.withColumn("hash", content_hash(F.col("text")))
    # The text is a grouping key, so the aggregation itself compares the bytes inside a hash.
    groups = (
        hashed.groupBy("hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return (
        members.join(groups, ["hash", "text_sha256"], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, the one with the smallest id,
    and all of its columns. Rows without an id come last. The whole rows travel with the same
    grouping as in :func:`duplicate_groups`, so no second shuffle has to fetch them."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col)).alias("rank")
    keyed = docs.select(row, rank, single_spaced(F.col(text_col)).alias("content"))
    first = keyed.withColumn("hash", content_hash(F.col("content"))).groupBy("hash", "content").agg(
        F.min_by("row", "rank").alias("row"))
    return first.select("row.*")
