"""From crawled documents to a tokenized, mixed training corpus.

Five stages, each an operator of ``rivulet.llm`` that decides on what the one before has kept:
documents that fail the quality rules go, then copies, then near copies; the sources are mixed to
their weights; the mix is tokenized. Every stage is written as a Parquet table and read again, so
a lost executor or a failed stage never repeats the work before it.

NULL, empty and very short texts fail the quality rules. Documents without a language or source are groups of
their own there, and one source in the mix. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from rivulet.session import store
from rivulet.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality.drop_rejected(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints of four-word shingles, linked at
    four or fewer differing bits."""
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, their number and digest, and the digest of the text
    decoded from them."""
    path = queries.tokenizer_file("byte_bpe_50k.json")
    return queries.token_digests(bpe.encode_documents(docs, path), path, "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_duplicates),
    ("SimHash near-dedup", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, queries.DOCUMENTS)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
