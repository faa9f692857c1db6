"""The operators applied to the ``documents`` and ``pages`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe, chat, clustering, exact_dedup, html_text, merkle, mixing, ngram_quality, quality, simhash, token_files,
    toxicity, warc,
)
from rivulet.session import scratch_uri, store
from rivulet.sources.tables import read_table

DOCUMENTS, PAGES, LABELS, EMBEDDINGS = "documents", "pages", "labels", "embeddings"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, table_dir, DOCUMENTS))


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document the number of byte-level BPE tokens, and digests of the ids and of the text
    decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(read_table(spark, table_dir, DOCUMENTS), path)
    return token_digests(encoded, path)


def token_digests(encoded: DataFrame, path: str, *others: str) -> DataFrame:
    """``doc_id``, the columns ``others`` of ``encoded``, the number of its ids, their digest and that of
    the text decoded from them."""
    digests = encoded.select(
        "doc_id", *others, F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.col("ids").alias("encoded"))
    return bpe.decode_documents(digests, path, "encoded").select(
        "doc_id", *others, "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, table_dir, DOCUMENTS))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, with the
    sources weighted 3, 1, 2 in turn and read at most twice."""
    return mixing.mixed_words(read_table(spark, table_dir, DOCUMENTS))


def duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every document the copy that stays, and the size of its group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, table_dir, DOCUMENTS))


def document_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the corpus as flat token files and return, read back from them, where each document
    starts, its number of ids and their CRC-32."""
    root = scratch_uri(spark, "token-files")
    manifest = token_files.write_token_files(
        read_table(spark, table_dir, DOCUMENTS), root, tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = token_files.read_token_files(manifest, root, vocabulary_size=49_408)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages as web archives and return what the archives say of each."""
    root = scratch_uri(spark, "page-archive")
    manifest = warc.write_archive(read_table(spark, table_dir, PAGES), root)
    return warc.read_archive(manifest, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, table_dir, PAGES))


def document_perplexity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is
    within the limit of its language."""
    trusted = read_table(spark, table_dir, LABELS).filter("quality = 1").select("doc_id")
    return ngram_quality.classify(read_table(spark, table_dir, DOCUMENTS), trusted)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are never seen."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, table_dir, LABELS).filter(~held_out)
    scores = toxicity.toxicity_scores(read_table(spark, table_dir, DOCUMENTS), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "evidence")


def document_proofs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether it still leads to the root after the line ends of
    about every other document were deleted."""
    docs = read_table(spark, table_dir, DOCUMENTS)
    altered = F.contains("text", F.lit("\n")) & (F.crc32(F.col("doc_id").cast("string")) % 2 == 0)

    def digest(text: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    found = merkle.merkle_proofs(
        docs, F.col("source"), F.col("doc_id"), digest(F.col("text")), F.col("doc_id"),
        F.when(altered, digest(F.replace("text", F.lit("\n"), F.lit("")))).alias("altered"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.withColumn("folded_root", merkle.fold(F.coalesce("altered", "leaf"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """The nearest of 40 centroids to every embedding, and how tight the clusters are."""
    assigned, centroids = clustering.cluster_vectors(read_table(spark, table_dir, EMBEDDINGS))
    assigned = store(assigned, "vector-clusters")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    # One row per centroid: at most 40.
    known = clustering.inertia(assigned).join(centroids.select("cluster", digest), "cluster")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations as one prefix tree and return, read back from it, what each one says and
    what of it the loss mask covers."""
    path = tokenizer_file("byte_bpe_50k.json")
    return chat.digests(chat.read_turns(*chat.format_conversations(conversations, path), path))
