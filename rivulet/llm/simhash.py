"""SimHash near-duplicates by covering anchors.

A fingerprint has 64 bits; each says what the majority of a text's shingle hashes have there. Two
texts are linked when their fingerprints differ in at most four bits. To find the links without
comparing everything:

* The bits are dealt into six groups, and six triples of groups cover every pair of groups. Four
  differing bits leave at least two groups untouched, so some triple sees at most one of them.
* On the 31 bits of a triple, the codewords of the Hamming code serve as anchors. The code is
  perfect: every pattern lies within covering radius 1 of exactly one anchor, its home.
* A fingerprint is copied to every anchor within the covering radius plus the one differing bit.
  Two fingerprints that differ in one bit of the triple therefore meet at the home of either.
  It is enough to visit anchors numbered above the home: the pair then meets at the higher one.
* At each anchor the fingerprints are compared on all 64 bits. Only a spanning forest of the links
  leaves the task, so a large group of near copies gives as many rows as it has members.

An anchor with very many fingerprints is cut into blocks, and each pair of blocks is one small
task group. Equal fingerprints are merged before all this, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm.components import connected_components
from rivulet.llm.text_columns import row_key
from rivulet.session import store

MAX_BITS = 4
#: Sizes of the six bit groups, and the triples: every pair of groups lies in one of them.
GROUP_BITS = (11, 11, 11, 11, 10, 10)
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
CODE_BITS = 31
#: Most fingerprints of one anchor that are compared at once; more are cut into blocks.
BLOCK = 20_000


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the lower-cased words of a UTF-8 text; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` (of any type) and ``fp`` (the 64 bits as a signed bigint) of every row; NULL texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            fps = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return given.mapInArrow(run, given.select("doc_id").schema.add("fp", "long"))


def _patterns(fps: np.ndarray) -> list[np.ndarray]:
    """The bits of each triple, packed into (at most) the low 31 bits."""
    starts = np.concatenate([[0], np.cumsum(GROUP_BITS)])
    out = []
    for triple in TRIPLES:
        packed, at = np.zeros_like(fps), 0
        for g in triple:
            size = min(GROUP_BITS[g], CODE_BITS - at)
            packed |= ((fps >> np.uint64(starts[g])) & np.uint64((1 << size) - 1)) << np.uint64(at)
            at += size
        out.append(packed)
    return out


def _syndrome(patterns: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 31) of the bits set: 0 for codewords, else the bit to flip."""
    out = np.zeros_like(patterns)
    for i in range(CODE_BITS):
        out ^= ((patterns >> np.uint64(i)) & np.uint64(1)) * np.uint64(i + 1)
    return out


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor numbers (triple and codeword) to which each fingerprint goes, with its row number."""
    keys, rows = [], []
    bit = np.concatenate([[0], np.left_shift(1, np.arange(CODE_BITS))]).astype(np.uint64)
    each = np.arange(len(fps))
    for k, pattern in enumerate(_patterns(fps)):
        off = _syndrome(pattern)
        home = pattern ^ bit[off]
        base = np.uint64(k << CODE_BITS)
        keys.append(home | base)
        rows.append(each)
        for i in range(1, CODE_BITS + 1):
            other = off ^ np.uint64(i)
            # The codeword two bits away that flips bit i and bit ``other``; each pair is taken once.
            anchor = pattern ^ bit[i] ^ bit[other]
            goes = (off > 0) & (other > i) & (anchor > home)
            keys.append(anchor[goes] | base)
            rows.append(each[goes])
    return np.concatenate(keys), np.concatenate(rows)


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 5_000):
            fps = batch["fp"].to_numpy()[start:start + 5_000]
            keys, rows = anchors(fps.view(np.uint64))
            yield pd.DataFrame({"anchor": keys.view(np.int64), "fp": fps[rows]})


def forest(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links between distinct fingerprints that join all those within ``max_bits`` of each other,
    directly or in steps: a search that looks from each reached one at those not yet reached."""
    links, rest = [], fps
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(at, f) for f in found]
                queue += list(found)
    return links


def _compare(max_bits: int):
    def links_of(fps: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """Links inside the groups of ``fps`` that end before each of ``ends``."""
        starts = np.concatenate([[0], ends[:-1]])
        sizes, out = ends - starts, []
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits]
        out += zip(fps[near], fps[near + 1])
        for s, e in zip(starts[sizes > 2], ends[sizes > 2]):
            out += forest(np.unique(fps[s:e]), max_bits)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; one that goes on in the next batch is carried over."""
        left = None
        for batch in batches:
            data = batch if left is None else pd.concat([left, batch], ignore_index=True)
            change = np.flatnonzero(((data["anchor"].to_numpy()[1:] != data["anchor"].to_numpy()[:-1])
                                     | (data["cell"].to_numpy()[1:] != data["cell"].to_numpy()[:-1]))) + 1
            if len(change):
                found = links_of(data["fp"].to_numpy().view(np.uint64)[:change[-1]], change)
                yield _as_frame(found)
                left = data.iloc[change[-1]:]
            else:
                left = data
        if left is not None and len(left):
            yield _as_frame(links_of(left["fp"].to_numpy().view(np.uint64), np.array([len(left)])))

    return run


def _as_frame(links: list[tuple[int, int]]) -> pd.DataFrame:
    ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"fa": ends[:, 0], "fb": ends[:, 1]})


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``fa``, ``fb`` whose closure joins all distinct fingerprints (column ``fp``) that
    differ in at most ``max_bits`` bits, directly or in steps."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors find fingerprints that differ in up to {MAX_BITS} bits")
    visits = distinct.select("fp").mapInPandas(_visits, "anchor bigint, fp bigint")
    full = visits.groupBy("anchor").count().filter(F.col("count") > block).withColumn(
        "blocks", F.ceil(2 * F.col("count") / block).cast("int"))
    placed = visits.join(full.select("anchor", "blocks"), "anchor", "left")
    # Block i of an anchor meets every block j: a cell holds the rows of both.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j)))
    dealt = placed.select("anchor", F.explode(cells).alias("cell"), "fp")
    return dealt.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell").mapInPandas(
        _compare(max_bits), "fa bigint, fb bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached over links of at most ``max_bits`` differing bits.

    NULL, empty and blank texts have the fingerprint 0 and are linked like any other. Rows repeated
    with an id get equal results. A row without an id belongs to its component but never names it
    (it is NULL only where no row of the component has an id). Other columns are ignored.
    """
    given = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return _components(given, shingle, max_bits, block).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _components(docs: DataFrame, shingle: int, max_bits: int, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``)."""
    marked = store(fingerprints(docs, shingle=shingle), "simhash-fingerprints")
    heads = store(marked.groupBy("fp").agg(F.min("doc_id").alias("head")), "simhash-distinct")
    parts = connected_components(
        fingerprint_links(heads, max_bits, block).select(F.col("fa").alias("a"), F.col("fb").alias("b")))
    placed = heads.join(parts, heads["fp"] == parts["node"], "left").select(
        "fp", "head", F.coalesce("component", "fp").alias("part"))
    named = placed.groupBy("part").agg(F.min("head").alias("component_id"))
    classes = store(placed.join(named, "part").select("fp", "component_id"), "simhash-classes")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id, and all columns.
    A document without an id stays only where no other of its component has one. Rows that agree in
    id and text are one document: they stay or go together."""
    key = row_key(docs[id_col], docs[text_col])
    found = _components(docs.select(key.alias("doc_id"), docs[text_col].alias("text")), shingle, max_bits)
    copies = found.filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, key == copies["doc_id"], "left_anti")
