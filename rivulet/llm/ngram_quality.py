"""Quality classifier: perplexity under a word n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model. All of its n-grams are counted and none is
dropped. The texts stay where they are read. What moves are the different n-grams of each partition,
as sorted hashes, about five bytes each:

* each partition tells the shard of an n-gram how often its trusted texts have it;
* the shard adds this up and tells the sum to every partition that has the n-gram in any text;
* one partition for each n-gram goes on to count it for its last words and for its first ones, and the
  same exchange gives the sums for these, down to single words.

Then every partition knows all counts that its own texts need, and scores them one by one. No table of
the whole model exists anywhere, so memory depends on the size of partitions and shards only.

Each language keeps the documents below a limit set from the quantiles of trusted documents. A fifth
of these is kept out of the model for that, as a model finds the texts it has counted too easy.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import store

ORDER = 2
#: Fewest trusted documents outside the model that give a language its own limit.
MIN_MEASURED = 30
#: Characters of text for each shard of the counts, and most of a partition that are worked on at a time.
SHARD_CHARS, BLOCK_CHARS = 2**24, 11_000_000
#: Bits that tell n-grams apart: of a billion different ones, about seven pairs share a number.
KEY_BITS = 56
#: Numbers that stand for the start and end of a text.
START, END = 1, 2
_TURN = 21
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

#: Single ideographs and kana, runs of letters, of digits, and of marks.
_SINGLE = 1
_KINDS = (r"[぀-ヿ㐀-鿿]+", r"[^\W\d_぀-ヿ㐀-鿿]+", r"\d+", r"[^\w\s]+|_")
#: Marks among the kana, such as the middle dot, stand alone unless they go on with a run of marks.
_KANA_MARKS = re.compile(r"(?<![^\w\s]|_)(?:(?=[^\w\s])[぀-ヿ㐀-鿿])+")

_TRUSTED = "part int, trusted_id bigint"
_TEXTS = "doc_id bigint, lang string, perplexity double"
_PLACE = "part int, block int, level int, shard int, size int"
_ASKED = f"{_PLACE}, grams binary, counts binary"
_TOLD = f"{_PLACE}, counts binary, own binary, seen array<bigint>"


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every character its kind (0: white space, or its place in ``_KINDS``) and a random number."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in enumerate(_KINDS, 1):
        for run in re.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    number = np.arange(1, 0x110001, dtype=np.uint64) * _MIX
    for _ in range(2):
        number = (number ^ number >> np.uint64(31)) * _BASE
    return kinds, number ^ number >> np.uint64(32)


def word_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of all texts as 64-bit hashes, and how many each text has."""
    kinds, numbers = _characters()
    texts = [t.lower() for t in texts]
    joined = "\n".join([*texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = kinds[chars]
    for run in _KANA_MARKS.finditer(joined) if chars.max() >= ord("぀") else ():
        kind[run.start():run.end()] = _SINGLE
    starts = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == _SINGLE)]))
    sizes = np.diff(starts, append=len(chars))
    powers = np.multiply.accumulate(np.full(sizes.max(), _BASE))
    within = np.arange(len(chars)) - np.repeat(starts, sizes)
    words = kind[starts] > 0
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.add.reduceat(numbers[chars] * powers[within], starts)[words], np.diff(np.searchsorted(starts[words], ends), prepend=0)


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in order, and for each given one its place among them."""
    # Sorting numbers that end with their places is several times faster than np.argsort.
    low = np.uint64(len(grams).bit_length())
    placed = grams << np.uint64(64 - KEY_BITS)
    placed >>= low
    placed <<= low
    placed |= np.arange(len(grams), dtype=np.uint64)
    placed.sort()
    placed &= (np.uint64(1) << low) - np.uint64(1)
    order = placed.view(np.int64)
    ranked = grams[order]
    if (ranked[1:] < ranked[:-1]).any():  # some differ only in the bits that made room
        again = np.argsort(ranked, kind="stable")
        order, ranked = order[again], ranked[again]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    of = np.empty(len(grams), np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], of


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes: first the lowest byte of each, last the highest, so that small ones take little."""
    return pa.compress(numbers.astype("<u8").reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


class _Block:
    """The words of some texts in one array, each text between start and end marks, and the counts told of them."""

    def __init__(self, texts: Iterator[list[tuple]], trusted: set[int], told: list, order: int):
        self.order, pad, self.rows, words, trust = order, max(order - 1, 1), [], [np.zeros(0, np.uint64)], []
        sizes = [np.zeros(0, np.int64)]
        for some in texts:
            numbers, size = word_numbers([text for _, _, text, _, _ in some])
            words.append(numbers)
            sizes.append(size)
            trust += [known or doc_id in trusted for doc_id, _, _, known, _ in some]
            self.rows += [(doc_id, lang, scored) for doc_id, lang, _, _, scored in some]
        self.lengths = np.concatenate(sizes) + 1
        ends = np.cumsum(self.lengths + pad)
        self.starts = ends - self.lengths - pad
        self.words = np.full(ends[-1] if len(ends) else 0, START, np.uint64)
        self.real = np.ones(len(self.words), bool)
        for i in range(pad):
            self.real[self.starts + i] = False
        inner = self.real.copy()
        inner[ends - 1] = False
        self.words[inner] = np.concatenate(words)
        self.words[ends - 1] = END
        self.trusted = np.repeat(np.array(trust, bool), self.lengths + pad) & self.real
        self.of: dict[int, np.ndarray] = {}
        self.counts: dict[int, np.ndarray] = {}
        self.own: dict[int, np.ndarray] = {}
        by_level = defaultdict(list)
        for r in sorted(told, key=lambda r: r["shard"]):
            by_level[r["level"]].append(r)
        for level, rows in by_level.items():
            self.of[level] = self.grams(level)[1]
            columns = 1 if level == order else 5
            self.counts[level] = np.concatenate([_unpack(r["counts"], columns * r["size"]).reshape(columns, -1) for r in rows], axis=1)
            self.own[level] = np.concatenate([np.unpackbits(np.frombuffer(r["own"], np.uint8), count=r["size"]) for r in rows]) > 0
            if self.counts[level].shape[1] != self.of[level].max() + 1:
                raise ValueError("the documents changed while they were read")

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The different n-grams in order, and for each word the place of the one that ends with it."""
        numbers = self.words
        for _ in range(n - 1):
            before = np.roll(numbers, 1)
            numbers = before << np.uint64(_TURN)
            before >>= np.uint64(64 - _TURN)
            numbers |= before
            numbers ^= self.words
        before, numbers = None, numbers * _MIX
        numbers >>= np.uint64(64 - KEY_BITS)
        return _distinct(numbers)

    def ask(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The different n-grams and what this block adds to their counts. The longest ones count their occurrences
        in trusted text. Shorter ones count the different n-grams that end with them, and of those that begin with
        them all occurrences and how many have the count 1, 2, and 3 or more."""
        grams, of = self.grams(n)
        if n == self.order:
            return grams, np.bincount(of[self.trusted], minlength=len(grams)).reshape(1, -1)
        last = np.empty(len(self.own[n + 1]), np.int64)
        last[self.of[n + 1]] = np.arange(len(of))
        at, times = last[self.own[n + 1]], self.counts[n + 1][0][self.own[n + 1]]
        follow = (np.bincount(of[at - 1], x, len(grams)) for x in (times, times == 1, times == 2, times > 2))
        return grams, np.stack([np.bincount(of[at], minlength=len(grams)), *follow])

    def perplexities(self, seen: dict[int, list[int]]) -> np.ndarray:
        """The perplexity per word of each text. ``seen``: see :func:`_add_up`."""
        taken = {n: _discounts(x) for n, x in seen.items()}
        words, total = seen[1][4:]
        left = float(np.dot(taken[1][1:3], seen[1][:2]) + taken[1][3] * (words - sum(seen[1][:2])))
        p = np.full(len(self.words), left / total / (words + 1) if total else 1.0)
        for n in range(1, self.order + 1):
            counts = self.counts[n][0]
            rest = (counts - taken[n][np.minimum(counts, 3)])[self.of[n]]
            if n == 1:
                p += rest / max(total, 1)
                continue
            # What is known of the words before.
            _, times, *follow = self.counts[n - 1]
            before, times = np.roll(self.of[n - 1], 1), np.maximum(times, 1)
            share = np.where(self.counts[n - 1][1] > 0, np.dot(taken[n][1:], follow) / times, 1.0)
            p *= share[before]
            rest /= times[before]
            p += rest
        np.log(p, out=p)
        p[~self.real] = 0
        return np.exp(-np.add.reduceat(p, self.starts) / self.lengths)


def _discounts(seen: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, by how many n-grams have the counts 1 to 4."""
    have = dict(enumerate(seen[:4], 1))
    y = have[1] / (have[1] + 2 * have[2]) if have[1] else 0.5
    return np.array([0.0] + [min(max(k - (k + 1) * y * have[k + 1] / have[k], 0.1), k - 0.1) if have[k] else 0.5 for k in (1, 2, 3)])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer all that is asked of a shard, in the order of the n-grams asked: their counts over all blocks, and
    for which of them this block is the one that counts on. One answer also has, as ``seen``, how many n-grams
    of the shard have the counts 1, 2, 3, 4 and any, and the sum of the counts."""
    asked = [r for b in batches for r in b.to_pylist()]
    if not asked:
        return
    columns = 1 if asked[0]["top"] else 5
    grams, of = _distinct(np.concatenate([np.cumsum(_unpack(r["grams"], r["size"]), dtype=np.uint64) for r in asked]))
    given = np.concatenate([_unpack(r["counts"], columns * r["size"]).reshape(columns, -1) for r in asked], axis=1)
    sums = np.stack([np.bincount(of, x, len(grams)) for x in given]).astype(np.int64)
    having, owner, own = np.flatnonzero(given[0]), np.full(len(grams), -1), np.zeros(len(of), bool)
    owner[of[having]] = having
    own[owner[owner >= 0]] = True
    seen = [*(int((sums[0] == k).sum()) for k in range(1, 5)), int((sums[0] > 0).sum()), int(sums[0].sum())]
    end = 0
    for r in asked:
        start, end = end, end + r["size"]
        yield pa.RecordBatch.from_pylist(
            [{k: r[k] for k in ("part", "block", "level", "shard", "size")} | {
                "counts": _pack(sums[:, of[start:end]]), "own": np.packbits(own[start:end]).tobytes(), "seen": None if start else seen}],
            pa.schema([*((k, pa.int32()) for k in ("part", "block", "level", "shard", "size")),
                       ("counts", pa.binary()), ("own", pa.binary()), ("seen", pa.list_(pa.int64()))]))


def _bundled(rows: Iterator[tuple]) -> Iterator[list[tuple[int, bytes]]]:
    """All rows as one list of compressed pieces."""
    pieces = (pickle.dumps(some) for some in iter(lambda: list(islice(rows, 64)), []))
    yield [(len(x), pa.compress(x, "zstd", asbytes=True)) for x in pieces]


def _scores(texts: DataFrame, rows: RDD, trusted: DataFrame, order: int) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity``. ``rows`` are those of ``texts``: id, language, text, whether the
    model counts it, and whether it is scored. ``trusted`` has more ids that the model counts, as ``trusted_id``,
    and as ``part`` the number of their partition of ``rows``."""
    spark = texts.sparkSession
    sizes = texts.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")).alias("n")).agg(F.sum("n"), F.max("n")).first()
    shards, n_blocks = (max(1, -(-(n or 0) // most)) for n, most in zip(sizes, (SHARD_CHARS, BLOCK_CHARS)))
    edges = np.arange(1, shards, dtype=np.uint64) * np.uint64(-(-2**KEY_BITS // shards))
    bundles = rows.mapPartitions(_bundled)

    def beside(told: DataFrame) -> RDD:
        """The texts of each partition, with the rows of ``told`` that have its number as ``part``."""
        return bundles.zip(told.repartitionById(rows.getNumPartitions(), "part").rdd.glom())

    def found(bundle: list[tuple[int, bytes]], told: list, block: int) -> _Block:
        known = {r["trusted_id"] for r in told if r["trusted_id"] is not None}
        # By content, so that the order in which a partition is read doesn't matter.
        some = ([t for t in pickle.loads(pa.decompress(x, size, "zstd"))
                 if t[2] and (n_blocks == 1 or zlib.crc32(t[2].encode()) % n_blocks == block)] for size, x in bundle)
        return _Block(filter(None, some), known, [r for r in told if r["block"] == block], order)

    # These are given one block each, so that it is gone before the next one is made.
    def questions(part: int, block: int, level: int, texts: _Block) -> Iterator[tuple]:
        if texts.rows:
            grams, counts = texts.ask(level)
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield (part, block, level, shard, b - a, _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(counts[:, a:b]))

    def results(texts: _Block) -> Iterator[tuple]:
        if texts.rows:
            for (doc_id, lang, scored), n, p in zip(texts.rows, texts.lengths.tolist(), texts.perplexities(seen).tolist()):
                if scored:
                    yield doc_id, lang, p if n > 1 else None

    def asking(level: int):
        def ask(part: int, pairs: Iterator[tuple[list, list]]) -> Iterator[tuple]:
            for bundle, told in pairs:
                for block in range(n_blocks):
                    yield from questions(part, block, level, found(bundle, told, block))
        return ask

    told, seen = trusted.unionByName(spark.createDataFrame([], _TOLD).drop("seen"), allowMissingColumns=True), {}
    for level in range(order, 0, -1):
        asked = spark.createDataFrame(beside(told).mapPartitionsWithIndex(asking(level)), _ASKED, verifySchema=False)
        sums = store(asked.withColumn("top", F.lit(level == order)).repartitionById(shards, "shard").mapInArrow(_add_up, _TOLD), "ngram-counts")
        seen[level] = [n or 0 for n in sums.agg(*[F.sum(F.col("seen")[i]) for i in range(6)]).first()]
        told = told.unionByName(sums.drop("seen"), allowMissingColumns=True)

    def score(pairs: Iterator[tuple[list, list]]) -> Iterator[tuple]:
        for bundle, told in pairs:
            for size, x in bundle:
                yield from ((t[0], t[1], None) for t in pickle.loads(pa.decompress(x, size, "zstd")) if t[4] and not t[2])
            for block in range(n_blocks):
                yield from results(found(bundle, told, block))

    return spark.createDataFrame(beside(told).mapPartitions(score), _TEXTS, verifySchema=False)


def _texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).cast("string").alias("text"), F.lit(False).alias("trusted"), F.lit(True).alias("scored"))


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", order: int = ORDER) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` (per word) of every row of ``docs`` under the model of the single text
    column of ``trusted``. Texts without words have a NULL perplexity. Each text is
    scored on its own, also where ids are missing or repeated."""
    counted = trusted.select(F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.col(trusted.columns[0]).cast("string"),
                             F.lit(True), F.lit(False))
    texts = _texts(docs, id_col, text_col, lang_col).unionAll(counted)
    return _scores(texts, texts.rdd.map(tuple), docs.sparkSession.createDataFrame([], _TRUSTED), order)


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.25, id_col: str = "doc_id",
             text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept``.

    ``trusted_ids`` (column ``id_col``) names the trusted documents. A language's limit is ``slack`` times the
    ``quantile`` of the perplexities of those outside the model; languages with fewer than ``MIN_MEASURED`` of
    them use that of all. Texts without words are not kept. NULL languages form one language, repeated rows
    get equal results, other columns are ignored, and without trusted documents every text with words is kept.
    """
    ids = trusted_ids.select(F.col(id_col).cast("bigint").alias("trusted_id")).filter("trusted_id IS NOT NULL").distinct()
    measured = F.pmod(F.xxhash64("trusted_id"), F.lit(5)) == 0
    texts = _texts(docs, id_col, text_col, lang_col)
    rows = texts.rdd.map(tuple)
    # The trusted ids grow with the corpus, so they are never sent to all tasks: each partition is told its own.
    places = docs.sparkSession.createDataFrame(
        rows.mapPartitionsWithIndex(lambda part, some: ((part, t[0]) for t in some)), _TRUSTED, verifySchema=False)
    trusted = store(places.join(ids.filter(~measured), "trusted_id", "left_semi"), "trusted")
    scored = store(_scores(texts, rows, trusted, ORDER), "perplexities")
    known = scored.join(ids.filter(measured), F.col("doc_id") == F.col("trusted_id"), "left_semi").select(
        F.struct("lang").alias("key"), "perplexity")
    top = F.percentile_approx("perplexity", quantile, 1000) * slack
    limits = store(known.groupBy("key").agg(
        F.when(F.count("perplexity") >= MIN_MEASURED, top).alias("own")), "perplexity-limits")
    overall = known.agg(top).first()[0]
    limit = F.coalesce("own", F.lit(overall).cast("double"))
    return scored.withColumn("key", F.struct("lang")).join(limits, "key", "left").select(
        "doc_id", "lang", "perplexity", limit.alias("limit"),
        F.coalesce(F.col("perplexity") <= F.coalesce(limit, F.lit(float("inf"))), F.lit(False)).alias("kept"))
