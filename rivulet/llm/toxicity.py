"""Toxicity by nearest labelled examples.

A sample of labelled documents, bounded in number and size, is indexed by TF-IDF vectors over all of
its words. Indicative terms (words, and beginnings of words, that toxic examples hold clearly more often
than others) weigh in full, the other words by a small share: so texts with an insult in common are near
each other whatever else they say, and texts without one still meet those that speak alike.

Every document is compared with all examples by exact cosine. What the commonest terms add is computed by one
matrix product for a batch of documents. For each other term, the index lists the examples that hold it, and
these lists are added up in one pass. The neighbours vote with their similarity; a logistic curve fitted on
examples, each without its own vote, turns votes into probabilities. The nearest examples are returned as evidence.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator, Set
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm.shards import filesystem, new_file
from rivulet.session import scratch_uri

#: Largest number of labelled examples, chosen by a hash of their ids, and of different terms in all of them together.
MAX_EXAMPLES, MAX_POSTINGS = 20_000, 2**23
#: Largest number of indicative terms, and the share of its weight that any other word has.
MAX_INDICATIVE, OTHER_WEIGHT = 4096, 0.1
#: Examples that the curve from votes to probabilities is fitted on.
CALIBRATED = 3000
#: Number of terms whose weights are kept for all examples, and of documents compared at a time.
COMMON, BATCH = 512, 256
#: Number of nearest examples that vote, and of examples in a group whose best one alone helps to tell how near these are at least.
NEIGHBOURS, BLOCK = 15, 64
#: An example that holds a term, and the weight of the term in it.
POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])
_WORDS = re.compile(r"[^\W\d_]+").findall


def beginnings(word: str) -> tuple[str, ...]:
    """The first four and five letters of a word, marked by a dot."""
    return (word[:4] + ".", word[:5] + ".") if len(word) > 4 else (word + ".",)


def term_counts(text: str, indicative: Set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different lower-cased words of a text and of their indicative beginnings, and how often each occurs."""
    counts = Counter(_WORDS(text.lower()))
    for word in [w for w in counts if w[:4] + "." in indicative or w[:5] + "." in indicative]:
        for start in beginnings(word):
            if start in indicative:
                counts[start] += counts[word]
    return (np.fromiter(map(xxh64_intdigest, counts), np.uint64, len(counts)),
            np.fromiter(counts.values(), np.int32, len(counts)))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions in the given spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ExampleIndex:
    """Exact nearest neighbours by cosine over the unit vectors of labelled examples.

    ``counts`` has the :func:`term_counts` of each example.
    """

    def __init__(self, indicative: Set[str], ids: list[int], labels: list[int], counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.indicative = indicative
        # Arrays over all terms of all examples are kept as narrow as they can be.
        doc = np.repeat(np.arange(len(counts), dtype=np.int32), [len(terms) for terms, _ in counts])
        hashes = np.concatenate([terms for terms, _ in counts] or [np.zeros(0, np.uint64)])
        self.terms = np.unique(hashes)
        term = np.searchsorted(self.terms, hashes).astype(np.int32)
        del hashes
        held_by = np.bincount(term, minlength=len(self.terms)).astype(np.int32)
        strong = np.isin(self.terms, np.fromiter(map(xxh64_intdigest, indicative), np.uint64, len(indicative)))
        self.idf = (np.log(1 + len(counts) / held_by) * np.where(strong, 1.0, OTHER_WEIGHT)).astype(np.float32)
        weight = np.concatenate([self.vector(*own)[1].astype(np.float32) for own in counts] or [np.zeros(0, np.float32)])

        # Examples with the same strongest indicative term stand together, and among them those with the same commonest
        # word, which tells languages apart: so evenly spaced ones are of all kinds.
        leading, commonest = np.full(len(counts), -1), np.full(len(counts), -1)
        by_weight = np.flatnonzero(strong[term])
        by_weight = by_weight[np.argsort(weight[by_weight], kind="stable")]
        leading[doc[by_weight]] = term[by_weight]
        by_use = np.argsort(held_by[term], kind="stable")
        commonest[doc[by_use]] = term[by_use]
        del by_weight, by_use
        order = np.lexsort((commonest, leading))
        self.ids, self.labels = np.array(ids, dtype=np.int64)[order], np.array(labels, dtype=float)[order]
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))

        place = place[doc]
        del doc
        #: Row of each common term in ``common``, else -1. Places are filled up to whole groups.
        self.row = np.full(len(self.terms), -1)
        most = np.argsort(-held_by, kind="stable")[:COMMON]
        self.row[most] = np.arange(len(most))
        self.common = np.zeros((len(most), -(-len(counts) // BLOCK) * BLOCK), dtype=np.float32)
        rare = self.row[term] < 0
        self.common[self.row[term[~rare]], place[~rare]] = weight[~rare]

        # Postings of the others by term and place, each seen as one integer, which numpy gathers much faster than records.
        term, place, weight = term[rare], place[rare], weight[rare]
        by_term = np.argsort(term.astype(np.int64) * len(order) + place)
        postings = np.empty(len(term), dtype=POSTING)
        postings["place"], postings["weight"] = place[by_term], weight[by_term]
        self.postings = postings.view(np.int64)
        self.start = np.searchsorted(term[by_term], np.arange(len(self.terms) + 1)).astype(np.int32)

        without = self.labels[leading[order] < 0]
        #: Share of toxic examples among those without any indicative term.
        self.base = float(without.sum() + 0.5 * min(1, len(without))) / (len(without) + 1) if ids else 0.0
        self.slope, self.shift = self._calibrate(counts, order)

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of the terms that examples hold, as a unit vector."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), dtype=bool)
        at = at[known]
        weights = (1 + np.log(times[known])) * self.idf[at]
        return at, weights / (math.sqrt(weights @ weights) or 1.0)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS,
                skip: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector, places and similarities of the ``k`` most similar examples, equal ones by place. ``skip`` has
        for each the place of an example to leave out."""
        common = np.zeros((len(vectors), len(self.common)), dtype=np.float32)
        for i, (terms, weights) in enumerate(vectors):
            rows = self.row[terms]
            common[i, rows[rows >= 0]] = weights[rows >= 0]
        sums = common @ self.common
        return [self._search(*vector, sums[i], k, skip[i] if skip else None) for i, vector in enumerate(vectors)]

    def _search(self, terms: np.ndarray, weights: np.ndarray, sums: np.ndarray, k: int, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what the common terms, which have no postings, add for each example."""
        start = self.start[terms]
        lengths = self.start[terms + 1] - start
        held = self.postings[_spans(start, lengths)].view(POSTING)
        found = sums + np.bincount(held["place"], np.repeat(weights, lengths) * held["weight"], len(sums))
        if skip is not None:
            found[skip] = 0
        # At least k examples are as near as the best one of the k-th best group. Neighbouring places, which are alike, are
        # in different groups.
        best = found.reshape(BLOCK, -1).max(axis=0)
        least = np.partition(best, -k)[-k] if len(best) >= k else 0.0
        hits = np.flatnonzero((found >= least) & (found > 0))
        nearest = hits[np.lexsort((hits, -found[hits]))[:k]]
        return nearest, found[nearest]

    def vote(self, places: np.ndarray, near: np.ndarray) -> float:
        """Similarity-weighted share of toxic neighbours, drawn to the base rate when all are far."""
        return float((near @ self.labels[places] + 0.3 * self.base) / (near.sum() + 0.3))

    def _calibrate(self, counts: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray) -> tuple[float, float]:
        """Slope and shift of the logistic curve from left-one-out votes to labels, by Newton steps with a
        weak pull towards a slope of 8 around a vote of one half."""
        chosen = range(0, len(order), -(-len(order) // CALIBRATED) or 1)
        votes = np.array([self.vote(*found) for at in range(0, len(chosen), BATCH) for found in self.nearest(
            [self.vector(*counts[order[i]]) for i in chosen[at:at + BATCH]], skip=list(chosen[at:at + BATCH]))])
        x, y = np.column_stack([votes - 0.5, np.ones(len(votes))]), self.labels[chosen]
        start, pull = np.array([8.0, 0.0]), np.array([0.1, 1.0])

        def loss(b: np.ndarray) -> float:
            return np.logaddexp(0, x @ b).sum() - y @ (x @ b) + pull @ (b - start) ** 2 / 2

        b = start.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (p - y) + pull * (b - start))
            while loss(b - step) > loss(b) and np.abs(step).max() > 1e-9:
                step /= 2
            b -= step
        return float(max(b[0], 0.0)), float(b[1])

    def scores(self, texts: list[str]) -> Iterator[tuple[float, list[dict]]]:
        """For each text the probability of the toxic label, and the nearest examples with their similarity and label."""
        for at in range(0, len(texts), BATCH):
            vectors = [self.vector(*term_counts(text, self.indicative)) for text in texts[at:at + BATCH]]
            for places, near in self.nearest(vectors):
                if not len(places):
                    yield self.base, []
                    continue
                chance = 1 / (1 + math.exp(-min(max(self.slope * (self.vote(places, near) - 0.5) + self.shift, -30), 30)))
                yield chance, [{"doc_id": int(self.ids[p]), "similarity": float(s), "label": int(self.labels[p])}
                               for p, s in zip(places[:3], near[:3])]


@lru_cache(1)
def load_index(path: str | None) -> ExampleIndex:
    """The index stored in a file, read once by each Python worker; without a file, one without examples."""
    if path is None:
        return ExampleIndex(set(), [], [], [])
    files, name = filesystem(path)
    with files.open_input_file(name) as stored:
        return pickle.load(stored)


def indicative_terms(examples: DataFrame, most: int = MAX_INDICATIVE) -> set[str]:
    """The words and beginnings of words that toxic rows of ``examples`` (``text``, ``label``) hold more often than others,
    by more than three standard errors and in absolute numbers (a term that is merely common in one language fails the
    second test); the clearest ``most``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*batch.columns):
                words = set(_WORDS(text.as_py().lower()))
                own = sorted(words.union(*map(beginnings, words)))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label.as_py()] * len(own), pa.int32())],
                                                 ["term", "label"])

    sizes = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    toxic = sizes["toxic"] or 0
    clean = sizes["n"] - toxic
    if not toxic or not clean:
        return set()
    a, b = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean
    share = F.col("n") / sizes["n"]
    clear = (a - b) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + F.lit(1e-12))
    found = examples.select("text", "label").mapInArrow(emit, "term string, label int").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
    rows = found.filter((F.col("toxic") >= 2) & (2 * F.col("toxic") > F.col("n"))).withColumn("clear", clear).filter("clear > 3").orderBy(
        F.desc("clear"), "term").limit(most).collect()
    return {r["term"] for r in rows}


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                    max_examples: int = MAX_EXAMPLES, max_postings: int = MAX_POSTINGS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``evidence``, the nearest examples.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1; NULLs are left out). NULL and empty texts, and texts
    without a word in common with the examples, get the share of toxic examples among those without indicative
    terms. Without any labels the score is 0. Repeated rows get equal results; other columns are ignored.
    """
    sample = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    given = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # At most max_examples narrow rows are broadcast, so the texts stay where they are.
    examples = given.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).cache()
    indicative = indicative_terms(examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(t.as_py(), indicative) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(terms) for terms, _ in found], pa.int64()),
                 pa.array([terms.tobytes() for terms, _ in found], pa.binary()), pa.array([n.tobytes() for _, n in found], pa.binary())],
                ["doc_id", "label", "size", "terms", "times"])

    counted = examples.select("doc_id", "label", "text").mapInArrow(
        count, "doc_id bigint, label int, size bigint, terms binary, times binary").withColumn("chance", F.xxhash64("doc_id")).cache()
    # In the order of the sample, as many examples as the index has room for.
    sizes = sorted(counted.select("chance", "size").collect())
    fitting = int(np.searchsorted(np.cumsum([r["size"] for r in sizes]), max_postings, "right"))
    fits = F.col("chance") <= F.lit(sizes[fitting - 1]["chance"]) if fitting else F.lit(False)
    folder = scratch_uri(docs.sparkSession, "toxicity-index")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), key=lambda r: r[0])
        ids, known, terms, times = zip(*rows) if rows else [()] * 4
        index = ExampleIndex(indicative, list(ids), list(known), [
            (np.frombuffer(t, np.uint64), np.frombuffer(n, np.int32)) for t, n in zip(terms, times)])
        with new_file(folder, "index") as out:
            pickle.dump(index, out, protocol=5)
        yield pa.RecordBatch.from_arrays([pa.array([len(ids)], pa.int64())], ["examples"])

    # The sample is bounded, so one task can index it; all others read the index from the shared folder.
    built = counted.filter(fits).select("doc_id", "label", "terms", "times").coalesce(1).mapInArrow(
        build, "examples bigint").collect() if fitting else []
    path = f"{folder}/index" if built else None
    counted.unpersist()
    examples.unpersist()
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = load_index(path)
        for batch in batches:
            found = list(index.scores(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([e for _, e in found], evidence)], ["doc_id", "score", "evidence"])

    return given.mapInArrow(
        score, "doc_id bigint, score double, evidence array<struct<doc_id: bigint, similarity: double, label: int>>")
