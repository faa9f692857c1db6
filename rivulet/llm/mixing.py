"""Mixing sources to target weights by capped water-filling.

Each source should supply a share of the mix in proportion to its weight, but none may be read
more than ``max_epochs`` times. Sources whose share would exceed that are clamped there; what they
leave over goes to the others by weight, until no source is above its limit.

A source's target is then taken as whole passes over its documents and one partial pass. The
partial pass follows the order of a seeded hash and stops at the word that meets the target, so at
most one document of a source is taken in part. That order is never built for a whole source:
running totals over ranges of the hash show in which one the pass ends, and only the documents of
that range are sorted. What is left is one row per source, by which each document knows its part
without being moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.text_columns import word_count
from rivulet.session import store

#: The highest bits of a document's hash, which deal a source into 4096 ranges.
RANGE_BITS = 12


def fill_to_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (one row each, with ``source_size`` and ``weight``) with ``target``: its share of
    ``budget`` by weight, at most ``max_epochs`` times its size. Only totals reach the driver.

    Sources of size or weight 0 get 0. Where all sources are clamped, the rest of the budget
    stays unused.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    known = store(sources.withColumn("limit", limit), "mix-sources")
    level, clamped = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("limit")
        row = known.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("limit"))).alias("fixed"),
                        F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        # The level only rises, so clamped sources stay clamped and the loop ends.
        if row["n"] == clamped or not row["open"]:
            break
        clamped, level = row["n"], max(level, (budget - (row["fixed"] or 0.0)) / row["open"])
    return known.withColumn("target", F.least("limit", F.col("weight") * F.lit(level))).drop("limit")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words; NULL texts have none) of every row."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``weight`` for each row of ``sources``: the given ones in turn, by source name in code point
    order with NULL last. The order is taken over one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(weights)))))


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def plan_passes(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``passes``, and where the partial pass
    ends: at the document with hash ``cut_place``, of which ``cut_words`` words are taken."""
    # A struct as key: the documents without a source are a source like any other.
    key = F.struct("source").alias("key")
    goals = targets.select(key, "source_size", "target").withColumn(
        "passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "part", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint"))
    placed = sized.select(key, "doc_id", "size", _place(seed).alias("place")).withColumn(
        "range", F.shiftright("place", 64 - RANGE_BITS))

    def ahead(size: str, order: Window) -> Column:
        return F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = placed.groupBy("key", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("before", ahead("range_size", Window.partitionBy("key").orderBy("range")))
    last = ranges.join(goals, "key").filter("before < part AND part <= before + range_size")
    inside = placed.join(last.select("key", "range", "before", "part"), ["key", "range"]).withColumn(
        "ahead", F.col("before") + ahead("size", Window.partitionBy("key", "range").orderBy("place", "doc_id")))
    cuts = inside.filter("ahead < part AND part <= ahead + size").select(
        "key", F.col("place").alias("cut_place"), (F.col("part") - F.col("ahead")).alias("cut_words"))
    return store(goals.join(cuts, "key", "left").drop("part"), "mix-plan")


def take_documents(sized: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``sized`` (any columns beside ``doc_id``, ``source``, ``size``) with the columns of ``plan`` and
    ``taken``: the words that the mix takes from each document, repeats counted."""
    place = _place(seed)
    part = F.when(place < F.col("cut_place"), F.col("size")).when(
        place == F.col("cut_place"), F.least("size", "cut_words")).otherwise(F.lit(0))
    # One row per source on the right: broadcast when it is small, else a join that splits hot keys.
    return sized.withColumn("key", F.struct("source")).join(plan, "key").withColumn(
        "taken", (F.col("passes") * F.col("size") + part).cast("bigint")).drop("key")


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """The plan (see :func:`plan_passes`) of a mix of ``share`` times all words of ``sized``, with the
    sources weighted in turn by ``weights``."""
    totals = store(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-totals")
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill_to_targets(cyclic_weights(totals, weights), budget, max_epochs)
    return plan_passes(sized, targets, seed)


def mixed_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **mix) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    NULL and empty texts have size 0 and give nothing. Rows without a source form one source, the
    last in order. Rows repeated with an id share its place in the order, so they are all taken or
    all left. Other columns are ignored; an empty table gives an empty result. The same rows and
    seed always give the same mix.
    """
    sized = store(sized_documents(docs, id_col, text_col, source_col), "mix-sizes")
    return take_documents(sized, mix_sources(sized, **mix), mix.get("seed", 17)).select(
        "doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **mix) -> DataFrame:
    """The mixed corpus itself: ``docs`` with each row as many times as the mix takes it and all its
    columns. Documents stay whole: the one at which a source's partial pass ends is taken when at
    least half of it fits. The texts are not shuffled."""
    plan = mix_sources(store(sized_documents(docs, id_col, text_col, source_col), "mix-sizes"), **mix)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    whole = docs.select(row, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    taken = take_documents(whole, plan, mix.get("seed", 17))
    times = F.when(F.col("size") == 0, F.col("passes")).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    return taken.withColumn("time", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
