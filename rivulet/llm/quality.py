"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Every text gives a few counts. Fixed limits reject texts that are too short or mostly repeat
themselves. The counts of the others become a vector of transformed shares, and each language
and source gets a minimum-covariance-determinant (MCD) estimate of the usual vector: the mean and
covariance of the three quarters of its documents that lie closest together. A document whose
Mahalanobis distance from that estimate is beyond a chi-square limit is rejected.

The MCD search starts from medians and quartiles and repeats the concentration step: measure all
distances, keep the closest share, estimate again. Each step is a distributed aggregation over a
narrow table of vectors; a group's estimate is one row, so a group that holds a third of all
documents costs no more per task than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_columns import row_key, words
from rivulet.session import store


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    #: Largest percentage of words inside three-word windows that the text repeats.
    max_repeat_percent: int = 50
    #: Squared distance beyond which a document is an outlier: chi-square with 5 degrees of
    #: freedom at 1 - 1e-6, as shares of real texts have heavier tails than a normal distribution.
    max_distance: float = 35.9
    #: Share of a group that its estimate rests on, and the factor that makes the covariance of
    #: that inner share consistent with a normal distribution in 5 dimensions.
    core_share: float = 0.75
    core_factor: float = 1.47
    #: Groups with fewer usable documents share an estimate with their language, then with all.
    min_group: int = 300
    steps: int = 3


#: Name and smallest standard deviation of each coordinate. The floor keeps a group whose texts
#: agree exactly (no symbols at all, say) from rejecting the first small departure.
VECTOR = {
    "v_length": 0.10,   # log of the mean word length
    "v_symbols": 0.05,  # square root of symbols per letter
    "v_capitals": 0.10,  # square root of capitals per letter
    "v_lines": 0.10,    # square root of repeated lines per word
    "v_repeats": 0.15,  # square root of the repeated share of words
}


def _window_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more in
    ``words``. Windows are sorted as 64-bit numbers (33 bits of hash, 31 of position); only those
    with a neighbour of the same hash are then compared as text."""
    w = F.col("words")
    last = F.size(w) - 3
    packed = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 31).bitwiseOR(i.cast("bigint")))
    df = df.withColumn("packed", F.when(last >= 0, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>")))
    p = F.col("packed")

    def high(x: Column) -> Column:
        return F.shiftright(x, 31)

    df = df.withColumn("twice", F.filter(p, lambda x, k: F.coalesce(high(x) == high(F.get(p, k + 1)), F.lit(False))
                                         | F.coalesce((k > 0) & (high(x) == high(F.get(p, k - 1))), F.lit(False))))

    def as_text(x: Column) -> Column:
        i = x.bitwiseAND(F.lit(2**31 - 1)).cast("int")
        return F.struct(F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("t"), i.alias("i"))

    df = df.withColumn("windows", F.sort_array(F.transform("twice", as_text)))
    s = F.col("windows")
    same = F.filter(s, lambda x, k: F.coalesce(x["t"] == F.get(s, k + 1)["t"], F.lit(False))
                    | F.coalesce((k > 0) & (x["t"] == F.get(s, k - 1)["t"]), F.lit(False)))
    spots = F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(spots)).cast("bigint")).drop(
        "packed", "twice", "windows")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """One narrow row per document: its counts, language and source. Words are runs of characters
    other than ASCII white space; a NULL text has none."""
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = base.withColumn("words", words(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))

    def only(chars: str) -> Column:
        return F.char_length(F.regexp_replace("text", f"[^{chars}]+", "")).cast("bigint")

    counted = _window_repeats(base)
    return counted.select(
        "doc_id", "lang", "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        only("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        only(r"\p{Lu}").alias("n_capitals"),
    )


def _with_vector(stats: DataFrame, rules: QualityRules) -> DataFrame:
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return stats.withColumns({
        "base_failed": failed,
        "v_length": F.log(chars / n),
        "v_symbols": F.sqrt(F.col("n_symbols") / chars),
        "v_capitals": F.sqrt(F.col("n_capitals") / chars),
        "v_lines": F.sqrt(F.col("n_dup_lines") / n),
        "v_repeats": F.sqrt(F.col("n_repeat_words") / n),
        "unit": F.struct("lang", "source"),
    })


def _estimate_groups(usable: DataFrame, min_group: int) -> DataFrame:
    """``unit`` (language and source) to ``grp``, the group whose estimate it uses."""
    units = usable.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    own = units.withColumn("own", F.col("n") >= min_group)
    langs = own.filter("NOT own").groupBy(F.struct("unit.lang").alias("lang_key")).agg(F.sum("n").alias("lang_n"))
    named = own.withColumn("lang_key", F.struct("unit.lang")).join(langs, "lang_key", "left")
    nothing = F.lit(None).cast("string")
    return named.select("unit", F.when(F.col("own"), F.struct(F.lit(2).alias("level"), "unit.lang", "unit.source"))
                        .when(F.col("lang_n") >= min_group,
                              F.struct(F.lit(1).alias("level"), "unit.lang", nothing.alias("source")))
                        .otherwise(F.struct(F.lit(0).alias("level"), nothing.alias("lang"), nothing.alias("source")))
                        .alias("grp"))


def _factored(params: DataFrame) -> DataFrame:
    """Replace the covariance ``s_i_j`` by its Cholesky factor ``l_i_j``."""
    for j in range(len(VECTOR)):
        rest = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        params = params.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"s_{j}_{j}") - rest, F.lit(1e-9))))
        params = params.withColumns({f"l_{i}_{j}": (
            F.col(f"s_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        ) / F.col(f"l_{j}_{j}") for i in range(j + 1, len(VECTOR))} or {"l_end": F.lit(0)})
    return params.drop("l_end", *[f"s_{i}_{j}" for i in range(len(VECTOR)) for j in range(i + 1)])


def _distances(vectors: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the estimate of the row's unit."""
    out = vectors.join(params, "unit", "left")
    for i, name in enumerate(VECTOR):
        known = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", sum((F.col(f"z_{i}") ** 2 for i in range(len(VECTOR))), F.lit(0.0)))


def _start(usable: DataFrame, groups: DataFrame) -> DataFrame:
    """First estimates: medians, and the quartile range as spread of each coordinate."""
    quartiles = usable.join(groups, "unit").groupBy("grp").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(VECTOR)])
    cols = {}
    for i, floor in enumerate(VECTOR.values()):
        cols[f"m_{i}"] = F.col(f"q_{i}")[1]
        cols[f"s_{i}_{i}"] = ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 + floor**2
        cols |= {f"s_{i}_{j}": F.lit(0.0) for j in range(i)}
    return quartiles.select("grp", *[c.alias(n) for n, c in cols.items()])


def _concentrate(usable: DataFrame, params: DataFrame, rules: QualityRules) -> DataFrame:
    """One MCD step: estimates from the ``core_share`` of each group nearest to the last ones."""
    measured = _distances(usable, params).select("grp", "distance", *VECTOR)
    # One row per group. Written, its size is known, so the vectors need not be sorted by group to meet it.
    limits = store(measured.groupBy("grp").agg(
        F.percentile_approx("distance", rules.core_share, 1000).alias("limit")), "quality-limits")
    core = measured.join(limits, "grp").filter("distance <= limit")
    names = list(VECTOR)
    aggs = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    aggs += [(F.covar_pop(names[i], names[j]) * rules.core_factor + (VECTOR[names[i]] ** 2 if i == j else 0.0))
             .alias(f"s_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return core.groupBy("grp").agg(*aggs)


def quality_verdicts(docs: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per input row: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``distance``.

    NULL languages and sources form groups of their own. A NULL, empty or blank text has no words
    and fails the fixed limits. Repeated rows get equal results, other columns are ignored and an
    empty table gives an empty result.
    """
    stats = store(text_statistics(docs, id_col, text_col, lang_col, source_col), "quality-statistics")
    vectors = _with_vector(stats, rules)
    usable = vectors.filter("NOT base_failed").select("unit", *VECTOR)
    groups = store(_estimate_groups(usable, rules.min_group), "quality-groups")
    estimate = _start(usable, groups)
    for step in range(rules.steps + 1):
        # One row per language and source: written once, so that a step doesn't repeat the last.
        params = store(groups.join(_factored(estimate), "grp"), "quality-estimates")
        if step < rules.steps:
            estimate = _concentrate(usable, params, rules)
    near = F.coalesce(F.col("distance") <= rules.max_distance, F.lit(True))
    return _distances(vectors, params).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "distance")


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without the documents that :func:`quality_verdicts` rejects, with all their columns.
    Each row meets its own verdict, also where ids are missing or repeated."""
    key = row_key(docs[id_col], docs[text_col], docs[lang_col], docs[source_col])
    keyed = docs.select(key.alias("key"), docs[text_col].alias("text"), docs[lang_col].alias("lang"), docs[source_col].alias("source"))
    rejected = quality_verdicts(keyed, rules, "key").filter("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, key == rejected["doc_id"], "left_anti")
