"""Skew-safe running aggregates in arrival order ("prefix scans").

A running aggregate per key in ``seq`` order is, written naively, a window
``partitionBy(key).orderBy(seq)``: every row of a hot key (or, without a key, every row of the
table) lands in one task. This operator splits the order column into ranges ("buckets") of
bounded size and computes the aggregate in two levels:

1. the input is hash-partitioned once on ``(key, bucket)``;
2. each ``(key, bucket)`` is reduced to one summary row, and a window over the summaries of a key
   (at most one row per bucket) yields the total of all earlier buckets;
3. that carry-in is joined back and combined with a running window inside ``(key, bucket)``.

The buckets are ranges of the first order column taken from its approximate quantiles, so a
key holding a third of all rows is spread over many tasks, and without a key the carry-in table
has one row per bucket and is broadcast with a known bound. Keys whose rows fit in one task keep
a single bucket, so the summaries stay far smaller than the input however many keys there are. Copies of a record (rows equal in
``dedupe_on``) can be dropped inside the same exchange, which avoids a separate shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target number of rows per order-column bucket; also about the most rows of one key that one
#: window task sorts. 1 M rows with ids and structs take a few hundred MB there.
DEFAULT_ROWS_PER_BUCKET = 1_000_000

#: Below this many rows per range, splitting further costs more than it parallelizes.
MIN_ROWS_PER_BUCKET = 200_000

#: Ranges per core of the session, once there are enough rows to fill them.
BUCKETS_PER_CORE = 4

#: Finest relative rank error asked of the quantile sketch (bucket sizes may vary by this much
#: of all rows; the sketch stays small even for very many buckets).
MIN_QUANTILE_ERROR = 1e-5

_BUCKET = "_rv_bucket"
_KEY = "_rv_key"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``func`` of ``column`` over rows up to this one (or before it).

    ``func`` is ``sum``, ``max``, ``min`` or ``count`` (``column`` None counts rows). A ``sum``
    is NULL while no non-NULL value has been seen, like SQL ``SUM``.
    """

    name: str
    func: str
    column: str | None = None
    include_current: bool = True


def add_order_bucket(df: DataFrame, order_col: str, name: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, spread: bool = True) -> DataFrame:
    """Add ``name``: a bucket number that never decreases with ``order_col``, with at most about
    ``rows_per_bucket`` rows per bucket and, with ``spread`` and a large input, a few buckets per
    core. Costs one count-and-max pass and, for more than one
    bucket, one approximate-quantile pass over ``order_col`` alone."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.max(order_col).alias("top")).first()
    n_rows = stats["n"]
    # Enough ranges to bound each one and, with ``spread`` (one global order, nothing else to
    # parallelize on), to keep every core busy once the input is large.
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(n_buckets, min(BUCKETS_PER_CORE * cores, math.ceil(n_rows / MIN_ROWS_PER_BUCKET)))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        error = max(MIN_QUANTILE_ERROR, 0.25 / n_buckets)
        cuts = sorted(set(df.approxQuantile(order_col, probs, error)))
    else:
        cuts = []
    if not cuts:
        # One bucket. A comparison with the largest value keeps the bucket a column, so the
        # plan keeps its shape (no constant keys folded into a single-partition exchange).
        top = stats["top"]
        one = F.lit(0) if top is None else F.when(F.col(order_col) <= F.lit(top), F.lit(0)).otherwise(F.lit(1))
        return df.withColumn(name, one.cast("int"))
    if len(cuts) <= 64:
        # A balanced comparison tree stays inside generated code.
        return df.withColumn(name, _search_tree(cuts, F.col(order_col).cast("double"), 0, len(cuts)))
    from pyspark.ml.feature import Bucketizer

    # Many cut points: Bucketizer's binary search in the JVM.
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = f"{name}_d"
    out = Bucketizer(splits=splits, inputCol=order_col, outputCol=tmp).transform(df)
    return out.withColumn(name, F.col(tmp).cast("int")).drop(tmp)


def _search_tree(cuts: list[float], c: Column, lo: int, hi: int) -> Column:
    """Number of cut points <= c, knowing it lies in [lo, hi]."""
    if lo == hi:
        return F.lit(lo).cast("int")
    mid = (lo + hi) // 2
    return F.when(c < F.lit(cuts[mid]), _search_tree(cuts, c, lo, mid)).otherwise(
        _search_tree(cuts, c, mid + 1, hi)
    )


def _whole_small_keys(data: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Put all rows of a key into bucket 0 unless it has more than ``rows_per_bucket``. At most one key
    per ``rows_per_bucket`` input rows is that large, so their list may be broadcast."""
    if data.select(F.max(_BUCKET)).first()[0] in (None, 0):
        return data
    large = data.groupBy(_KEY).count().filter(F.col("count") > rows_per_bucket).select(_KEY, F.lit(True).alias("_rv_large"))
    marked = data.join(F.broadcast(large), _KEY, "left")
    return marked.withColumn(_BUCKET, F.when(F.col("_rv_large"), F.col(_BUCKET)).otherwise(F.lit(0))).drop("_rv_large")


def _bucket_total(spec: Running) -> Column:
    if spec.func == "sum":
        return F.sum(spec.column)
    if spec.func == "max":
        return F.max(spec.column)
    if spec.func == "min":
        return F.min(spec.column)
    if spec.func == "count":
        return F.count(spec.column if spec.column else F.lit(1))
    raise ValueError(f"unsupported running aggregate {spec.func!r}")


def _carry(spec: Running, totals: Column) -> Column:
    """Combine bucket totals of earlier buckets (a window over the summary rows)."""
    if spec.func in ("sum", "count"):
        return F.sum(totals)
    if spec.func == "max":
        return F.max(totals)
    return F.min(totals)


def _combine(spec: Running, before: Column, within: Column) -> Column:
    if spec.func == "sum":
        return F.when(before.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
        )
    if spec.func == "count":
        return (F.coalesce(before, F.lit(0)) + within).cast("bigint")
    if spec.func == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: Sequence[Running],
    dedupe_on: Sequence[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bucket: str | None = None,
) -> DataFrame:
    """Add one column per ``Running`` spec: the aggregate over the key's rows in ``order_by``
    order, up to and including the row (or strictly before it).

    ``keys`` may be empty (one global order). NULL keys form their own group. Rows equal in
    ``dedupe_on`` are copies; one of each is kept. ``order_by`` must order the kept rows of a
    key uniquely; its first column defines the buckets unless ``bucket`` names a column that
    already holds a bucket number non-decreasing in the order.
    """
    keys = list(keys)
    order_by = list(order_by)
    if bucket is not None:
        data = df.withColumn(_BUCKET, F.col(bucket))
    else:
        data = add_order_bucket(df, order_by[0], _BUCKET, rows_per_bucket, spread=not keys)
    if keys:
        # One non-NULL struct key: NULL keys group together and the join stays a plain equi-join.
        # The key columns travel only inside it, so the range summaries need the same columns as
        # the rows themselves and Spark can reuse one exchange for both.
        data = data.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).drop(*keys)
        if bucket is None:
            data = _whole_small_keys(data, rows_per_bucket)
        part_cols = [_KEY, _BUCKET]
    else:
        part_cols = [_BUCKET]
    unshuffled = data
    data = data.repartition(*[F.col(c) for c in part_cols])
    if dedupe_on:
        copies = Window.partitionBy(*part_cols, *dedupe_on).orderBy(*dedupe_on)
        data = data.withColumn("_rv_copy", F.row_number().over(copies)).filter(F.col("_rv_copy") == 1).drop("_rv_copy")

    # Copies cannot change a max or min, so those bucket totals are aggregated straight from the
    # scan (partially, before the shuffle); sums and counts use the de-duplicated rows.
    idempotent = all(s.func in ("max", "min") for s in specs)
    summary_source = unshuffled if (idempotent or not dedupe_on) else data
    totals = summary_source.groupBy(*part_cols).agg(
        *[_bucket_total(s).alias(f"_rv_t{i}") for i, s in enumerate(specs)]
    )
    earlier = Window.orderBy(_BUCKET) if not keys else Window.partitionBy(_KEY).orderBy(_BUCKET)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part_cols, *[_carry(s, F.col(f"_rv_t{i}")).over(earlier).alias(f"_rv_c{i}") for i, s in enumerate(specs)]
    )
    if keys:
        joined = data.join(carry, on=part_cols, how="inner")
    else:
        # One row per bucket, and the bucket count is chosen above: a bounded broadcast.
        joined = data.join(F.broadcast(carry), on=part_cols, how="inner")

    within = Window.partitionBy(*part_cols).orderBy(*order_by)
    out_cols = []
    for i, s in enumerate(specs):
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if s.include_current else -1)
        inner = _bucket_total(s).over(frame)
        out_cols.append(_combine(s, F.col(f"_rv_c{i}"), inner).alias(s.name))
    restored = [F.col(f"{_KEY}.{c}").alias(c) if c in keys else F.col(c) for c in df.columns]
    return joined.select(*restored, *out_cols)
