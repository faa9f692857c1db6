"""Routing, tagging and merging of streams; partition profiles.

Side outputs become a label column: one pass computes the label and a single partitioned write
(:func:`write_labelled`) produces one output per label, so the input is read once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parity_label(value: str) -> Column:
    """``even`` / ``odd`` by the remainder of ``value`` modulo 2 (sign of the dividend, so -3 is
    odd); ``none`` for NULL."""
    v = F.col(value)
    return F.when(v.isNull(), F.lit("none")).when(v % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def write_labelled(df: DataFrame, label_col: str, path: str, fmt: str = "parquet") -> None:
    """Write each label as its own output folder ``label_col=<label>``. Rows without a label go to
    no main output (none is written)."""
    df.filter(F.col(label_col).isNotNull()).write.mode("overwrite").partitionBy(label_col).format(fmt).save(path)


def co_map(first: DataFrame, second: DataFrame, first_fn, second_fn) -> DataFrame:
    """Map two inputs of different types, each with its own function, into one output type."""
    return first.transform(first_fn).unionByName(second.transform(second_fn))


def tagged_union(sides: Sequence[tuple[str, DataFrame, str]], tag_col: str = "side") -> DataFrame:
    """Pair inputs of different shapes: each row keeps its own columns as a struct in its
    side's column (``struct_col``), other sides' columns are NULL, ``tag_col`` names the side."""
    parts = []
    for tag, df, struct_col in sides:
        parts.append(df.select(F.lit(tag).alias(tag_col), F.struct(*df.columns).alias(struct_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def partition_profile(df: DataFrame, phase: str, tasks: int | None = None) -> DataFrame:
    """Rows per partition (parallel task) of ``df``: ``phase``, ``task``, ``rows``. With ``tasks``
    (the partition count), tasks that received no row are listed with 0 rows."""
    counts = (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if tasks is not None:
        every = df.sparkSession.range(tasks).select(F.col("id").cast("int").alias("task"))
        counts = every.join(counts, on="task", how="left").select("task", F.coalesce("rows", F.lit(0)).alias("rows"))
    return counts.select(F.lit(phase).alias("phase"), "task", "rows")
