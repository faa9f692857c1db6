"""Exact quantiles per group without sorting the values.

A histogram of the leading bits of the values tells which of its bins holds the wanted one. Only the rows
of that bin count in the next, finer histogram, until a bin is a single value. Each histogram is a
partially aggregated count, so a group with a third of all rows costs no task more than others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits that are still left out in each histogram.
SHIFTS = (24, 12, 0)


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """``keys``, ``rows`` (their number) and one column for each name in ``percents``: the value at the smallest
    position that is not below so many percent of the group's rows, in ascending order.

    ``rows`` is read once for each histogram. ``value`` is an integer; rows without one are left out. NULL keys form
    groups like others.
    """
    given = rows.filter(F.col(value).isNotNull()).select(F.struct(*keys).alias("key"), F.col(value).cast("bigint").alias("value"))
    in_order = Window.partitionBy("key", "name").orderBy("bin")
    names = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(p).alias("percent")) for n, p in percents.items()])).alias("q")
    found = None
    for before, shift in zip((None, *SHIFTS), SHIFTS):
        bin_ = F.shiftright("value", shift).alias("bin")
        if found is None:
            counts = given.groupBy("key", bin_).agg(F.count(F.lit(1)).alias("n"))
            counts = counts.select("key", "bin", "n", names).select("key", "bin", "n", "q.*")
            size = F.sum("n").over(Window.partitionBy("key", "name"))
            counts = counts.withColumn("size", size).withColumn("rank", F.expr("(size * percent + 99) div 100"))
        else:
            # One row per group and quantile on the right.
            inside = given.withColumn("bin", F.shiftright("value", before)).join(found, ["key", "bin"])
            counts = inside.groupBy("key", "name", "size", "rank", bin_).agg(F.count(F.lit(1)).alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(in_order))
        found = upto.filter("upto - n < rank AND rank <= upto").select(
            "key", "name", "size", "bin", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    return found.groupBy("key").agg(F.max("size").alias("rows"), *[
        F.max(F.when(F.col("name") == n, F.col("bin"))).alias(n) for n in percents]).select("key.*", "rows", *percents)
