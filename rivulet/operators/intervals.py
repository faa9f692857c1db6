"""Join of intervals that overlap, by key.

An interval that overlaps a span either holds at the span's start or begins inside the span. The first is
found by carrying the latest interval forward along the key's timeline, the second by an equi-join on time
bins in which each interval stands once, where it begins. So intervals may be of any length, or open, and no key's
intervals and spans are all compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running_aggregates
from rivulet.session import store


def overlapping(spans: DataFrame, intervals: DataFrame, bin_ms: int) -> DataFrame:
    """Each row of ``spans`` (``key``, ``start_ms``, ``end_ms``, both ends included, and any ``span`` struct) with each of
    ``intervals`` (``key``, ``from_ms``, ``to_ms``, the end excluded, NULL for none, and an ``interval`` struct) that it
    overlaps: ``span`` and ``interval``.

    The intervals of one key do not overlap each other; spans of a key differ in their start. ``bin_ms`` is the usual
    length of a span. NULL keys match nothing.
    """
    spans, intervals = (f.filter("key IS NOT NULL") for f in (spans, intervals))
    held = F.struct("from_ms", "to_ms", "interval").alias("held")
    timeline = store(intervals.select("key", F.col("from_ms").alias("at_ms"), F.lit(0).alias("side"), held).unionByName(
        spans.select("key", F.col("start_ms").alias("at_ms"), F.lit(1).alias("side"), "span"), allowMissingColumns=True), "interval-timeline")
    latest = running_aggregates(timeline, ["key"], ["at_ms", "side"], [Running("last", "max", "held")])
    at_start = latest.filter("side = 1 AND last IS NOT NULL AND (last.to_ms IS NULL OR last.to_ms > at_ms)").select("span", "last.interval")

    begun = intervals.withColumn("bin", F.expr(f"from_ms div {bin_ms}"))
    binned = spans.withColumn("bin", F.explode(F.sequence(F.expr(f"start_ms div {bin_ms}"), F.expr(f"end_ms div {bin_ms}"))))
    inside = binned.join(begun, ["key", "bin"]).filter("from_ms > start_ms AND from_ms <= end_ms").select("span", "interval")
    return at_start.unionByName(inside)
