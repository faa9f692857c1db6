"""Connected components of a graph that is too large for one machine.

The edges are rewritten in turns until every node points at the smallest id of its component: a
"large star" links each larger neighbour of a node to its smallest neighbour, a "small star" does
the same with the smaller ones. Each turn is a grouped minimum, merged in the map tasks, and a
join that Spark may split at a hot node. The number of turns grows with the logarithm of a
component's diameter, not with its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import store


def _star(edges: DataFrame) -> DataFrame:
    """Both directions of ``edges`` (a, b) with the smallest id around each ``a``, itself included."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def _turn(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.filter("a <> b").distinct()
    # Every edge now runs from a larger to a smaller id.
    small = _star(large)
    linked = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        small.select("a", F.col("low").alias("b")))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame, max_turns: int = 100) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every node with an edge.

    ``edges`` holds ids in columns ``a`` and ``b``, in any direction; repeated edges, loops and
    edges with a NULL end change nothing. No edges give an empty result.
    """
    current = store(edges.select("a", "b").filter("a <> b").distinct(), "component-edges")
    mark = None
    for _ in range(max_turns):
        current = store(_turn(current), "component-edges")
        # The edges are final when a turn no longer changes them; a sum of hashes tells.
        new = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = new
    raise RuntimeError(f"components did not settle in {max_turns} turns")
