"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group (a source, say) become leaves in their order. Runs of ``FAN`` neighbours are
hashed into one node, and so on until one is left; the groups' roots are joined the same way into
the root of the dataset. Whoever keeps that root can later check any row with nothing but its proof.

A leaf's place in the tree is written in its rank, as digits to the base ``FAN``. Blocks of
``FAN ** LEVELS`` neighbouring leaves are built by grouping these digits away one after the other,
each time nesting the structs of the children in that of their parent. All of it happens where the
block's leaves first meet. The block then holds what the proofs of its leaves need, so unfolding it gives
them without looking anything up. The roots of the blocks are the leaves of the next tier, one row for
hundreds; only between tiers does a block meet the rest of its way to the root by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.ranges import total_before
from rivulet.session import store

#: Children of a node, and levels of a block: 729 leaves.
FAN, LEVELS = 3, 6
#: One level of a proof: the digests before and after one's own.
STEP = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the columns as text: ``-`` for NULL, else the number of bytes, a colon
    and the value, so that no two rows are written alike."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda known, step: F.sha2(F.concat(step["before"], known, step["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, the place of each row among those with its ``key`` by ``place``, from 0."""
    return total_before(leaves, "key", "place", F.lit(1), "rank").drop("place")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``key``, ``rank``, ``node``): its own rank and node, in which the nodes of
    every level are nested as ``kids``. A single node that is left of a whole key is not hashed again."""
    nodes = nodes.withColumn("block", F.expr(f"rank div {FAN ** LEVELS}")).repartition("key", "block")
    for _ in range(LEVELS):
        kids = F.transform(F.array_sort(F.collect_list(F.struct("rank", "node"))), lambda kid: kid["node"])
        nodes = nodes.groupBy("key", "block", F.expr(f"rank div {FAN}").alias("rank")).agg(kids.alias("kids"))
        # The first parent has one child only if its level has no other node.
        hashed = (F.col("rank") > 0) | (F.size("kids") > 1)
        joined = F.array_join(F.transform("kids", lambda kid: kid["hash"]), "")
        nodes = nodes.select("key", "block", "rank", F.struct(
            F.when(hashed, F.sha2(joined, 256)).otherwise(F.get("kids", F.lit(0))["hash"]).alias("hash"),
            hashed.alias("hashed"), "kids").alias("node"))
    return nodes.drop("block")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of these blocks, and so on until each key has a single one."""
    tiers = [store(_blocks(nodes), "merkle-blocks")]
    while tiers[-1].agg(F.max("rank")).first()[0]:
        upper = tiers[-1].select("key", "rank", F.struct(F.col("node.hash").alias("hash"), F.struct("rank").alias("item")).alias("node"))
        tiers.append(store(_blocks(upper), "merkle-blocks"))
    return tiers


def _unfold(blocks: DataFrame) -> DataFrame:
    """The leaves of ``blocks`` in place of their nodes, each with its siblings put before ``proof``."""
    others = [c for c in blocks.columns if c not in ("node", "proof")]
    for _ in range(LEVELS):
        hashes = F.transform("node.kids", lambda kid: kid["hash"])
        rows = blocks.select(*others, "proof", F.col("node.hashed").alias("hashed"), hashes.alias("hashes"),
                             F.posexplode("node.kids").alias("at", "kid"))
        step = F.struct(F.array_join(F.slice("hashes", F.lit(1), F.col("at")), "").alias("before"),
                        F.array_join(F.slice("hashes", F.col("at") + 2, F.lit(FAN)), "").alias("after"))
        blocks = rows.select(*others, F.when(F.col("hashed"), F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof"),
                             F.col("kid").alias("node"))
    return blocks


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of all tiers with their proofs. ``tops`` has the proof of each key's last node, and any
    columns that its leaves are to get."""
    found = tops.withColumn("rank", F.lit(0).cast("bigint"))
    for tier in reversed(tiers):
        leaves = _unfold(tier.join(found, ["key", "rank"])).drop("rank")
        found = leaves.select("*", "node.item.*").drop("node") if tier is not tiers[0] else leaves
    return found


def merkle_proofs(leaves: DataFrame, group: Column, place: Column, leaf: Column, *carried: Column) -> DataFrame:
    """One row per row of ``leaves``: the columns ``carried``, ``leaf`` (its digest), ``subroot`` (of its group),
    ``root`` (of all) and ``proof``, from the leaf upwards: the digests before and after its own at each level.

    Leaves are ordered by ``place``, groups by ``group`` (NULLs first); rows equal in both are ordered by their
    digest. Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    given = leaves.select(F.struct(group.alias("group")).alias("key"), F.struct(place.alias("place"), leaf.alias("leaf")).alias("place"),
                          F.struct(leaf.alias("hash"), F.struct(*carried).alias("item")).alias("node"))
    # Cutting the leaves into ranges looks at them twice; written first, the rows themselves are read once.
    tiers = _tiers(_ranked(store(given, "merkle-digests")))
    groups = tiers[-1].select(F.struct(F.lit(0).alias("group")).alias("key"), F.col("key").alias("place"),
                              F.struct(F.col("node.hash").alias("hash"), F.struct("key").alias("item")).alias("node"))
    upper = _tiers(_ranked(groups))
    root = upper[-1].select("key", F.col("node.hash").alias("root"), F.array().cast(STEP).alias("proof"))
    subroots = _descend(upper, root).select("node.item.key", F.col("node.hash").alias("subroot"), "root", "proof")
    found = _descend(tiers, store(subroots, "merkle-subroots"))
    return found.select("node.item.*", F.col("node.hash").alias("leaf"), "subroot", "root", "proof")
