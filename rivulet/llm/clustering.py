"""Centroid clustering (Lloyd's algorithm) over blocks of neighbouring vectors with zone maps.

Vectors become integers, so all distances and means are exact and every run agrees. They are put in
the order of a Hilbert curve through the components that vary most, which keeps near vectors together,
and cut into blocks. Each block stores the least and greatest value of every component: a box. For
a box, most centroids can be ruled out at once: those that are farther than another one from every
point of it. The vectors of the block are then compared exactly with the centroids that remain.

Each turn reads the blocks once. A task adds up its vectors by centroid, so it sends one row per
centroid, whatever the number of vectors, and only centroids and their sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rivulet.session import store

#: Vectors in a block.
BLOCK = 256
#: The curve runs through so many components, each cut into ``2 ** CURVE_BITS`` parts.
CURVE_AXES, CURVE_BITS = 15, 4
#: Greatest size of a component as an integer: squared distances of 64 components then fit 64 bits.
LARGEST = 2**27


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a grid with ``2 ** bits`` cells along each column of ``cells``.

    From the coarsest bit on, the half of the grid that a point lies in tells how the curve inside it is
    turned: reflected along the first axis, or with the first axis swapped for another one.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in x:
            upper = axis >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    # The halves are passed in the order of a Gray code.
    bit_planes = np.concatenate([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    gray = np.bitwise_xor.accumulate(bit_planes, axis=0)
    return np.bitwise_or.reduce(gray << np.arange(len(gray) - 1, -1, -1)[:, None], axis=0)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a point of the box from ``low`` to ``high``.

    The one nearest to the middle of the box is held against each other one. How much nearer it is changes
    linearly over the box, so its least value lies in a corner that the signs of the difference give.
    """
    best = int(((2 * centroids - low - high) ** 2).sum(axis=1).argmin())
    apart = centroids - centroids[best]
    lead = (centroids**2).sum(axis=1) - (centroids[best] ** 2).sum() - 2 * np.where(apart > 0, apart * high, apart * low).sum(axis=1)
    return np.flatnonzero(lead <= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of equals) and its squared distance."""
    left = possible_centroids(low, high, centroids)
    apart = np.stack([((vectors - centroids[c]) ** 2).sum(axis=1) for c in left], axis=1)
    at = apart.argmin(axis=1)
    return left[at], apart[np.arange(len(at)), at]


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components of each usable vector as integers ``floor(scale * x)``."""
    x = F.col(vector_col).cast("array<double>")
    scaled = F.transform(x, lambda c: F.floor(c * scale))
    usable = (F.size(x) == size) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST))
    return rows.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).cast("bigint").alias("vec_id"), scaled.cast("array<int>").alias("v"))


def vector_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``ids`` and ``values`` (packed 64-bit and 32-bit integers) of blocks of neighbouring vectors, and their
    boxes ``low`` and ``high``. Equal vectors share a place on the curve and are told apart by their ids, so
    that many of them fill many blocks and tasks."""
    spread = vectors.agg(*[f(F.get("v", F.lit(i))).alias(f"{n}_{i}") for i in range(size)
                           for n, f in (("low", F.min), ("high", F.max), ("vary", F.var_pop))]).first()
    axes = sorted(range(size), key=lambda i: (-(spread[f"vary_{i}"] or 0), i))[:CURVE_AXES]
    low = np.array([spread[f"low_{i}"] or 0 for i in axes])
    width = np.array([(spread[f"high_{i}"] or 0) + 1 for i in axes]) - low

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(1).flatten().to_numpy().reshape(-1, size).astype("<i4")
            places = hilbert_places((v[:, axes] - low) * 2**CURVE_BITS // width, CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places), pa.array([r.tobytes() for r in v], pa.binary())],
                                             ["vec_id", "place", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0), batch.column(2).to_pylist()
            parts = [(ids[i:i + BLOCK].to_numpy(zero_copy_only=False), np.frombuffer(b"".join(values[i:i + BLOCK]), "<i4").reshape(-1, size))
                     for i in range(0, len(ids), BLOCK)]
            yield pa.RecordBatch.from_pydict({
                "ids": [i.astype("<i8").tobytes() for i, _ in parts], "values": [v.tobytes() for _, v in parts],
                "low": [v.min(axis=0).tobytes() for _, v in parts], "high": [v.max(axis=0).tobytes() for _, v in parts]})

    placed = vectors.filter("vec_id IS NOT NULL").mapInArrow(place, "vec_id bigint, place bigint, v binary")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.mapInArrow(pack, "ids binary, values binary, low binary, high binary")


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors, low and high of each block."""
    for batch in batches:
        for ids, values, low, high in zip(*(c.to_pylist() for c in batch.columns)):
            yield (np.frombuffer(ids, "<i8"), np.frombuffer(values, "<i4").reshape(-1, size).astype(np.int64),
                   np.frombuffer(low, "<i4").astype(np.int64), np.frombuffer(high, "<i4").astype(np.int64))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floor of the mean of their vectors; those without vectors stay."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, vectors, low, high in _unpacked(batches, size):
            cluster, _ = nearest(vectors, centroids, low, high)
            counts += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), *map(pa.array, sums[held].T)],
                                         ["cluster", "n", *(f"s{i}" for i in range(size))])

    found = blocks.mapInArrow(add_up, "cluster bigint, n bigint, " + ", ".join(f"s{i} bigint" for i in range(size)))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *(f"s{i}" for i in range(size)))]
    out = centroids.copy()
    for r in found.groupBy("cluster").agg(*exact).collect():
        out[r["cluster"]] = [int(r[f"s{i}"]) // int(r["n"]) for i in range(size)]
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["v"] for r in vectors.filter("vec_id IS NOT NULL").orderBy(drawn, "v").limit(k).collect()], dtype=np.int64)


def cluster_vectors(rows: DataFrame, k: int = 40, turns: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """The clusters of the vectors: (``vec_id``, ``cluster``, ``distance``) per vector, and (``cluster``, ``centroid``)
    with at most ``k`` rows.

    Vectors that are NULL, have another number of components than ``size`` or hold a NULL, infinite, undefined or
    too large one (``LARGEST``) are left out, and so are rows without an id. Fewer vectors than ``k`` give fewer
    clusters, none give empty results. Repeated rows are vectors of their own; other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, id_col, vector_col, size, scale)
    centroids = first_centroids(vectors, k, seed).reshape(-1, size)
    blocks = store(vector_blocks(vectors, size), "vector-blocks")
    for _ in range(turns if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, low, high in _unpacked(batches, size):
            cluster, distance = nearest(vectors, centroids, low, high)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    places = [Row(cluster=i, centroid=c.tolist()) for i, c in enumerate(centroids)]
    return (blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"),
            spark.createDataFrame(places, "cluster int, centroid array<bigint>"))


def inertia(assigned: DataFrame) -> DataFrame:
    """``cluster``, ``cluster_inertia`` (its summed distances) and ``inertia`` (those of all clusters)."""
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    return sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
