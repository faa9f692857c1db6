import hashlib

import numpy as np
import pytest
from rivulet.llm import clustering, queries


def by_hand(vectors, k, turns):
    """``vectors``: id to integers. Cluster and distance of each id, and the centroids."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(turns):
        members = {}
        for v in vectors.values():
            members.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return {i: near(v) for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_plain_lloyd(spark, spread):
    rnd = np.random.default_rng(3)
    middles = rnd.normal(size=(7, 5))
    rows = [(i, (middles[i % 7] + spread * rnd.normal(size=5)).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    want, middles = by_hand({i: [int(np.floor(256 * x)) for x in v] for i, v in rows}, 9, 4)
    assigned, centroids = clustering.cluster_vectors(table, k=9, turns=4, size=5)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in assigned.collect()} == want
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == middles


def test_no_centroid_is_ruled_out_wrongly():
    rnd = np.random.default_rng(1)
    for spread in (3, 30, 300):
        centroids = rnd.integers(-100, 100, (12, 4))
        vectors = rnd.integers(-100, 100, (1, 4)) + rnd.integers(-spread, spread, (200, 4))
        left = clustering.possible_centroids(vectors.min(axis=0), vectors.max(axis=0), centroids)
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert set(apart.argmin(axis=1)) <= set(left)
        assert spread > 3 or len(left) < 8


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = clustering.hilbert_places(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_unusable_vectors_are_left_out(spark, tmp_path):
    good = [0.1] * 64
    rows = [(1, good, 0), (1, good, 0), (2, None, 0), (3, [], 0), (4, good[1:], 0), (5, [*good[1:], None], 0), (6, [*good[1:], float("nan")], 0),
            (7, [*good[1:], float("-inf")], 0), (8, [*good[1:], 1e30], 0), (9, [*good[1:], -0.001], 0), (None, good, 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 1, 9] and {r["inertia"] for r in got} == {0}
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.vector_clusters(spark, f"{tmp_path}/none").count() == 0
