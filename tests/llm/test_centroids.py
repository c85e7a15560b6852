"""Centroid clusters against plain whole-number clustering."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from huddle.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance int"


def plain_clusters(rows: list[tuple], size: int, clusters: int = 16, rounds: int = 3):
    """Clusters by id, and centroids, by comparing everything in Python's whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    places = [v for _, v in kept[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))
    for _ in range(rounds):
        members = [[] for _ in places]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        places = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, places)]
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), places


def test_clusters_are_exact(spark):
    pick, nan, inf = np.random.default_rng(5), float("nan"), float("inf")
    spread = pick.normal(size=(6, 8))[pick.integers(0, 6, 400)] + 0.2 * pick.normal(size=(400, 8))
    spread[::3] = spread[0]  # a third are copies
    rows = [*enumerate(np.round(spread, 2).tolist()), (900, None), (901, []), (902, [1.0] * 7), (903, [nan] + [1.0] * 7), (904, [inf] + [1.0] * 7), (905, [None] + [1.0] * 7), (906, [0.0] * 8), (907, [-1e5] * 8)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    found, places = centroids.cluster(table, size=8)
    want, want_places = plain_clusters(rows, 8)
    assert sorted(map(tuple, found.collect())) == want and places.tolist() == want_places


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-2.0, 0.0])]
    found, places = centroids.cluster(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), size=2)
    want, want_places = plain_clusters(rows, 2)
    assert sorted(map(tuple, found.collect())) == want and places.tolist() == want_places
    assert centroids.cluster(spark.createDataFrame([], SCHEMA))[0].count() == 0
    with pytest.raises(SparkRuntimeException, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30, 0.0], "x", 1)], SCHEMA), size=2)


def test_projection_bounds_hold_and_save_comparisons():
    pick = np.random.default_rng(6)
    middles = pick.integers(-300, 300, (12, 32))
    vectors = middles[pick.integers(0, 12, 3000)] + pick.integers(-40, 40, (3000, 32))
    pivots = centroids.Pivots(centroids.sample_centroids(vectors[:500], 12))
    near, distance, compared = centroids.nearest(vectors, pivots.apexes(vectors), middles, pivots.apexes(middles))
    exact = ((vectors[:, None] - middles) ** 2).sum(axis=2)
    assert (near == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.5 * exact.size


def test_every_embedding_of_a_folder(spark, small_dir):
    found = centroids.embedding_clusters(spark, small_dir).toPandas()
    assert list(found.columns) == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert (found.groupby("cluster")["distance"].sum() == found.groupby("cluster")["cluster_inertia"].first()).all()
    assert set(found["inertia"]) == {found["distance"].sum()}
