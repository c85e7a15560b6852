"""Clusters of vectors around exact integer centroids, with most comparisons avoided by a simplex projection.

The distances of a vector to a few pivots fix its place relative to them: its
coordinates within the space that the pivots span, and its height above that
space. Pivots near the centroids keep their heights low, which makes the bounds
below tight, so a small sample is clustered first and its centroids are the pivots. These apex coordinates are computed once and kept with the vector. From
the apexes of a vector and a centroid follow a lower and an upper bound of their
distance, as if both heights pointed the same way or opposite ways. Only
centroids whose lower bound is no more than the least upper bound are compared
exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import stored

#: Largest size of a whole-number component, so that squared distances fit in 64 bits with up to 128 components.
LARGEST = 1 << 27
#: Vectors that are compared at a time.
ROWS = 8192
#: Vectors that are clustered to find pivots, at most. Pivots change the cost and no result.
SAMPLE = 4096
#: Share by which the bounds are widened against rounding; far more than 64-bit floating point needs.
SLACK = 1e-9


class Pivots:
    """A simplex of pivots, and apex coordinates relative to it."""

    def __init__(self, points: np.ndarray):
        """``points`` are whole-number vectors; those that lie in the space of earlier ones add nothing and are left out."""
        chosen, basis = [0], np.zeros((0, points.shape[1]))
        for i in range(1, len(points)):
            edge = (points[i] - points[0]).astype(float)
            height = edge - basis.T @ (basis @ edge)
            if np.linalg.norm(height) > 1e-3 * max(1.0, np.linalg.norm(edge)):
                chosen.append(i)
                basis = np.vstack([basis, height / np.linalg.norm(height)])
        self.points = points[chosen]
        edges = (self.points[1:] - self.points[0]).astype(float)
        self.squares = (edges**2).sum(axis=1)
        self.solve = np.linalg.inv(np.linalg.cholesky(edges @ edges.T)) if len(edges) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's coordinates in the space of the pivots and, last, its height above it, all from its distances to them."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.points], axis=1).astype(float)
        inside = (squared[:, :1] - squared[:, 1:] + self.squares) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(squared[:, 0] - (inside**2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the smaller number if two are equally near, and its squared distance; also how many exact comparisons that took."""
    same_side = ((apexes[:, None] - centroid_apexes) ** 2).sum(axis=2)
    other_side = same_side + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    scale = SLACK * ((apexes**2).sum(axis=1, keepdims=True) + (centroid_apexes**2).sum(axis=1).max() + 1)
    row, centroid = np.nonzero(same_side - scale <= other_side.min(axis=1, keepdims=True) + scale)
    exact = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    order = np.lexsort((centroid, exact, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return centroid[first], exact[first], len(row)


def sample_centroids(sample: np.ndarray, clusters: int, rounds: int = 4) -> np.ndarray:
    """Centroids of a few vectors, starting at the first ones."""
    centroids = sample[:clusters].copy()
    for _ in range(rounds):
        cluster = np.concatenate([((part[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) for part in np.array_split(sample, 1 + len(sample) // 512)])
        for i in np.unique(cluster):
            centroids[i] = sample[cluster == i].sum(axis=0) // (cluster == i).sum()
    return centroids


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors of another size and those with a component that is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) == size) & usable, scaled)


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def cluster(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every vector of ``size`` components, and the final centroids.

    Components are multiplied by ``scale`` and rounded down, and everything after
    that is exact. The centroids start at the vectors whose ids have the smallest
    hashes under ``seed``. Each round assigns every vector to its nearest centroid
    and moves centroids to the mean of their vectors, rounded down; a centroid
    without vectors stays. Null vectors, those of another size and those with null
    or infinite components are left out. Repeated rows each count. With fewer
    vectors than ``clusters`` each is a centroid. Components beyond 2**27 after
    scaling raise an error, as distances might not fit in 64 bits.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(id).cast("long").alias("id"), whole_numbers(F.col(vector), size, scale).alias("vector")).where("vector IS NOT NULL")
    own = own.withColumn("vector", F.when(F.forall("vector", lambda x: F.abs(x) < LARGEST), F.col("vector")).otherwise(F.raise_error(F.lit("vector component too large for exact distances"))))
    starts = own.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(max(clusters, SAMPLE)).toPandas()["vector"]
    result = "id long, cluster int, distance long"
    if not len(starts):
        return spark.createDataFrame([], result), np.zeros((0, size), np.int64)
    starts = np.stack(starts).astype(np.int64)
    centroids, pivots = starts[:clusters], Pivots(sample_centroids(starts, clusters))

    @F.arrow_udf("array<double>")
    def apex(lists: pa.Array) -> pa.Array:
        found = pivots.apexes(matrix(lists)) if len(lists) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    own = stored(own.withColumn("apex", apex("vector")), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        apexes = pivots.apexes(centroids)
        for batch in batches:
            for part in (batch.slice(low, ROWS) for low in range(0, len(batch), ROWS)):
                rows = matrix(part["vector"])
                yield part, rows, *nearest(rows, matrix(part["apex"]), centroids, apexes)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round. The driver receives one sum for each cluster and component."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, rows, cluster, _ in assigned(batches, centroids):
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, rows)
            used = np.flatnonzero(count)
            place = np.tile(np.arange(total.shape[1]), len(used))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, total.shape[1])), pa.array(place), pa.array(np.repeat(count[used], total.shape[1])), pa.array(total[used].ravel())], ["cluster", "place", "count", "total"])

        sums = own.select("vector", "apex").mapInArrow(add_up, "cluster long, place long, count long, total long")
        result = centroids.copy()
        for r in sums.groupBy("cluster", "place").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            result[r["cluster"], r["place"]] = int(r["total"]) // r["count"]
        return result

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return own.mapInArrow(label, result), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among sixteen, with its distance, the sums of distances, and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    found = stored(found, "clusters")
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each cluster.
    named = found.join(F.broadcast(sums.join(digests, "cluster")), "cluster")
    return named.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256")
