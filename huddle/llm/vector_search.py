"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the pivots nearest to it, in order. Pivot
inverted files list, for each pivot, the vectors that have it and at which
place. A query adds up, over the files of its own pivots, how far the places
differ (Spearman's footrule), and the vectors that agree best are compared with
it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pivots, and how many of them represent a vector.
PIVOTS, PLACES = 128, 64
#: Share of the vectors that a query is compared with exactly, and the least number in a batch.
RERANKED, LEAST = 0.2, 100
#: Queries that are broadcast at a time; each block of them is one pass over the vectors.
BLOCK = 20_000


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: finite vectors other than zero, of the length that most have."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    found = found.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("vector") == (usual["size"] if usual else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def spread_out(points: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` of the points, each the farthest from those before it, so that a group of near copies gives few."""
    chosen, apart = [], np.full(len(points), np.inf)
    for _ in range(min(number, len(points))):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For each vector, the numbers of its nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :places]


class InvertedFiles:
    """For each pivot, the vectors of a batch that it represents and its place in their order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.places = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.vector, self.place = np.divmod(by_pivot, self.places)
        self.first = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector's order to a query's, where a missing pivot counts as coming after all places."""
        total = np.full(self.size, self.places * (self.places + 1))
        for place, pivot in enumerate(order):
            own = slice(self.first[pivot], self.first[pivot + 1])
            theirs = self.place[own]
            total[self.vector[own]] += np.abs(theirs - place) - (self.places - theirs) - (self.places - place)
        return total


def search(vectors: DataFrame, queries: DataFrame, k: int, id: str = "id", vector: str = "vector", pivots: int = PIVOTS, places: int = PLACES, reranked: float = RERANKED) -> DataFrame:
    """For each query its ``k`` nearest vectors found, without itself: ``query_id``, ``rank`` from 1, ``id`` and Euclidean ``score``.

    Ties go to the smaller id. Vectors or queries that are null, zero or hold
    null or non-finite components take no part. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors, id, vector)
    queries = usable(queries, id, vector)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * pivots).toPandas()["vector"]
    points = np.unique(np.stack(sample.to_list()), axis=0) if len(sample) else np.zeros((0, 1))
    points = spread_out(np.random.default_rng(0).permutation(points), pivots)
    places = min(places, len(points))
    blocks = -(-queries.count() // BLOCK) if len(points) else 0
    found = spark.createDataFrame([], "query_id long, id long, score double")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toPandas()
        if len(rows):
            wanted = np.stack(rows["vector"].to_list())
            shared = spark.sparkContext.broadcast((points, rows["id"].to_numpy(), wanted, nearest_pivots(wanted, points, places)))
            found = found.union(vectors.mapInArrow(nearest_in_batches(shared, k, reranked), found.schema))
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_in_batches(shared, k: int, reranked: float):
    """A function over batches of vectors that gives the ``k`` nearest in them to each of the shared queries."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, query_ids, queries, orders = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch["id"].to_numpy(), matrix(batch["vector"])
            files = InvertedFiles(nearest_pivots(vectors, points, orders.shape[1]), len(points))
            number = min(len(ids), max(LEAST, round(reranked * len(ids))) + 1)
            # Copies agree equally well with a query, and those with the smallest ids are wanted.
            by_id = np.argsort(np.argsort(ids, kind="stable"))
            for i, (query, order) in enumerate(zip(queries, orders)):
                near = np.argpartition(files.footrule(order) * len(ids) + by_id, number - 1)[:number]
                near = near[ids[near] != query_ids[i]]
                own, score = np.append(best[i][0], ids[near]), np.append(best[i][1], np.sqrt(((vectors[near] - query) ** 2).sum(axis=1)))
                ranked = np.lexsort((own, score))
                ranked = ranked[np.sort(np.unique(own[ranked], return_index=True)[1])][:k]
                best[i] = own[ranked], score[ranked]
        sizes = [len(own) for own, _ in best]
        columns = np.repeat(query_ids, sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return nearest


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10, every: int = 100) -> DataFrame:
    """The 10 nearest embeddings to every one whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    found = search(embeddings, embeddings.where(F.col("vec_id") % every == 0), k, id="vec_id", vector="embedding")
    return found.withColumnRenamed("id", "vec_id")
