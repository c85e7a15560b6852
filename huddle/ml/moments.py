"""Principal components from moments that add up.

The count, means and cross products of a table's features are small and can be
merged. One pass over the table gives them for every season; those of any split
or fold are then sums, and its principal components follow from a symmetric
eigenproblem as large as the feature list. Nothing is shared between fits, so
any number of them may run side by side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOMENTS = "season int, count long, mean array<double>, cross array<double>"


@dataclass(frozen=True)
class Components:
    """Standardisation and principal components: ``loadings`` has a column for each, ``shares`` its part of the variance."""

    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Number of rows, means, and sums of products of the deviations from them."""

    count: int
    mean: np.ndarray
    cross: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        return Moments(len(rows), mean, (rows - mean).T @ (rows - mean))

    def __add__(self, other: Moments) -> Moments:
        count, apart = self.count + other.count, other.mean - self.mean
        return Moments(count, self.mean + apart * (other.count / count), self.cross + other.cross + np.outer(apart, apart) * (self.count * other.count / count))

    def components(self, k: int) -> Components:
        """The first ``k`` components of the standardised features; each has its largest loading positive. Constant features count as 0."""
        deviation = np.sqrt(np.diag(self.cross) / max(self.count - 1, 1))
        scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 1e-12 * np.maximum(1, np.abs(self.mean)))
        values, vectors = np.linalg.eigh(self.cross * np.outer(scale, scale))
        loadings = vectors[:, ::-1][:, :k]
        loadings = loadings * np.where(loadings[np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])] < 0, -1.0, 1.0)
        values = np.maximum(values[::-1], 0)
        return Components(self.mean, scale, loadings, values[:k] / max(values.sum(), 1e-300))


def merged(parts: Iterable[Moments]) -> Moments:
    """The moments of all parts together; fails if there are none."""
    parts = list(parts)
    if not parts:
        raise ValueError("no rows to take principal components of")
    return reduce(Moments.__add__, parts)


def moments_by_season(rows: DataFrame, columns: list[str], season: Column | None = None) -> dict[int | None, Moments]:
    """Moments of numeric columns without nulls, by season, in one pass. The driver receives one row for each season."""
    size = len(columns)

    def written(found: dict[int | None, Moments]) -> pa.RecordBatch:
        seasons, parts = list(found), list(found.values())
        lists = [pa.array(x, pa.list_(pa.float64())) for x in ([m.mean for m in parts], [m.cross.ravel() for m in parts])]
        return pa.RecordBatch.from_arrays([pa.array(seasons, pa.int32()), pa.array([m.count for m in parts], pa.int64()), *lists], ["season", "count", "mean", "cross"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, Moments] = {}
        for batch in batches:
            values = np.column_stack([batch[i].to_numpy(zero_copy_only=False) for i in range(1, size + 1)]).astype(float)
            seasons = np.array(batch[0].to_pylist(), object)
            for own in set(seasons.tolist()):
                part = Moments.of(values[seasons == own])
                found[own] = found[own] + part if own in found else part
        yield written(found)

    read = lambda row: Moments(row["count"], np.array(row["mean"]), np.array(row["cross"]).reshape(size, size))

    def merge(parts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([written({parts["season"][0].as_py(): merged(map(read, parts.to_pylist()))})])

    own = F.lit(None).cast("int") if season is None else season.cast("int")
    partial = rows.select(own.alias("season"), *columns).mapInArrow(count, MOMENTS)
    return {r["season"]: read(r) for r in partial.groupBy("season").applyInArrow(merge, MOMENTS).collect()}


class PrincipalComponents(Estimator):
    """Pipeline stage that writes the vector ``components`` from ``columns``, standardised with the rows that it is fitted on.

    With ``moments`` it needs no pass over those rows. ``features`` is the vector
    of the columns followed by a 1, which takes the weights that centre the
    components. The fitted stage is Spark's own projection, one product of a
    matrix and a vector for each row: as SQL, the sums made a method too long
    for the JVM to compile, and scoring spent most of its time there.
    """

    def __init__(self, columns: list[str], k: int, features: str, moments: Moments | None = None):
        super().__init__()
        self.columns, self.k, self.features, self.moments = columns, k, features, moments

    def _fit(self, dataset: DataFrame) -> PCAModel:
        moments = self.moments or merged(moments_by_season(dataset, self.columns).values())
        found = moments.components(self.k)
        weights = found.loadings * found.scale[:, None]
        weights = np.vstack([weights, -found.mean @ weights])
        context = dataset.sparkSession.sparkContext
        parts = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist()), Vectors.dense(found.shares.tolist())
        java = context._jvm.org.apache.spark.ml.feature.PCAModel
        stage = PCAModel(java(f"PCA_{uuid.uuid4().hex[:12]}", *[_py2java(context, part) for part in parts]))
        stage._set(k=self.k, inputCol=self.features, outputCol="components")
        stage.components = found
        return stage
