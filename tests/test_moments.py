"""Mergeable moments and the components that follow from them."""

import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from huddle.ml import model as M
from huddle.ml.moments import Moments, merged
from huddle import session
from huddle.session import checkpointed_evenly

FEATURES = ["a", "b", "c", "constant", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    pick = np.random.default_rng(2)
    values = pick.normal(size=(500, 4)) @ pick.normal(size=(4, 4)) + [1e6, 0, -5, 3]
    table = [(2000 + i % 4, *v[:3], 7.0, v[3] if i % 9 else None) for i, v in enumerate(values.tolist())]
    return spark.createDataFrame(table, "season int, a double, b double, c double, constant double, d double").repartition(7).cache()


def test_components_equal_those_of_the_rows(rows, tmp_path):
    train = rows.where("season < 2003")
    moments = merged(m for season, m in M.season_moments(rows, FEATURES).items() if season < 2003)
    fitted = Pipeline(stages=M.feature_stages(FEATURES, 3, moments)).fit(train)
    plain = Pipeline(stages=[
        M.fill_step(FEATURES), VectorAssembler(inputCols=[M.FILLED_PREFIX + c for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True), PCA(k=3, inputCol="scaled", outputCol="plain"),
    ]).fit(train)
    assert np.allclose(M.fitted_components(fitted).shares, plain.stages[-1].explainedVariance.toArray(), atol=1e-9)
    fitted.write().save(str(tmp_path / "model"))
    both = PipelineModel.load(str(tmp_path / "model")).transform(plain.transform(rows).drop(*[M.FILLED_PREFIX + c for c in FEATURES]))
    found = both.select(vector_to_array(F.col("components")).alias("x"), vector_to_array(F.col("plain")).alias("y")).toPandas()
    x, y = np.stack(found["x"]), np.stack(found["y"])
    assert np.allclose(np.abs(x), np.abs(y), atol=1e-7)


def test_moments_add_up_in_any_grouping():
    values = np.random.default_rng(3).normal(size=(90, 3)) + 1e5
    whole, parts = Moments.of(values), merged(Moments.of(x) for x in np.split(values, [1, 20, 77]))
    assert whole.count == parts.count and np.allclose(whole.mean, parts.mean, rtol=1e-12) and np.allclose(whole.cross, parts.cross, rtol=1e-9)
    with pytest.raises(ValueError):
        merged([])


def test_scoring_is_compiled(spark, capsys):
    """The JVM leaves methods of over 8000 bytes uncompiled, which makes them many times slower."""
    features = [f"m{i}" for i in range(52)]
    rows = spark.range(60).select(*[F.sin(F.col("id") * (i + 1)).alias(c) for i, c in enumerate(features)]).localCheckpoint()
    scored = Pipeline(stages=M.feature_stages(features, 15)).fit(rows).transform(rows).select("components")
    scored.explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_forests_keep_the_nodes_of_rows(spark):
    assert M.learner("forest", "win", "components").getCacheNodeIds()


def test_large_tables_are_dealt_evenly(spark):
    ids = spark.range(30_000)
    uneven = ids.where("id < 29000").coalesce(1).union(ids.where("id >= 29000").coalesce(1))
    sizes = [r["count"] for r in checkpointed_evenly(uneven).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 30_000 and len(sizes) == 6 and max(sizes) < 6_000
    assert checkpointed_evenly(ids.limit(4_000).coalesce(1)).rdd.getNumPartitions() == 1


def test_fits_side_by_side_share_the_cores(spark, monkeypatch):
    """Each of two fits gets half of the four cores, and more tasks only where these would hold too many rows."""
    ids = spark.range(30_000).repartition(8)
    shared = session.shared_by_fits(ids, 2)
    assert shared.rdd.getNumPartitions() == 2 and shared.distinct().count() == 30_000
    monkeypatch.setattr(session, "ROWS_OF_A_TASK", 5_000)
    assert session.shared_by_fits(ids, 2).rdd.getNumPartitions() == 6
