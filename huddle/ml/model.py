"""Model pipelines, fitting with season splits, scoring and the model registry.

A fitted model is one Spark ``PipelineModel``: a SQL step that fills null
features with 0, an assembler that fixes the feature order, standardisation and
principal components fitted on training rows, and the learner. The feature list lives
inside the saved pipeline, so a loaded model needs no side file.

Saved models are registered in a small table (id, time, path, task, metrics);
the newest registered model of a task is the one scoring jobs load.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.ml.moments import Components, Moments, PrincipalComponents, moments_by_season
from huddle.ml.splits import SPLITS, SeasonSplits
from huddle.session import checkpointed

FILLED_PREFIX = "f__"

# Settings of the boosted trees: 100 trees of depth 3, learning rate 0.1, 80 % row and 90 % column sample, seed 42.
BOOSTED = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.9", "seed": 42}


def fill_step(features: list[str]) -> SQLTransformer:
    """SQL step adding each feature as a double with nulls as 0."""
    cols = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `{FILLED_PREFIX}{c}`" for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def season_moments(rows: DataFrame, features: list[str]) -> dict[int, Moments]:
    """Moments of the filled features by season, from which components of any set of seasons follow."""
    return moments_by_season(fill_step(features).transform(rows), [FILLED_PREFIX + c for c in features], F.col("season"))


def feature_stages(features: list[str], k: int | None, moments: Moments | None = None) -> list:
    """Null fill, assembly, and standardised features or (when ``k``) their principal components, from ``moments`` of the training rows if given."""
    columns = [FILLED_PREFIX + c for c in features]
    stages = [fill_step(features), VectorAssembler(inputCols=columns, outputCol="raw_features")]
    if not k:
        return [*stages, StandardScaler(inputCol="raw_features", outputCol="scaled_features", withMean=True, withStd=True)]
    k = min(k, len(features))
    return [
        *stages, SQLTransformer(statement="SELECT *, 1D AS _one FROM __THIS__"), VectorAssembler(inputCols=[*columns, "_one"], outputCol="_features_and_one"),
        PrincipalComponents(columns, k, "_features_and_one", moments),
    ]


def learner(kind: str, label: str, features_col: str, **params):
    """A learner by name: gbt, gbt_regressor, forest, mlp, logistic."""
    if kind == "gbt":
        return GBTClassifier(featuresCol=features_col, labelCol=label, **{**BOOSTED, **params})
    if kind == "gbt_regressor":
        return GBTRegressor(featuresCol=features_col, labelCol=label, **{**BOOSTED, **params})
    if kind == "forest":
        # With the rows' nodes kept, a pass doesn't send every row down each tree again.
        base = {"numTrees": 200, "maxDepth": 15, "seed": 42, "cacheNodeIds": True}
        return RandomForestClassifier(featuresCol=features_col, labelCol=label, **{**base, **params})
    if kind == "mlp":
        return MultilayerPerceptronClassifier(featuresCol=features_col, labelCol=label, **{"seed": 42, **params})
    if kind == "logistic":
        return LogisticRegression(featuresCol=features_col, labelCol=label, **params)
    raise ValueError(f"unknown learner {kind}")


def build_pipeline(features: list[str], kind: str = "gbt", label: str = "win", k: int | None = 15, moments: Moments | None = None, **params) -> Pipeline:
    stages = feature_stages(features, k, moments)
    col = "components" if k else "scaled_features"
    if kind == "mlp":
        params.setdefault("layers", [k or len(features), 200, 100, 2])
    return Pipeline(stages=[*stages, learner(kind, label, col, **params)])


def win_probability(scored: DataFrame, out: str = "win_probability") -> DataFrame:
    """Add the probability of class 1 from a classifier's probability vector."""
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with predicted_win (1 when probability > 0.5) and win_probability."""
    scored = win_probability(model.transform(rows))
    keep = [c for c in rows.columns]
    return scored.select(*keep, (F.col("win_probability") > 0.5).cast("int").alias("predicted_win"), "win_probability")


def fitted_components(model: PipelineModel) -> Components | None:
    """The principal components of a pipeline fitted in this process, or None if it has none."""
    return next((s.components for s in model.stages if hasattr(s, "components")), None)


def pipeline_features(model: PipelineModel) -> list[str]:
    """The ordered feature list stored in a fitted pipeline."""
    for s in model.stages:
        if isinstance(s, VectorAssembler) or s.__class__.__name__ == "VectorAssembler":
            return [c[len(FILLED_PREFIX):] for c in s.getInputCols()]
    raise ValueError("pipeline has no feature assembler")


def component_loadings(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Loadings (component, feature, loading, variance_ratio) of the fitted components.

    Each component is oriented so that its largest absolute loading is positive.
    The matrix is features x k, a size fixed by the model, not by the data.
    """
    found = fitted_components(model)
    rows = [(j + 1, f, float(x), float(share)) for j, share in enumerate(found.shares) for f, x in zip(features, found.loadings[:, j])]
    schema = "component int, feature string, loading double, variance_ratio double"
    return spark.createDataFrame(rows, schema)


def evaluate_classifier(scored: DataFrame, splits: SeasonSplits, label: str = "win") -> list[tuple]:
    """(split, n_rows, accuracy, roc_auc) per split from scored rows."""
    from huddle.ml.metrics import exact_auc

    # Written once, so that the model doesn't run again for each metric.
    scored = checkpointed(scored.select("season", label, "predicted_win", "win_probability"))
    counts = {
        r["split"]: r
        for r in scored.withColumn("split", splits.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("predicted_win") == F.col(label)).cast("double")).alias("acc"),
            F.count(F.when(F.col(label) == 1, 1)).alias("p"),
        )
        .collect()
    }
    out = []
    for name in SPLITS:
        r = counts.get(name)
        if r is None:
            out.append((name, 0, None, None))
            continue
        auc = exact_auc(splits.rows(scored, name), "win_probability", label) if 0 < r["p"] < r["n"] else None
        out.append((name, int(r["n"]), float(r["acc"]), auc))
    return out


CLASSIFIER_METRICS = "split string, n_rows bigint, accuracy double, roc_auc double"
REGRESSOR_METRICS = "split string, n_rows bigint, mae double"


def fit_classifier(df: DataFrame, features: list[str], splits: SeasonSplits, kind: str = "gbt", k: int | None = 15, **params):
    """Fit on training rows; return the model, scored rows and per-split metrics."""
    model = build_pipeline(features, kind, "win", k, **params).fit(splits.rows(df, "train"))
    scored = score(model, df)
    return model, scored, evaluate_classifier(scored, splits)


def fit_regressor(df: DataFrame, features: list[str], splits: SeasonSplits, target: str = "point_diff", k: int = 15):
    """Fit the point-difference regressor on training rows with a known target."""
    known = df.where(F.col(target).isNotNull())
    model = build_pipeline(features, "gbt_regressor", target, k).fit(splits.rows(known, "train"))
    scored = model.transform(known).withColumnRenamed("prediction", "predicted_diff")
    rows = []
    agg = {
        r["split"]: r
        for r in scored.withColumn("split", splits.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(target) - F.col("predicted_diff"))).alias("mae"))
        .collect()
    }
    for name in SPLITS:
        r = agg.get(name)
        rows.append((name, int(r["n"]) if r else 0, float(r["mae"]) if r else None))
    return model, scored, rows


# Model registry -----------------------------------------------------------

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("task", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("metrics", T.StringType()),
])


def save_model(
    spark: SparkSession, model: PipelineModel, models_dir: str, task: str, metrics: dict, source: str = ""
) -> str:
    """Save the pipeline under a new id and register it with time, source data and metrics."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    model_id = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{models_dir.rstrip('/')}/{task}/{model_id}"
    model.write().overwrite().save(path)
    entry = [(model_id, now, task, path, source, json.dumps(metrics, default=float))]
    spark.createDataFrame(entry, REGISTRY_SCHEMA).write.mode("append").parquet(f"{models_dir.rstrip('/')}/_registry")
    return path


def _registry_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def newest_model_path(spark: SparkSession, models_dir: str, task: str, source: str | None = None) -> str | None:
    """Path of the newest registered model of ``task`` (trained on ``source`` if given), or None."""
    reg_path = f"{models_dir.rstrip('/')}/_registry"
    if not _registry_exists(spark, reg_path):
        return None
    reg = spark.read.schema(REGISTRY_SCHEMA).parquet(reg_path).where(F.col("task") == task)
    if source is not None:
        reg = reg.where(F.col("source") == source)
    row = reg.agg(F.max_by("path", "created_at").alias("p")).first()
    return row["p"] if row else None


def load_newest(spark: SparkSession, models_dir: str, task: str, source: str | None = None) -> PipelineModel | None:
    path = newest_model_path(spark, models_dir, task, source)
    return PipelineModel.load(path) if path else None
