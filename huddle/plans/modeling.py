"""Model jobs: the feature matrix, scaling, components, fitting, scoring, answers.

The model table is checkpointed to the shared checkpoint folder before any
fit: fitting and each evaluation read it again, and a written copy both cuts
the lineage and survives the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.ml import model as M
from huddle.ml.importance import permutation_importance
from huddle.ml.moments import merged
from huddle.ml.splits import expanding_folds, splits_for
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.operators.drift import season_drift
from huddle.operators.rolling import doubling_steps, momentum
from huddle.operators.rollup import KEYS
from huddle.plans.features import build_team_game_dataset
from huddle.session import checkpointed, checkpointed_evenly, shared_by_fits, work_dir

CLASSIFIER_TASK = "win_classifier"
REGRESSOR_TASK = "point_diff_regressor"


def model_table(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """The team-game model table, written to the checkpoint folder once per call.

    Every caller splits the table by season, so the default splits are
    checked first on the seasons of the plays (a season holds team-game rows
    only when it has run or pass plays), and an impossible split fails before
    the table is built.
    """
    from huddle.sources.tables import read_plays

    plays = read_plays(spark, base_dir).where(F.col("play_type").isin("run", "pass"))
    splits_for(plays.select("season"))
    return checkpointed_evenly(build_team_game_dataset(spark, base_dir, **options))


def run_parallel(tasks, parallelism: int = 4) -> list:
    """Run independent fitting tasks on a thread pool; Spark schedules their jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _models_dir(spark: SparkSession) -> str:
    return work_dir(spark, "models")


def run_stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


# Feature matrix ------------------------------------------------------------


def feature_long_rows(table: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per team-game row and feature, value as double with nulls as 0."""
    wide = table.select(*KEYS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    return wide.unpivot(KEYS, features, "feature", "value")


def feature_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 52-feature matrix in long form."""
    return feature_long_rows(build_team_game_dataset(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature's distribution in each season against all earlier seasons."""
    return season_drift(checkpointed(feature_long(spark, base_dir).select("season", "feature", "value")))


def standardise_long(long: DataFrame, train_seasons: list[int]) -> DataFrame:
    """z = (value - mean) / sd with mean and population sd of training rows (z = value - mean where sd is 0).

    The statistics table has one row per feature, a size set by the schema, so
    it is broadcast to the long rows.
    """
    stats = (
        long.where(F.col("season").isin(train_seasons))
        .groupBy("feature")
        .agg(F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sd"))
    )
    j = long.join(F.broadcast(stats), "feature", "left")
    centred = F.col("value") - F.col("_mu")
    z = F.when(F.col("_sd") > 0, centred / F.col("_sd")).otherwise(centred)
    return j.select(*KEYS, "feature", z.alias("z"))


def standardised_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature standardised with the training split's mean and spread."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    return standardise_long(feature_long_rows(table), s.train)


def zero_variance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features constant over the training rows, with their value (one aggregate pass)."""
    table = model_table(spark, base_dir)
    train = splits_for(table).rows(table, "train")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS]
    agg = train.agg(
        *[F.min(f).alias(f"lo_{c}") for f, c in zip(filled, FEATURE_COLUMNS)],
        *[F.max(f).alias(f"hi_{c}") for f, c in zip(filled, FEATURE_COLUMNS)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi")) for c in FEATURE_COLUMNS])
    return (
        agg.select(F.explode(pairs).alias("p"))
        .where(F.col("p.lo") == F.col("p.hi"))
        .select(F.col("p.feature").alias("feature"), F.col("p.lo").alias("value"))
    )


# Fitting -------------------------------------------------------------------


def _write_run(spark: SparkSession, fitted, features: list[str], metrics: dict, task: str) -> str:
    """Write the metrics record, component loadings and feature list of a run."""
    run_dir = work_dir(spark, "runs", task, run_stamp())
    record = json.dumps(metrics, default=float)
    spark.createDataFrame([(record,)], "record string").write.mode("overwrite").text(f"{run_dir}/metrics")
    if M.fitted_components(fitted) is not None:
        M.component_loadings(spark, fitted, features).write.mode("overwrite").parquet(f"{run_dir}/components")
    spark.createDataFrame(list(enumerate(features)), "position int, feature string").write.mode("overwrite").parquet(
        f"{run_dir}/features"
    )
    return run_dir


def record_run(spark: SparkSession, fitted: PipelineModel, features: list[str], metrics: dict, task: str, source: str) -> None:
    """Save and register a fitted model, and write its record."""
    M.save_model(spark, fitted, _models_dir(spark), task, metrics, source)
    _write_run(spark, fitted, features, metrics, task)


def _settings(kind: str, k: int | None) -> dict:
    return {"learner": kind, "components": k, **(M.BOOSTED if kind.startswith("gbt") else {})}


def train_classifier(spark: SparkSession, table: DataFrame, source: str, k: int = 15):
    """Fit, evaluate, save and register the win classifier; return (model, scored, metric rows)."""
    s = splits_for(table)
    fitted, scored, rows = M.fit_classifier(table, FEATURE_COLUMNS, s, "gbt", k)
    metrics = {
        "task": CLASSIFIER_TASK,
        "source": source,
        "settings": _settings("gbt", k),
        "splits": s.as_dict(),
        "explained_variance": float(M.fitted_components(fitted).shares.sum()),
        "n_features": len(FEATURE_COLUMNS),
        **{f"{r[0]}_accuracy": r[2] for r in rows},
        **{f"{r[0]}_roc_auc": r[3] for r in rows},
        **{f"{r[0]}_rows": r[1] for r in rows},
    }
    acc = {r[0]: r[2] for r in rows}
    auc = {r[0]: r[3] for r in rows}
    metrics["gap_train_val_accuracy"] = acc["train"] - acc["validation"]
    metrics["gap_val_test_accuracy"] = acc["validation"] - acc["test"]
    if None not in auc.values():
        metrics["gap_train_val_auc"] = auc["train"] - auc["validation"]
        metrics["gap_val_test_auc"] = auc["validation"] - auc["test"]
    record_run(spark, fitted, FEATURE_COLUMNS, metrics, CLASSIFIER_TASK, source)
    return fitted, scored, rows


def train_evaluate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the win classifier on season splits; accuracy and ROC-AUC per split."""
    table = model_table(spark, base_dir)
    _, _, rows = train_classifier(spark, table, data_version(table))
    return spark.createDataFrame(rows, M.CLASSIFIER_METRICS)


def pre_match_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The win classifier as a forecast: accuracy and ROC-AUC per split when every feature predates kickoff.

    The table uses pre-match measures (means over each team's earlier games),
    the team's own defence for the allowed measures, and schedule codes
    normalised through the alias table; model settings are those of the
    default classifier.
    """
    table = model_table(spark, base_dir, feature_timing="pre_match", defence_side="own", normalise_codes=True)
    s = splits_for(table)
    _, _, rows = M.fit_classifier(table, FEATURE_COLUMNS, s, "gbt", 15)
    return spark.createDataFrame(rows, M.CLASSIFIER_METRICS)


def train_evaluate_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the point-difference regressor on season splits; MAE per split."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    fitted, _, rows = M.fit_regressor(table, FEATURE_COLUMNS, s)
    metrics = {"task": REGRESSOR_TASK, "source": base_dir, "settings": _settings("gbt_regressor", 15),
               "splits": s.as_dict(), **{f"{r[0]}_mae": r[2] for r in rows}, **{f"{r[0]}_rows": r[1] for r in rows}}
    M.save_model(spark, fitted, _models_dir(spark), REGRESSOR_TASK, metrics, data_version(table))
    _write_run(spark, fitted, FEATURE_COLUMNS, metrics, REGRESSOR_TASK)
    return spark.createDataFrame(rows, M.REGRESSOR_METRICS)


def data_version(table: DataFrame) -> str:
    """A name for the contents of a model table and its splits: models fitted on other data have another one."""
    rows, digest = table.agg(F.count("*"), F.bit_xor(F.xxhash64(*table.columns))).first()
    return f"{rows}-{digest}-{json.dumps(splits_for(table).as_dict())}"


def classifier_for(spark: SparkSession, table: DataFrame) -> PipelineModel:
    """The newest registered classifier fitted on exactly this table and its splits; fit one if there is none."""
    version = data_version(table)
    found = M.load_newest(spark, _models_dir(spark), CLASSIFIER_TASK, version)
    return found if found is not None else train_classifier(spark, table, version)[0]


def gbt_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win probabilities of the boosted classifier for every test-split row."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    fitted = classifier_for(spark, table)
    return M.score(fitted, s.rows(table, "test")).select(*KEYS, "win", "win_probability")


def gbt_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-difference predictions of the boosted regressor for every test-split row."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    fitted = M.load_newest(spark, _models_dir(spark), REGRESSOR_TASK, data_version(table))
    if fitted is None:
        fitted, _, _ = M.fit_regressor(table, FEATURE_COLUMNS, s)
    test = s.rows(table, "test").where(F.col("point_diff").isNotNull())
    return fitted.transform(test).select(*KEYS, "point_diff", F.col("prediction").alias("predicted_diff"))


def feature_importance(spark: SparkSession, base_dir: str, shuffles: int = 5) -> DataFrame:
    """How much the win classifier's test ROC-AUC falls when each feature's values are shuffled."""
    table = model_table(spark, base_dir)
    test = splits_for(table).rows(table, "test")
    return permutation_importance(classifier_for(spark, table), test, FEATURE_COLUMNS, KEYS, shuffles=shuffles)


def batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted win and win probability for every team-game row."""
    table = model_table(spark, base_dir)
    splits_for(table)
    fitted = classifier_for(spark, table)
    return M.score(fitted, table).select(*KEYS, "predicted_win", "win_probability")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of test rows before and after saving and loading the classifier in a new session."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    version = data_version(table)
    fitted, _, _ = train_classifier(spark, table, version)
    test = s.rows(table, "test")
    before = M.score(fitted, test).select(*KEYS, F.col("win_probability").alias("p_before"))
    other = spark.newSession()
    path = M.newest_model_path(other, _models_dir(other), CLASSIFIER_TASK, version)
    loaded = PipelineModel.read().session(other).load(path)
    after = M.score(loaded, test).select(*KEYS, F.col("win_probability").alias("p_after"))
    return before.join(after, KEYS, "left").select(*KEYS, "p_before", "p_after")


def _scored_season(spark: SparkSession, base_dir: str, season: int | None, weeks: list[int] | None) -> DataFrame:
    table = model_table(spark, base_dir)
    fitted = classifier_for(spark, table)
    if season is None:
        season = table.agg(F.max("season")).first()[0]
    rows = table.where(F.col("season") == F.lit(season))
    if weeks is not None:
        rows = rows.where(F.col("week").isin(list(weeks)))
    return M.score(fitted, rows)


def score_upcoming_games(spark: SparkSession, base_dir: str, season: int | None = None, weeks: list[int] | None = None) -> DataFrame:
    """Scores of the chosen weeks of a season (default: every week of the latest season)."""
    scored = _scored_season(spark, base_dir, season, weeks)
    return scored.select(*KEYS, "opponent", "predicted_win", "win_probability")


def season_answers(spark: SparkSession, base_dir: str, season: int | None = None, weeks: list[int] | None = None) -> DataFrame:
    """Scored rows formatted as answers with rounded probability and confidence."""
    from huddle.functions.columns import confidence

    scored = _scored_season(spark, base_dir, season, weeks)
    p = F.col("win_probability")
    return scored.select(
        "week", "team", "opponent", (p > 0.5).alias("predicted_win"), F.bround(p, 3).alias("win_probability"),
        confidence(p).alias("confidence"),
    )


# Components ----------------------------------------------------------------


def pca_components(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Loadings of the first ``k`` principal components of the standardised training features."""
    table = model_table(spark, base_dir)
    s = splits_for(table)
    from pyspark.ml import Pipeline

    fitted = Pipeline(stages=M.feature_stages(FEATURE_COLUMNS, k)).fit(s.rows(table, "train"))
    loadings = M.component_loadings(spark, fitted, FEATURE_COLUMNS)
    loadings.write.mode("overwrite").parquet(work_dir(spark, "runs", "pca_components", run_stamp()))
    return loadings


def pca_component_sweep(
    spark: SparkSession, base_dir: str, ks=(5, 7, 9, 11, 13, 15, 17, 19), parallelism: int = 4
) -> DataFrame:
    """Validation ROC-AUC and explained variance of the boosted model for each component count."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorSlicer

    from huddle.ml.metrics import exact_auc

    table = model_table(spark, base_dir)
    s = splits_for(table)
    train, val = s.rows(table, "train"), s.rows(table, "validation")
    kmax = max(ks)
    prep = Pipeline(stages=M.feature_stages(FEATURE_COLUMNS, kmax)).fit(train)
    ratios = M.fitted_components(prep).shares
    tr = checkpointed(prep.transform(train).select("win", "components"))
    va = checkpointed(prep.transform(val).select("win", "components"))
    def one(k: int):
        def task():
            sl = VectorSlicer(inputCol="components", outputCol="first_k", indices=list(range(k)))
            m = Pipeline(stages=[sl, M.learner("gbt", "win", "first_k")]).fit(tr)
            pv = M.win_probability(m.transform(va))
            return (int(k), float(ratios[:k].sum()), exact_auc(pv, "win_probability", "win"))

        return task

    out = run_parallel([one(k) for k in ks], parallelism)
    best = max(out, key=lambda r: (r[2], -r[0]))[0]
    return spark.createDataFrame([(k, ev, auc, k == best) for k, ev, auc in out], "k int, explained_variance double, validation_auc double, best boolean")


# Settings of the momentum sweep: (metric, span) pairs compared on validation.
MOMENTUM_SETTINGS = [
    ("epa_per_play", 1), ("epa_per_play", 3), ("epa_per_play", 5), ("epa_per_play", 7),
    ("success_rate", 3), ("success_rate", 5), ("explosive_rate", 3), ("explosive_rate", 5),
]


def with_momenta(rows: DataFrame, settings, columns: list[str]) -> DataFrame:
    """``rows`` with the momentum of every (metric, span) in a column of its own, from one sort of each team's games."""
    used = [*KEYS, *sorted({metric for metric, _ in settings})]
    # The windows pass on every column of a row, so the others travel as one.
    found = rows.select(*used, F.struct(*[c for c in rows.columns if c not in used]).alias("_others"))
    steps = doubling_steps(rows, ["team"])
    for (metric, span), column in zip(settings, columns):
        found = momentum(found, metric, span, column, steps=steps)
    return found.select(*[c if c in used else F.col(f"_others.{c}").alias(c) for c in rows.columns], *columns)


def momentum_sweep(
    spark: SparkSession, base_dir: str, settings=tuple(MOMENTUM_SETTINGS), parallelism: int = 4
) -> DataFrame:
    """Validation accuracy and ROC-AUC of the classifier for each momentum setting; choose on validation.

    The model table is built once, with the momentum of every setting.
    Test seasons are never scored.
    """
    from huddle.ml.metrics import exact_auc

    base = model_table(spark, base_dir)
    s = splits_for(base)
    columns = [f"_momentum_{i}" for i in range(len(settings))]
    tables = shared_by_fits(checkpointed_evenly(with_momenta(base.drop("momentum_score"), settings, columns)), parallelism)

    def one(metric: str, span: int, column: str):
        def task():
            table = tables.withColumn("momentum_score", F.col(column)).drop(*columns)
            fitted = M.build_pipeline(FEATURE_COLUMNS, "gbt", "win", 15).fit(s.rows(table, "train"))
            val = M.score(fitted, s.rows(table, "validation")).select("win", "predicted_win", "win_probability")
            acc = val.agg(F.avg((F.col("predicted_win") == F.col("win")).cast("double"))).first()[0]
            return (metric, int(span), float(acc), exact_auc(val, "win_probability", "win"))

        return task

    out = run_parallel([one(m, sp, c) for (m, sp), c in zip(settings, columns)], parallelism)
    best = max(range(len(out)), key=lambda i: (out[i][3], -i))
    rows = [(m, sp, a, u, i == best) for i, (m, sp, a, u) in enumerate(out)]
    return spark.createDataFrame(rows, "metric string, span int, validation_accuracy double, validation_auc double, chosen boolean")


# Other learners --------------------------------------------------------------


def _learner_job(spark: SparkSession, base_dir: str, kind: str, k: int, **params) -> DataFrame:
    table = model_table(spark, base_dir)
    s = splits_for(table)
    _, _, rows = M.fit_classifier(table, FEATURE_COLUMNS, s, kind, k, **params)
    return spark.createDataFrame(rows, M.CLASSIFIER_METRICS)


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 15) on the first 20 components, per split."""
    return _learner_job(spark, base_dir, "forest", 20)


def neural_net_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed-forward network (200, 100 hidden units) on 15 components, per split."""
    return _learner_job(spark, base_dir, "mlp", 15, maxIter=200)


def logistic_classifier(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    """Logistic regression with inverse regularisation strength C on 15 components, per split.

    The penalty of ``1 / (2 C)`` falls on the coefficients of the components as
    they are, which aren't standardised again. Spark takes the mean log-loss of
    the ``n`` training rows, so its ``regParam`` is ``1 / (C * n)``.
    """
    table = model_table(spark, base_dir)
    s = splits_for(table)
    n = s.rows(table, "train").count()
    _, _, rows = M.fit_classifier(table, FEATURE_COLUMNS, s, "logistic", 15, regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False)
    return spark.createDataFrame(rows, M.CLASSIFIER_METRICS)


# Folds and search ------------------------------------------------------------


def expanding_season_folds(spark: SparkSession, base_dir: str, n_folds: int = 3) -> DataFrame:
    """Expanding-window folds over the training seasons: train on earlier, validate on the next."""
    from huddle.plans.inputs import team_game_inputs

    s = splits_for(team_game_inputs(spark, base_dir).labelled)
    rows = []
    for i, (tr, va) in enumerate(expanding_folds(s.train, n_folds), start=1):
        rows += [(i, x, "train") for x in tr] + [(i, x, "validation") for x in va]
    return spark.createDataFrame(rows, "fold int, season int, role string")


# Search spaces of the random search, one grid per model family.
SEARCH_SPACES = {
    "forest": {"numTrees": [100, 200, 300], "maxDepth": [5, 10, 15], "minInstancesPerNode": [1, 2, 5]},
    "gbt": {"maxIter": [25, 50, 100], "maxDepth": [2, 3, 4, 5], "stepSize": [0.03, 0.05, 0.1, 0.2],
            "subsamplingRate": [0.6, 0.8, 1.0]},
    "mlp": {"layers_hidden": [(25,), (50,), (100,), (200,), (50, 25), (100, 25), (100, 50), (200, 50), (200, 100), (100, 50, 25)],
            "maxIter": [25, 100]},
}


def _candidates(kind: str, n: int, seed: int = 42) -> list[dict]:
    """``n`` distinct settings drawn from the family's grid (all of it when smaller)."""
    import itertools
    import random

    space = SEARCH_SPACES[kind]
    grid = [dict(zip(space, values)) for values in itertools.product(*space.values())]
    random.Random(f"{kind}-{seed}").shuffle(grid)
    return grid[:n]


def fold_aucs(folds: list[tuple[DataFrame, DataFrame]], candidates: list[tuple[str, dict]], parallelism: int) -> list[list[float]]:
    """Validation ROC-AUC of every candidate (family, settings) in each fold of training and validation rows.

    Each fit is a task of its own. A fit runs many short jobs one after the
    other, so the cluster is busy only when many fits run side by side.
    """
    from huddle.ml.metrics import exact_auc

    def one(family: str, settings: dict, train: DataFrame, validation: DataFrame):
        def task():
            params = dict(settings)
            if family == "mlp":
                params["layers"] = [15, *params.pop("layers_hidden"), 2]
            fitted = M.learner(family, "win", "components", **params).fit(train)
            return exact_auc(M.win_probability(fitted.transform(validation)), "win_probability", "win")

        return task

    found = run_parallel([one(*candidate, *fold) for candidate in candidates for fold in folds], parallelism)
    return [found[i:i + len(folds)] for i in range(0, len(found), len(folds))]


def random_search_cv(
    spark: SparkSession, base_dir: str, n_candidates: int = 20, n_folds: int = 3, parallelism: int = 16
) -> DataFrame:
    """Random search over forest, boosted-tree and network settings on expanding season folds.

    Each candidate is scored by the mean validation ROC-AUC over the folds; the
    scaler and components are fitted inside each fold's training seasons.
    """
    from pyspark.ml import Pipeline

    table = model_table(spark, base_dir)
    s = splits_for(table)
    folds = expanding_folds(s.train, n_folds)
    moments = M.season_moments(table, FEATURE_COLUMNS)
    prepared = []
    for tr, va in folds:
        prep = Pipeline(stages=M.feature_stages(FEATURE_COLUMNS, 15, merged(moments[x] for x in tr))).fit(table.where(F.col("season").isin(tr)))
        tr_df = checkpointed(prep.transform(table.where(F.col("season").isin(tr))).select("win", "components"))
        va_df = checkpointed(prep.transform(table.where(F.col("season").isin(va))).select("win", "components"))
        prepared.append((tr_df, va_df))

    candidates = [(f, i, c) for f in ("forest", "gbt", "mlp") for i, c in enumerate(_candidates(f, n_candidates))]
    aucs = fold_aucs(prepared, [(f, c) for f, _, c in candidates], parallelism)
    rows = [[f, i, json.dumps(c), float(sum(found) / len(found)), found] for (f, i, c), found in zip(candidates, aucs)]
    for family in ("forest", "gbt", "mlp"):
        fam = [r for r in rows if r[0] == family]
        top = max(fam, key=lambda r: r[3])
        for r in fam:
            r.append(r is top)
    return spark.createDataFrame([tuple(r) for r in rows], "family string, candidate int, params string, mean_auc double, fold_aucs array<double>, best boolean")

