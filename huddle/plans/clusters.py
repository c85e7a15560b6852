"""Clustering jobs (team playing styles, game contexts) and model-backed match-up answers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.ml import model as M
from huddle.ml.splits import splits_for
from huddle.operators import answers
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.operators.rollup import DEFENCE_COLUMNS, KEYS, OFFENCE_COLUMNS
from huddle.plans.modeling import classifier_for, data_version, model_table, record_run
from huddle.sources.tables import read_requests, read_teams

CLUSTERED_TASK = "clustered_win_classifier"
STYLE_MEASURES = [*OFFENCE_COLUMNS, *DEFENCE_COLUMNS]
CONTEXT_FEATURES = [
    "team_is_home", "week", "opp_composite_strength", "opp_win_pct_to_date", "opp_strength_ranking", "momentum_score",
]


def kmeans_clusters(rows: DataFrame, features: list[str], k: int, seed: int = 42) -> tuple:
    """Standardise ``features`` over ``rows`` and fit k-means run to convergence (Lloyd steps until no centre moves)."""
    filled = rows.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}") for c in features])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        KMeans(featuresCol="_z", predictionCol="cluster", k=k, seed=seed, maxIter=500, tol=0.0),
    ])
    fitted = pipe.fit(filled)
    return fitted, fitted.transform(filled)


def team_style_clusters(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Six playing-style clusters of teams from their mean offence and allowed measures over training seasons."""
    table = model_table(spark, base_dir)
    train = splits_for(table).rows(table, "train")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in STYLE_MEASURES]
    per_team = train.groupBy("team").agg(*[F.avg(f).alias(c) for f, c in zip(filled, STYLE_MEASURES)])
    _, out = kmeans_clusters(per_team, STYLE_MEASURES, k)
    return out.select("team", F.col("cluster").cast("int").alias("cluster"))


def game_context_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Four game-context clusters (venue, calendar, opponent strength, momentum), fitted on training seasons."""
    table = model_table(spark, base_dir)
    train = splits_for(table).rows(table, "train")
    fitted, _ = kmeans_clusters(train, CONTEXT_FEATURES, k)
    filled = table.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}") for c in CONTEXT_FEATURES])
    return fitted.transform(filled).select(*KEYS, F.col("cluster").cast("int").alias("cluster"))


CLUSTER_METRICS = "split string, n_rows bigint, accuracy double, roc_auc double, roc_auc_without double"


def cluster_stages(train: DataFrame, styles: int = 6, contexts: int = 4) -> tuple[list, list[str]]:
    """Pipeline stages that add a 0/1 feature for each style of teams and each game context, and the names of these features.

    Both are learned from ``train``. The stages hold every team's style, so a
    saved model needs no table beside it; teams without training rows have none.
    """
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in STYLE_MEASURES]
    per_team = train.where("team IS NOT NULL").groupBy("team").agg(*[F.avg(f).alias(c) for f, c in zip(filled, STYLE_MEASURES)])
    members = kmeans_clusters(per_team, STYLE_MEASURES, styles)[1].groupBy("cluster").agg(F.sort_array(F.collect_list("team")).alias("teams")).collect()
    quoted = lambda team: "'" + team.replace("\\", "\\\\").replace("'", "\\'") + "'"
    style = {f"style_{r['cluster']}": f"coalesce(team IN ({', '.join(map(quoted, r['teams']))}), false)" for r in members}
    context = {f"context_{i}": f"_context = {i}" for i in range(contexts)}
    inputs = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `_x_{c}`" for c in CONTEXT_FEATURES)
    flags = ", ".join(f"CAST({rule} AS DOUBLE) AS {name}" for name, rule in (style | context).items())
    return [
        SQLTransformer(statement=f"SELECT *, {inputs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_x_{c}" for c in CONTEXT_FEATURES], outputCol="_context_raw"),
        StandardScaler(inputCol="_context_raw", outputCol="_context_z", withMean=True, withStd=True),
        KMeans(featuresCol="_context_z", predictionCol="_context", k=contexts, seed=42, maxIter=500, tol=0.0),
        SQLTransformer(statement=f"SELECT *, {flags} FROM __THIS__"),
    ], [*style, *context]


def clustered_classifier(spark: SparkSession, base_dir: str, k: int = 17, c: float = 1.0) -> DataFrame:
    """The logistic win classifier with playing-style and game-context clusters as features, and its ROC-AUC without them, per split.

    The model with clusters is saved and registered, and its settings, metrics
    and components are recorded.
    """
    table = model_table(spark, base_dir)
    splits = splits_for(table)
    train = splits.rows(table, "train")
    penalty = {"regParam": 1.0 / (c * max(train.count(), 1)), "elasticNetParam": 0.0, "standardization": False}
    added, names = cluster_stages(train)
    features = [*FEATURE_COLUMNS, *names]
    fitted = Pipeline(stages=[*added, *M.build_pipeline(features, "logistic", "win", k, **penalty).getStages()]).fit(train)
    rows = M.evaluate_classifier(M.score(fitted, table), splits)
    without = {split: auc for split, _, _, auc in M.fit_classifier(table, FEATURE_COLUMNS, splits, "logistic", k, **penalty)[2]}
    metrics = {
        "task": CLUSTERED_TASK, "settings": {"learner": "logistic", "components": k, "C": c, "clusters": names}, "splits": splits.as_dict(),
        "explained_variance": float(M.fitted_components(fitted).shares.sum()), **{f"{r[0]}_accuracy": r[2] for r in rows}, **{f"{r[0]}_roc_auc": r[3] for r in rows},
    }
    record_run(spark, fitted, features, metrics, CLUSTERED_TASK, data_version(table))
    return spark.createDataFrame([(*r, without[r[0]]) for r in rows], CLUSTER_METRICS)


MATCHUP_SCHEMA = (
    "request_id bigint, team_a_code string, team_b_code string, team_a_name string, team_b_name string, "
    "team_a_win_probability double, team_b_win_probability double, confidence int, "
    "key_factors array<struct<name:string,value:double,description:string>>"
)


def matchup_answers(spark: SparkSession, base_dir: str, recent: int = 5) -> DataFrame:
    """Answer every valid match-up request with the classifier's view of both teams.

    Each team's strength is its mean win probability over its last ``recent``
    scored games; side A's chance is its share of the two strengths (0.5 each
    for teams without games). Probabilities are in percent with one decimal,
    confidence is min(95, max(50, |p - 0.5| * 200)) truncated, and the key
    factors are the recent EPA, momentum and success differences.
    """
    table = model_table(spark, base_dir)
    fitted = classifier_for(spark, table)
    scored = M.score(fitted, table)
    w = Window.partitionBy("team").orderBy(F.col("season").desc(), F.col("week").desc(), F.col("game_id").desc())
    strength = (
        scored.withColumn("_back", F.row_number().over(w))
        .where(F.col("_back") <= recent)
        .groupBy("team")
        .agg(F.avg("win_probability").alias("strength"))
    )
    teams = read_teams(spark, base_dir)
    valid = answers.validate_requests(read_requests(spark, base_dir), teams).where(F.col("status") == "ok")
    summary = answers.recent_summary(table, teams, recent)
    factors = answers.matchup_comparison(valid, summary)
    sa = strength.select(F.col("team").alias("_ta"), F.col("strength").alias("_sa"))
    sb = strength.select(F.col("team").alias("_tb"), F.col("strength").alias("_sb"))
    na = summary.select(F.col("team").alias("_na_t"), F.col("name").alias("_na"))
    nb = summary.select(F.col("team").alias("_nb_t"), F.col("name").alias("_nb"))
    j = (
        valid.join(sa, valid["team_a_code"] == sa["_ta"], "left")
        .join(sb, valid["team_b_code"] == sb["_tb"], "left")
        .join(na, valid["team_a_code"] == na["_na_t"], "left")
        .join(nb, valid["team_b_code"] == nb["_nb_t"], "left")
        .join(factors, "request_id", "left")
    )
    a = F.coalesce(F.col("_sa"), F.lit(0.5))
    b = F.coalesce(F.col("_sb"), F.lit(0.5))
    p = F.when(a + b > 0, a / (a + b)).otherwise(F.lit(0.5))
    conf = F.least(F.lit(95.0), F.greatest(F.lit(50.0), F.abs(p - F.lit(0.5)) * F.lit(200.0)))

    def factor(name: str, col: str, text) -> F.Column:
        return F.struct(F.lit(name).alias("name"), F.col(col).alias("value"), text.alias("description"))

    favour = F.concat(F.lit("recent EPA per play favours "), F.col("favours"))
    return j.select(
        "request_id", "team_a_code", "team_b_code",
        F.coalesce(F.col("_na"), F.col("team_a_code")).alias("team_a_name"),
        F.coalesce(F.col("_nb"), F.col("team_b_code")).alias("team_b_name"),
        F.bround(p * 100, 1).alias("team_a_win_probability"),
        F.bround((F.lit(1.0) - p) * 100, 1).alias("team_b_win_probability"),
        conf.cast("int").alias("confidence"),
        F.array(
            factor("epa_difference", "epa_diff", favour),
            factor("momentum", "momentum_factor", F.lit("difference in momentum score, divided by 100")),
            factor("success_rate", "success_factor", F.lit("difference in success rate, divided by 100")),
        ).alias("key_factors"),
    )
