"""Reasons for forecasts, the validation report, and clusters as features."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from huddle.ml import model as M
from huddle.ml.shapley import group_contributions
from huddle.ml.splits import splits_for
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.plans import clusters, modeling, validation


def test_contributions_equal_the_mean_over_all_orders(spark):
    pick = np.random.default_rng(4)
    x = pick.normal(size=(300, 4))
    win = (x[:, 0] * x[:, 1] + x[:, 2] > 0).astype(int)
    rows = spark.createDataFrame([(i, *v, int(w)) for i, (v, w) in enumerate(zip(x.tolist(), win))], "id long, a double, b double, c double, d double, win int")
    features = ["a", "b", "c", "d"]
    model = M.build_pipeline(features, "gbt", "win", 3, maxIter=5).fit(rows)
    groups, means = {"first": ["a", "d"], "none": [], "second": ["b"], "third": ["c"]}, dict(zip(features, x.mean(axis=0).tolist()))
    found = group_contributions(model, rows.where("id < 3"), ["id"], groups, means).toPandas().set_index(["id", "factor"])

    def odds(id: int, present: set[str]) -> float:
        values = [float(x[id, i]) if any(f in groups[g] for g in present) else means[f] for i, f in enumerate(features)]
        p = model.transform(spark.createDataFrame([tuple(values)], "a double, b double, c double, d double")).select(vector_to_array("probability")[1]).first()[0]
        return float(np.log(p / (1 - p)))

    for id in range(2):
        known = {frozenset(s): odds(id, set(s)) for order in permutations(["first", "second", "third"]) for s in (order[:n] for n in range(4))}
        for group in groups:
            steps = [known[frozenset(order[: order.index(group) + 1])] - known[frozenset(order[: order.index(group)])] for order in permutations(["first", "second", "third"])] if groups[group] else [0.0]
            assert found.contribution[id, group] == pytest.approx(np.mean(steps), abs=1e-9)
            assert found.base[id, group] == pytest.approx(known[frozenset()])


def test_report_names_empty_splits_and_counts_rows(spark, mid_dir, odd_dir):
    labelled = validation.team_game_inputs(spark, mid_dir).labelled
    report = validation.validation_report(spark, mid_dir).first()
    assert (report["train_games"], report["train_teams"]) == (labelled.count(), labelled.select("team").distinct().count())
    assert report["issues"][:2] == ["Empty split: test", "Empty split: validation"] and report["recommendations"]
    odd = validation.validation_report(spark, odd_dir).first()
    assert None not in (odd["issues"], odd["warnings"], odd["recommendations"])


def test_clusters_as_features(spark, large_dir):
    found = clusters.clustered_classifier(spark, large_dir).toPandas().set_index("split")
    assert found.roc_auc["test"] > 0.6 and found.n_rows.min() > 0
    table = modeling.model_table(spark, large_dir)
    path = M.newest_model_path(spark, modeling._models_dir(spark), clusters.CLUSTERED_TASK, modeling.data_version(table))
    scored = M.score(PipelineModel.load(path), splits_for(table).rows(table, "test").select("team", *dict.fromkeys([*FEATURE_COLUMNS, *clusters.CONTEXT_FEATURES]), "win"))
    assert scored.where("predicted_win = win").count() / found.n_rows["test"] == pytest.approx(found.accuracy["test"], abs=1e-9)
    assert M.score(PipelineModel.load(path), table.limit(5).withColumn("team", F.lit("a team 'unseen'"))).where("win_probability IS NULL").count() == 0
