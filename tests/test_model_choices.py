"""Learners, sweeps, searches and what is built on the classifier, on one shared model table of thirteen seasons."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from huddle.ml.splits import splits_for
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.plans import clusters, modeling

KEYS = ["season", "week", "game_id", "team"]


@pytest.fixture(scope="module")
def table(spark, large_dir):
    """The model table, built once for all jobs of this module."""
    built = modeling.model_table(spark, large_dir)
    with pytest.MonkeyPatch.context() as patch:
        for module in (modeling, clusters):
            patch.setattr(module, "model_table", lambda *_, **__: built)
        patch.setitem(modeling.M.BOOSTED, "maxIter", 5)
        yield built


@pytest.fixture(scope="module")
def test_rows(table):
    return splits_for(table).rows(table, "test").select(*KEYS, "win", "point_diff").toPandas()


def test_constant_features_of_the_training_rows(spark, large_dir, table, monkeypatch):
    train = splits_for(table).train
    fixed = table.withColumn("sack_rate", F.when(F.col("season").isin(train), 0.25).otherwise(F.col("sack_rate"))).withColumn("pass_rate", F.lit(None).cast("double"))
    monkeypatch.setattr(modeling, "model_table", lambda *_: fixed)
    found = {r["feature"]: r["value"] for r in modeling.zero_variance_features(spark, large_dir).collect()}
    assert found == {"sack_rate": 0.25, "pass_rate": 0.0}


@pytest.mark.parametrize("kind,params", [("forest", {"numTrees": 10, "maxDepth": 5}), ("mlp", {"maxIter": 30})])
def test_other_learners_beat_chance(spark, large_dir, table, kind, params):
    found = modeling._learner_job(spark, large_dir, kind, 15, **params).toPandas().set_index("split")
    assert list(found.index) == ["train", "validation", "test"] and found.roc_auc["test"] > 0.7


def test_logistic_penalty_shrinks_the_model(spark, large_dir, table):
    free, held = (modeling.logistic_classifier(spark, large_dir, c).toPandas().set_index("split") for c in (1.0, 1e-9))
    assert free.accuracy["test"] > 0.7 > held.accuracy["test"]


def test_sweeps_choose_the_best_on_validation(spark, large_dir, table):
    sizes = modeling.pca_component_sweep(spark, large_dir, ks=(2, 15)).toPandas().set_index("k")
    assert 0 < sizes.explained_variance[2] < sizes.explained_variance[15] <= 1
    assert sizes.best.sum() == 1 and sizes.validation_auc[sizes.best].item() == sizes.validation_auc.max()
    settings = [("epa_per_play", 1), ("explosive_rate", 5)]
    momenta = modeling.momentum_sweep(spark, large_dir, settings).toPandas()
    assert list(zip(momenta.metric, momenta.span)) == settings
    assert momenta.chosen.sum() == 1 and momenta.validation_auc[momenta.chosen].item() == momenta.validation_auc.max()
    # The second setting is that of the table itself.
    s = splits_for(table)
    fitted = modeling.M.build_pipeline(FEATURE_COLUMNS, "gbt", "win", 15).fit(s.rows(table, "train"))
    scored = modeling.M.score(fitted, s.rows(table, "validation"))
    assert scored.where("predicted_win = win").count() / scored.count() == pytest.approx(momenta.validation_accuracy[1], abs=0.02)


def test_search_averages_the_folds(spark, large_dir, table, monkeypatch):
    small = {"forest": {"numTrees": 5, "maxDepth": 3}, "gbt": {"maxIter": 2}, "mlp": {"layers_hidden": (5,), "maxIter": 10}}
    monkeypatch.setattr(modeling, "_candidates", lambda family, n: [small[family]])
    found = modeling.random_search_cv(spark, large_dir, 1, n_folds=2).toPandas()
    assert sorted(found.family) == ["forest", "gbt", "mlp"] and found.best.all()
    assert all(len(r.fold_aucs) == 2 and r.mean_auc == pytest.approx(sum(r.fold_aucs) / 2) and r.mean_auc > 0.6 for r in found.itertuples())


def test_search_fits_all_folds_side_by_side(spark, large_dir, table, monkeypatch):
    small = {"forest": {"numTrees": 2, "maxDepth": 2}, "gbt": {"maxIter": 1}, "mlp": {"layers_hidden": (3,), "maxIter": 2}}
    learner, all_there = modeling.M.learner, Barrier(6)

    def waiting(*args, **params):
        all_there.wait(60)
        return learner(*args, **params)

    monkeypatch.setattr(modeling, "_candidates", lambda family, n: [small[family]])
    monkeypatch.setattr(modeling.M, "learner", waiting)
    assert modeling.random_search_cv(spark, large_dir, 1, n_folds=2).count() == 3


def test_folds_train_on_earlier_seasons(spark, large_dir, table):
    found = modeling.expanding_season_folds(spark, large_dir).toPandas()
    for _, fold in found.groupby("fold"):
        train, held = (fold.season[fold.role == role] for role in ("train", "validation"))
        assert len(train) and len(held) and train.max() < held.min()
    assert found.fold.nunique() == 3 and set(found.season) <= set(splits_for(table).train)


def test_boosted_models_score_every_test_row(spark, large_dir, table, test_rows):
    won = modeling.gbt_classifier(spark, large_dir).toPandas()
    assert sorted(won[KEYS].itertuples(index=False)) == sorted(test_rows[KEYS].itertuples(index=False))
    assert won.win_probability.between(0, 1).all() and ((won.win_probability > 0.5) == won.win).mean() > 0.7
    by = modeling.gbt_regressor(spark, large_dir).toPandas()
    assert len(by) == test_rows.point_diff.notna().sum()
    assert (by.predicted_diff - by.point_diff).abs().mean() < (test_rows.point_diff - test_rows.point_diff.mean()).abs().mean()


def test_chosen_weeks_are_scored(spark, large_dir, table):
    found = modeling.score_upcoming_games(spark, large_dir, 2023, [3, 4]).toPandas()
    assert len(found) == table.where("season = 2023 AND week IN (3, 4)").count() > 0
    assert (found.predicted_win == (found.win_probability > 0.5)).all()


def test_every_row_has_a_game_context(spark, large_dir, table):
    found = clusters.game_context_clusters(spark, large_dir).toPandas()
    assert len(found) == table.count() and set(found.cluster) == {0, 1, 2, 3}


def test_matchups_have_opposed_chances(spark, large_dir, table):
    found = clusters.matchup_answers(spark, large_dir).toPandas()
    assert len(found) and found.request_id.is_unique
    assert (found.team_a_win_probability + found.team_b_win_probability).round(1).eq(100).all()
    assert found.confidence.between(50, 95).all() and (found.key_factors.map(len) == 3).all()
