"""Model jobs on thirteen seasons: held-out accuracy, exact round trips and stated laws."""

import numpy as np
import pytest

from huddle.plans import clusters, modeling

KEYS = ["season", "week", "game_id", "team"]


@pytest.fixture(scope="module")
def classifier_metrics(spark, large_dir):
    return modeling.train_evaluate_classifier(spark, large_dir).toPandas().set_index("split")


def test_classifier_beats_chance_on_held_out_seasons(classifier_metrics):
    m = classifier_metrics
    assert list(m.index) == ["train", "validation", "test"]
    assert ((m[["accuracy", "roc_auc"]] >= 0) & (m[["accuracy", "roc_auc"]] <= 1)).all().all()
    assert m.loc["test", "roc_auc"] > 0.6
    assert m.loc["train", "roc_auc"] >= m.loc["test", "roc_auc"] - 0.05


def test_scoring_is_consistent_and_round_trips_exactly(spark, large_dir, classifier_metrics):
    scored = modeling.batch_scoring(spark, large_dir).toPandas()
    assert ((scored.win_probability >= 0) & (scored.win_probability <= 1)).all()
    assert (scored.predicted_win == (scored.win_probability > 0.5).astype(int)).all()
    rt = modeling.model_roundtrip(spark, large_dir).toPandas()
    assert len(rt) == classifier_metrics.loc["test", "n_rows"]
    assert (rt.p_before == rt.p_after).all()


def test_season_answers_follow_the_confidence_rule(spark, large_dir, classifier_metrics):
    ans = modeling.season_answers(spark, large_dir).toPandas()
    assert len(ans) > 0
    assert ans.confidence.between(50, 95).all()
    assert (ans.win_probability == ans.win_probability.round(3)).all()


def test_regressor_beats_the_train_mean(spark, large_dir):
    from huddle.ml.splits import splits_for
    from huddle.plans.modeling import model_table

    table = model_table(spark, large_dir)
    s = splits_for(table)
    pdf = table.select("season", "point_diff").toPandas().dropna()
    train_mean = pdf[pdf.season.isin(s.train)].point_diff.mean()
    baseline = (pdf[pdf.season.isin(s.test)].point_diff - train_mean).abs().mean()
    m = modeling.train_evaluate_regressor(spark, large_dir).toPandas().set_index("split")
    assert (m["mae"] >= 0).all()
    assert m.loc["test", "mae"] < baseline


def test_team_style_clusters_are_nearest_centre_assignments(spark, large_dir):
    from huddle.ml.splits import splits_for
    from huddle.plans.clusters import STYLE_MEASURES
    from huddle.plans.modeling import model_table

    out = clusters.team_style_clusters(spark, large_dir).toPandas()
    assert out.cluster.nunique() == 6
    table = model_table(spark, large_dir)
    train = splits_for(table).rows(table, "train").toPandas()
    means = train.groupby("team")[STYLE_MEASURES].apply(lambda g: g.astype(float).fillna(0.0).mean())
    z = (means - means.mean()) / means.std(ddof=1).replace(0, 1.0)
    z = z.loc[out.team]
    labels = out.cluster.to_numpy()
    centres = np.stack([z.to_numpy()[labels == c].mean(axis=0) for c in range(6)])
    dist = ((z.to_numpy()[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == labels).all()
