"""Season splits, folds and the model pipeline on real tables with explicit splits."""

import pytest
from pyspark.ml import PipelineModel

from huddle.ml import model as M
from huddle.ml.metrics import exact_auc
from huddle.ml.splits import SplitError, check_splits, default_splits, expanding_folds
from huddle.operators.dataset import FEATURE_COLUMNS, feature_columns
from huddle.plans.features import build_team_game_dataset


@pytest.mark.parametrize("n", [5, 6, 7, 8])
def test_default_splits_refuse_fewer_than_nine_seasons(n):
    with pytest.raises(SplitError):
        default_splits(list(range(2000, 2000 + n)))


def test_default_splits_and_overlap():
    s = default_splits(list(range(2012, 2025)))
    assert s.train == list(range(2012, 2018)) and s.validation == [2018, 2019] and s.test == list(range(2020, 2025))
    with pytest.raises(SplitError):
        check_splits([1, 2], [2], [3])


def test_expanding_folds_train_on_earlier_seasons():
    folds = expanding_folds(list(range(2012, 2018)), 3)
    assert folds == [([2012, 2013, 2014], [2015]), ([2012, 2013, 2014, 2015], [2016]),
                     ([2012, 2013, 2014, 2015, 2016], [2017])]


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (0.5, 0), (0.9, 1)], "s double, y int")
    assert exact_auc(df, "s", "y") == pytest.approx((1 + 0.5 + 1 + 1) / 4)


def test_model_table_has_the_52_features(spark, mid_dir):
    table = build_team_game_dataset(spark, mid_dir)
    assert feature_columns(table) == FEATURE_COLUMNS and len(FEATURE_COLUMNS) == 52


def test_classifier_roundtrip_keeps_features_and_scores(spark, mid_dir, tmp_path):
    table = build_team_game_dataset(spark, mid_dir).checkpoint()
    splits = check_splits([2022], [2023], [2024])
    fitted, scored, rows = M.fit_classifier(table, FEATURE_COLUMNS, splits, "gbt", 15, maxIter=20)
    by = {r[0]: r for r in rows}
    assert by["test"][1] == table.where("season = 2024").count()
    assert 0.0 <= by["test"][3] <= 1.0 and by["train"][3] >= by["test"][3] - 0.05
    path = M.save_model(spark, fitted, str(tmp_path / "models"), "t", {"x": 1}, mid_dir)
    loaded = PipelineModel.load(path)
    assert M.pipeline_features(loaded) == FEATURE_COLUMNS
    a = M.score(fitted, table).select("game_id", "team", "win_probability").toPandas()
    b = M.score(loaded, table).select("game_id", "team", "win_probability").toPandas()
    assert a.sort_values(["game_id", "team"])["win_probability"].tolist() == b.sort_values(["game_id", "team"])[
        "win_probability"
    ].tolist()
    assert M.newest_model_path(spark, str(tmp_path / "models"), "t", mid_dir) == path
