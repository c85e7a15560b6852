"""Jobs on inputs that change, lack columns, have long histories or too few seasons."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from huddle.ml.splits import SplitError
from huddle.operators.dataset import team_game_dataset
from huddle.operators.rolling import ema
from huddle.plans import checks, modeling, team_games
from huddle.plans.inputs import team_game_inputs


def test_average_over_a_history_of_5000_rows(spark):
    values = np.random.default_rng(1).normal(size=5000)
    rows = pd.DataFrame({"team": "A", "season": 1, "week": range(5000), "game_id": "g", "m": values})
    got = ema(spark.createDataFrame(rows), "m", "e", 5, lagged=False).orderBy("week").toPandas()["e"]
    assert np.allclose(got, pd.Series(values).ewm(span=5, adjust=False).mean())


def test_too_few_seasons_stop_split_jobs(spark, mid_dir):
    for job in (checks.season_splits, checks.mae_by_split, modeling.expanding_season_folds):
        with pytest.raises(SplitError):
            job(spark, mid_dir)


def test_new_rows_are_seen_within_a_session_and_absent_dropbacks_fall_back(spark, small_dir, tmp_path):
    plays = spark.read.parquet(f"{small_dir}/plays.parquet")
    spark.read.parquet(f"{small_dir}/games.parquet").write.parquet(str(tmp_path / "games.parquet"))
    path = str(tmp_path / "plays.parquet")
    plays.write.parquet(path)
    before = team_games.offence_rollup(spark, str(tmp_path)).count()
    one_game = plays.where("play_type = 'pass'").first()["game_id"]
    plays.where(F.col("game_id") == one_game).drop("qb_dropback").write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    after = team_games.prepared_plays(spark, str(tmp_path)).toPandas()
    assert team_games.offence_rollup(spark, str(tmp_path)).count() == 2 < before
    assert after["dropback"].sum() > 0 and (after["dropback"] == after["is_pass"]).all()


def test_momentum_is_the_same_before_and_after_the_match(spark, small_dir):
    inputs = team_game_inputs(spark, small_dir)
    keys = ["season", "week", "game_id", "team"]
    tables = [team_game_dataset(inputs.labelled, inputs.defence, feature_timing=t).select(*keys, "momentum_score").toPandas().sort_values(keys, ignore_index=True) for t in ("same_match", "pre_match")]
    assert len(tables[0]) > 0
    pd.testing.assert_frame_equal(*tables)


def test_search_candidates_differ():
    for family in modeling.SEARCH_SPACES:
        candidates = [str(c) for c in modeling._candidates(family, 20)]
        assert len(set(candidates)) == 20
