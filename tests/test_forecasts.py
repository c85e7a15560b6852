"""Forecasts, ratings, drift and importance against plain versions and stated laws."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from huddle.operators.drift import season_drift
from huddle.operators.ratings import adjusted_ratings

GAME = "season int, week int, game_id string, home_team string, away_team string, home_score int, away_score int"


def _shown(spark, rows, defence=False):
    """Rollup rows in which every measure has the same value."""
    from huddle.operators.rollup import DEFENCE_NAME, OFFENCE_RATES

    df = spark.createDataFrame(rows, "season int, week int, game_id string, team string, value double")
    return df.select("season", "week", "game_id", "team", *[F.col("value").alias(DEFENCE_NAME[r] if defence else r) for r in OFFENCE_RATES])


def test_ratings_solve_the_system_of_each_group(spark):
    rng = np.random.default_rng(3)
    teams = [f"T{i:02d}" for i in range(12)]
    games = [(2020, 1, str(i), *rng.choice(teams[:7] if i % 2 else teams[7:], 2, replace=False).tolist(), *rng.integers(0, 40, 2).tolist()) for i in range(60)]
    odd = [(2020, 1, "x", "T00", "T00", 9, 0), (2020, 1, "y", "T00", "T11", None, 3), (2021, 1, "z", "b", "a", 10, 4)]
    found = adjusted_ratings(spark.createDataFrame(games + odd, GAME)).toPandas().set_index(["season", "team"])
    system, margins, played = np.zeros((12, 12)), np.zeros(12), np.zeros(12)
    for _, _, _, home, away, hs, as_ in games:
        for a, b, m in ((home, away, hs - as_), (away, home, as_ - hs)):
            i, j = teams.index(a), teams.index(b)
            system[i, i] += 1
            system[i, j] -= 1
            margins[i] += m
            played[i] += 1
    want = np.linalg.pinv(system) @ margins
    got = found.loc[2020].loc[teams]
    assert np.allclose(got.rating, want, atol=1e-8) and (got.n_games == played).all()
    assert got.group_code.tolist() == ["T00"] * 7 + ["T07"] * 5
    assert found.loc[(2021, "b")].tolist() == ["a", 1, 3.0]


def test_ratings_of_a_long_chain_and_of_level_games(spark):
    chain = [(2020, 1, str(i), f"{i:04d}", f"{i + 1:04d}", 3, 0) for i in range(400)]
    level = [(2021, 1, "t", "a", "b", 5, 5)]
    found = adjusted_ratings(spark.createDataFrame(chain + level, GAME)).toPandas().sort_values(["season", "team"])
    assert np.allclose(np.diff(found[found.season == 2020].rating), -3, atol=1e-7)
    assert found[found.season == 2021].rating.tolist() == [0, 0]


def test_drift_equals_the_plain_distance(spark):
    rng = np.random.default_rng(5)
    rows = [(s, f, float(v)) for s in (2019, 2020, 2021) for f, step in (("fine", 1000), ("coarse", 3)) for v in rng.integers(0, step, 200) + s % 3]
    rows += [(s, "same", 1.0) for s in (2019, 2020, 2021)] + [(s, "rising", float(s)) for s in (2019, 2020, 2021)]
    found = season_drift(spark.createDataFrame(rows, "season int, feature string, value double")).toPandas()
    plain = pd.DataFrame(rows, columns=["season", "feature", "value"])
    assert len(found) == 8
    for r in found.itertuples():
        own = plain[(plain.feature == r.feature) & (plain.season == r.season)].value.to_numpy()
        earlier = plain[(plain.feature == r.feature) & (plain.season < r.season)].value.to_numpy()
        gap = max(abs((own <= v).mean() - (earlier <= v).mean()) for v in np.concatenate([own, earlier]))
        assert np.allclose([r.n_rows, r.season_mean, r.earlier_mean, r.distance], [len(own), own.mean(), earlier.mean(), gap])


def test_importance_of_a_used_an_unused_and_a_constant_feature(spark):
    from huddle.ml.importance import permutation_importance
    from huddle.ml.model import build_pipeline

    rng = np.random.default_rng(7)
    rows = [(i, float(x), float(y), 1.0, int(x + rng.normal() / 4 > 0)) for i, (x, y) in enumerate(rng.normal(size=(600, 2)))]
    df = spark.createDataFrame(rows, "id int, used double, unused double, constant double, win int")
    features = ["used", "unused", "constant"]
    model = build_pipeline(features, "logistic", k=None).fit(df)
    found = permutation_importance(model, df, features, ["id"]).toPandas().set_index("feature")
    assert found.importance["used"] > 0.3 and abs(found.importance["unused"]) < 0.05 and found.importance["constant"] == 0
    again = permutation_importance(model, df.repartition(3), features, ["id"]).toPandas().set_index("feature")
    assert again.importance.to_dict() == pytest.approx(found.importance.to_dict())
