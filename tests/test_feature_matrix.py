"""Feature matrix, standardisation and components against numpy brute force."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from huddle.ml import model as M
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.operators.rolling import momentum
from huddle.plans.features import build_team_game_dataset
from huddle.plans.modeling import feature_long_rows, standardise_long, with_momenta

KEYS = ["season", "week", "game_id", "team"]


@pytest.fixture(scope="module")
def table(spark, mid_dir):
    return build_team_game_dataset(spark, mid_dir).checkpoint()


@pytest.fixture(scope="module")
def wide(table):
    return table.toPandas().sort_values(KEYS).reset_index(drop=True)


def test_feature_long_has_52_rows_per_team_game_and_zero_for_nulls(table, wide):
    long = feature_long_rows(table).toPandas()
    assert len(long) == 52 * len(wide)
    assert set(long.groupby(KEYS).size()) == {52}
    piv = long.pivot_table(index=KEYS, columns="feature", values="value").reset_index().sort_values(KEYS)
    expected = wide[FEATURE_COLUMNS].astype(float).fillna(0.0).to_numpy()
    assert np.allclose(piv[FEATURE_COLUMNS].to_numpy(), expected)


def test_standardisation_uses_training_mean_and_population_sd(table, wide):
    train = [2022]
    z = standardise_long(feature_long_rows(table), train).toPandas()
    x = wide[FEATURE_COLUMNS].astype(float).fillna(0.0)
    tr = x[wide["season"].isin(train)]
    mu, sd = tr.mean(), tr.std(ddof=0)
    want = (x - mu) / sd.where(sd > 0, 1.0)
    piv = z.pivot_table(index=KEYS, columns="feature", values="z").reset_index().sort_values(KEYS)
    assert np.allclose(piv[FEATURE_COLUMNS].to_numpy(), want.to_numpy(), atol=1e-9)
    zt = piv[wide["season"].isin(train).to_numpy()][FEATURE_COLUMNS]
    assert np.allclose(zt.mean().to_numpy(), 0.0, atol=1e-9)


def test_components_match_numpy_eigenvectors(spark, table, wide):
    train_rows = table.where("season = 2022")
    fitted = Pipeline(stages=M.feature_stages(FEATURE_COLUMNS, 15)).fit(train_rows)
    load = M.component_loadings(spark, fitted, FEATURE_COLUMNS).toPandas()
    x = wide[wide["season"] == 2022][FEATURE_COLUMNS].astype(float).fillna(0.0).to_numpy()
    sd = x.std(axis=0, ddof=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratios = vals / vals.sum()
    for j in range(5):
        v = vecs[:, j] * (1 if vecs[np.abs(vecs[:, j]).argmax(), j] >= 0 else -1)
        got = load[load.component == j + 1].set_index("feature").loc[FEATURE_COLUMNS]
        assert np.allclose(got["loading"].to_numpy(), v, atol=1e-6)
        assert got["variance_ratio"].iloc[0] == pytest.approx(ratios[j], abs=1e-9)


def test_pre_match_table_uses_earlier_games_only(spark, mid_dir):
    pre = build_team_game_dataset(spark, mid_dir, feature_timing="pre_match").toPandas()
    same = build_team_game_dataset(spark, mid_dir).toPandas()
    same = same.sort_values(KEYS).reset_index(drop=True)
    pre = pre.sort_values(KEYS).reset_index(drop=True)
    for team, g in same.sort_values(["team", "season", "week", "game_id"]).groupby("team"):
        want = g["epa_per_play"].expanding().mean().shift(1).to_numpy()
        got = pre.set_index(KEYS).loc[[tuple(r) for r in g[KEYS].to_numpy()], "epa_per_play"].to_numpy()
        assert np.allclose(np.nan_to_num(got, nan=-9), np.nan_to_num(want, nan=-9))


def test_normalised_codes_keep_every_row_with_its_opponent(spark, large_dir):
    plain = build_team_game_dataset(spark, large_dir)
    fixed = build_team_game_dataset(spark, large_dir, normalise_codes=True)
    assert fixed.count() >= plain.count()
    own = fixed.where("opponent = team").count()
    assert own == 0


def test_build_from_stored_clean_plays_equals_build_from_raw(spark, mid_dir, tmp_path):
    from huddle.operators.current import current_plays
    from huddle.sources.store import write_seasons
    from huddle.sources.tables import read_plays

    path = str(tmp_path / "clean_plays")
    write_seasons(current_plays(read_plays(spark, mid_dir)), path)
    raw = build_team_game_dataset(spark, mid_dir).toPandas().sort_values(KEYS).reset_index(drop=True)
    clean = build_team_game_dataset(spark, mid_dir, clean_plays=path).toPandas().sort_values(KEYS).reset_index(drop=True)
    assert raw.shape == clean.shape
    num = [c for c in raw.columns if c not in KEYS and raw[c].dtype.kind in "fi"]
    assert np.allclose(raw[num].to_numpy(dtype=float), clean[num].to_numpy(dtype=float), equal_nan=True)


def test_momenta_of_all_settings_equal_those_of_each(spark):
    rows = spark.createDataFrame(
        [(2020 + i // 20, i % 20, f"g{i}", team, (i * 7 % 11) / 10, None if i % 6 == 0 else (i * 5 % 13) / 10, f"note {i}") for i in range(50) for team in ("A", "B")],
        "season int, week int, game_id string, team string, epa_per_play double, success_rate double, note string")
    settings = [("epa_per_play", 1), ("success_rate", 3), ("epa_per_play", 5)]
    found = with_momenta(rows, settings, ["a", "b", "c"])
    assert found.columns == [*rows.columns, "a", "b", "c"]
    for (metric, span), column in zip(settings, "abc"):
        alone = momentum(rows, metric, span)
        assert sorted(found.select(*rows.columns, column).collect(), key=str) == sorted(alone.collect(), key=str)
