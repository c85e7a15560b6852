"""Operator tests on small hand-made rows, including the odd cases."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from huddle.operators.current import current_plays, latest_per_key
from huddle.operators.prepare import prepare_plays
from huddle.operators.rolling import ema, lagged_mean, momentum
from huddle.operators.rollup import rollups
from huddle.operators.strength import add_opponent_strength, standings
from huddle.sources.tables import PLAYS

T0 = dt.datetime(2024, 9, 1, 12, 0, 0)


def _series(spark, values, team="A", season=2020):
    rows = [(team, season, i + 1, f"g{i:03d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "team string, season int, week int, game_id string, m double")


def test_ema_gap_rule_matches_worked_example(spark):
    out = ema(_series(spark, [1.0, 2.0, None, 4.0, 8.0]), "m", "e", 5).orderBy("week").toPandas()["e"].tolist()
    assert math.isnan(out[0])
    assert out[1:] == pytest.approx([1.0, 4 / 3, 4 / 3, 52 / 21], abs=1e-12)


def test_ema_matches_recursive_definition_on_random_series(spark):
    rnd = random.Random(7)
    for span in (1, 3, 5, 7):
        values = [None if rnd.random() < 0.2 else rnd.uniform(-2, 2) for _ in range(40)]
        got = ema(_series(spark, values), "m", "e", span).orderBy("week").toPandas()["e"].tolist()
        alpha = 2 / (span + 1)
        y, w, want = None, 1.0, [None]
        for s in values[:-1]:
            if s is None:
                if y is not None:
                    w *= 1 - alpha
            elif y is None:
                y, w = s, 1.0
            else:
                d = w * (1 - alpha)
                y, w = (d * y + alpha * s) / (d + alpha), 1.0
            want.append(y)
        for g, x in zip(got, want):
            if x is None:
                assert g is None or math.isnan(g)
            else:
                assert g == pytest.approx(x, abs=1e-12)


def test_ema_two_games_in_one_week_ordered_by_game_id(spark):
    rows = [("A", 2020, 1, "g2", 2.0), ("A", 2020, 1, "g1", 1.0), ("A", 2020, 2, "g3", 3.0)]
    df = spark.createDataFrame(rows, "team string, season int, week int, game_id string, m double")
    out = {r["game_id"]: r["e"] for r in ema(df, "m", "e", 1).collect()}
    assert out == {"g1": None, "g2": 1.0, "g3": 2.0}


def test_lagged_mean_never_uses_current_row(spark):
    df = _series(spark, [1.0, 3.0, None, 5.0])
    out = lagged_mean(df, "m", "p").orderBy("week").toPandas()["p"].tolist()
    assert math.isnan(out[0]) and out[1:] == [1.0, 2.0, 2.0]


def test_momentum_is_zero_for_first_three_rows_and_constant_metric(spark):
    varied = momentum(_series(spark, [0.1, 0.5, 0.2, 0.9, 0.3, 0.7, 0.4]), "m", 5).orderBy("week").toPandas()
    assert varied["momentum_score"].tolist()[:3] == [0.0, 0.0, 0.0]
    flat = momentum(_series(spark, [0.25] * 8), "m", 5).toPandas()
    assert set(flat["momentum_score"]) == {0.0}


def test_momentum_does_not_look_ahead(spark):
    base = [0.1, 0.5, 0.2, 0.9, 0.3, 0.7, 0.4, 0.6]
    changed = base[:5] + [5.0, 5.0, 5.0]
    a = momentum(_series(spark, base), "m", 5).orderBy("week").toPandas()["momentum_score"].tolist()
    b = momentum(_series(spark, changed), "m", 5).orderBy("week").toPandas()["momentum_score"].tolist()
    assert a[:6] == b[:6]


def _play(game_id, play_id, received, **kw):
    base = {c.name: None for c in PLAYS.fields}
    base.update(game_id=game_id, play_id=play_id, season=2024, week=1, league="L1", received_at=received)
    base.update(kw)
    return tuple(base[c.name] for c in PLAYS.fields)


def test_current_plays_keeps_latest_version_and_drops_keyless(spark):
    rows = [
        _play("G1", 1, T0, epa=0.5, play_type="pass"),
        _play("G1", 1, T0 + dt.timedelta(hours=5), epa=1.5, play_type="pass"),
        _play("G1", 1, T0 + dt.timedelta(hours=5), epa=1.5, play_type="pass"),
        _play("G1", 2, T0, epa=float("nan"), play_type="run"),
        _play(None, 3, T0, epa=0.1, play_type="run"),
        _play("G1", None, T0, epa=0.1, play_type="run"),
    ]
    out = current_plays(spark.createDataFrame(rows, PLAYS)).orderBy("play_id").toPandas()
    assert out["play_id"].tolist() == [1, 2]
    assert out["epa"].iloc[0] == 1.5
    assert out["epa"].isna().iloc[1]


def test_latest_per_key_ignores_row_order_and_repeats(spark):
    rnd = random.Random(3)
    rows = [(k, t, f"v{k}-{t}") for k in range(20) for t in range(rnd.randint(1, 4))]
    repeated = rows + rows[:10]
    rnd.shuffle(repeated)
    a = latest_per_key(spark.createDataFrame(rows, "k int, t int, v string"), ["k"], "t").toPandas()
    b = latest_per_key(spark.createDataFrame(repeated, "k int, t int, v string").repartition(5), ["k"], "t").toPandas()
    pd.testing.assert_frame_equal(a.sort_values("k").reset_index(drop=True), b.sort_values("k").reset_index(drop=True))


def test_prepare_fallbacks_when_columns_are_absent(spark):
    rows = [
        _play("G1", 1, T0, epa=0.5, play_type="pass", posteam="A", defteam="B", yards_gained=25.0, **{"pass": 1}),
        _play("G1", 2, T0, epa=-0.5, play_type="run", posteam="A", defteam="B", yards_gained=None, rush=1),
        _play("G1", 3, T0, epa=0.2, play_type="punt", posteam="A", defteam="B"),
    ]
    df = current_plays(spark.createDataFrame(rows, PLAYS)).drop("qb_dropback", "play_action")
    out = prepare_plays(df).orderBy("play_id").toPandas()
    assert out["play_id"].tolist() == [1, 2]
    assert out["dropback"].tolist() == [1, 0]
    assert out["play_action_pass"].tolist() == [0, 0]
    assert out["explosive"].tolist() == [1, 0]
    assert out["rush_yards"].isna().iloc[1]


def test_rollups_drop_null_teams_and_null_rates(spark):
    rows = [
        _play("G1", 1, T0, epa=0.5, play_type="pass", posteam="A", defteam="B", yards_gained=5.0, **{"pass": 1}),
        _play("G1", 2, T0, epa=0.5, play_type="run", posteam=None, defteam="A", yards_gained=3.0, rush=1),
    ]
    prepared = prepare_plays(current_plays(spark.createDataFrame(rows, PLAYS)))
    off, dfn = rollups(prepared)
    o = off.toPandas()
    assert o["team"].tolist() == ["A"]
    assert o["third_down_conv_rate"].isna().all() and o["rush_epa_per_play"].isna().all()
    assert sorted(dfn.toPandas()["team"].tolist()) == ["A", "B"]


def test_opponent_strength_defaults_and_byes(spark):
    rows = [
        (2020, 1, "g1", "A", "B", 0.5, 1), (2020, 1, "g1", "B", "A", -0.5, 0),
        (2020, 2, "g2", "A", "C", 0.1, 0), (2020, 2, "g2", "C", "A", 0.3, 1),
        (2020, 3, "g3", "B", "C", 0.2, 1), (2020, 3, "g3", "C", "B", 0.0, 0),
    ]
    df = spark.createDataFrame(rows, "season int, week int, game_id string, team string, opponent string, epa_per_play double, win int")
    st = standings(df).toPandas().set_index(["week", "team"])
    assert st.loc[(3, "A"), "n_games"] == 2 and st.loc[(3, "A"), "rank"] in (1, 2, 3)
    assert set(st.xs(3, level="week").index) == {"A", "B", "C"}
    out = add_opponent_strength(df).toPandas().set_index(["game_id", "team"])
    first = out.loc[("g1", "A")]
    assert (first["opp_season_epa_avg"], first["opp_recent_form_epa"], first["opp_win_pct_to_date"],
            first["opp_strength_ranking"]) == (0.0, 0.0, 0.5, 16.5)
    assert out.loc[("g2", "A"), "opp_win_pct_to_date"] == 0.5
    assert out.loc[("g3", "B"), "opp_season_epa_avg"] == pytest.approx(0.3)


def test_bucketed_rank_equals_plain_sort_with_ties_and_nulls(spark):
    from huddle.operators.strength import rank_teams

    rnd = random.Random(11)
    rows = []
    for week in range(2, 6):
        for t in range(300):
            v = None if rnd.random() < 0.05 else rnd.choice([0.1, 0.2, 0.25]) if rnd.random() < 0.3 else rnd.gauss(0, 1)
            rows.append((2020, week, f"T{t:03d}", v))
    snap = spark.createDataFrame(rows, "season int, week int, team string, epa_avg double")
    got = rank_teams(snap, buckets=7).toPandas()
    df = pd.DataFrame(rows, columns=["season", "week", "team", "epa_avg"])
    df["_key"] = df["epa_avg"].fillna(-float("inf"))
    df = df.sort_values(["season", "week", "_key", "team"], ascending=[True, True, False, True])
    df["want"] = df.groupby(["season", "week"]).cumcount() + 1
    merged = got.merge(df, on=["season", "week", "team"])
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["want"]).all()
