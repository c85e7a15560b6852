"""Current plays from messages dealt by game, on hand-made messages."""

import datetime as dt

import pytest

from huddle.operators import current
from huddle.sources.tables import PLAYS


def _message(game_id, play_id, minute, season=2024, epa=0.5):
    row = dict.fromkeys(PLAYS.names) | {"game_id": game_id, "play_id": play_id, "season": season, "week": 1, "epa": epa, "received_at": dt.datetime(2024, 9, 1, 12, minute)}
    return tuple(row.values())


MESSAGES = [
    *[_message("G1", 1, 0)] * 3, _message("G1", 1, 5, epa=float("nan")), _message("G1", 2, 1), _message(None, 3, 2), _message("G1", None, 2),
    _message("G2", 1, 1, season=2023), _message("G2", 1, 2, season=2024), _message("G3", 1, 1, season=None), _message("G3", 1, 0), _message("G4", 1, 3),
]


@pytest.mark.parametrize("in_order", [False, True])
@pytest.mark.parametrize("most, named", [(1_000_000, 1_000), (2, 1_000), (1_000_000, 1)])
def test_plays_by_game_are_the_current_plays(spark, monkeypatch, most, named, in_order):
    monkeypatch.setattr(current, "MESSAGES_OF_A_TASK", most)
    monkeypatch.setattr(current, "NAMED_GAMES", named)
    plays = spark.createDataFrame(MESSAGES, PLAYS)
    got = current.current_plays_by_game(plays, in_order)
    assert got.columns == plays.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, current.current_plays(plays).collect()))


def test_clean_plays_travel_once_on_their_way_to_the_table(spark, tmp_path):
    from huddle.sources.store import write_seasons

    plays = spark.createDataFrame([_message(f"G{i}", 1, 0, season=2000 + i % 3) for i in range(30)], PLAYS)
    rows = current.current_plays_by_game(plays, in_order=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    write_seasons(rows, str(tmp_path / "plays"), gathered=True)
    assert spark.read.parquet(str(tmp_path / "plays")).count() == 30
