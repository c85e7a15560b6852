"""Team-game assembly: opponents, labels, and the allowed measures.

Opponents and labels both come from the schedule row of the game, so one join
on ``game_id`` serves both. Team codes compare exactly (case and spaces
count); normalise legacy codes first with ``huddle.operators.codes`` when the
useful meaning is wanted.

The schedule is never broadcast by hint: it grows with the data. Adaptive
execution turns the join into a broadcast at run time when the measured side
is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import flag
from huddle.operators.rollup import DEFENCE_COLUMNS, GAME_KEYS

LABEL_COLUMNS = ["team_is_home", "team_score", "opp_score", "point_diff", "win"]


def attach_schedule(team_games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add opponent and the labels from the game's schedule row (left join on game_id).

    opponent = away_team when the team is the home team, else home_team (null
    without a schedule row). Scores are oriented to the team; point_diff is null
    when a score is missing and win is 1 only for a positive point_diff.
    """
    sched = schedule.select(
        "game_id",
        F.col("home_team").alias("_home"),
        F.col("away_team").alias("_away"),
        F.col("home_score").alias("_hs"),
        F.col("away_score").alias("_as"),
    )
    joined = team_games.join(sched, "game_id", "left")
    is_home = F.col("team") == F.col("_home")
    home = flag(is_home)
    team_score = F.when(home == 1, F.col("_hs")).otherwise(F.col("_as"))
    opp_score = F.when(home == 1, F.col("_as")).otherwise(F.col("_hs"))
    point_diff = team_score - opp_score
    out = joined.select(
        "*",
        F.when(is_home, F.col("_away")).otherwise(F.col("_home")).alias("opponent"),
        home.alias("team_is_home"),
        team_score.cast("int").alias("team_score"),
        opp_score.cast("int").alias("opp_score"),
        point_diff.cast("int").alias("point_diff"),
        flag(point_diff > 0).alias("win"),
    )
    return out.drop("_home", "_away", "_hs", "_as")


def keep_one_per_opponent(rows: DataFrame) -> DataFrame:
    """One row per (season, week, game_id, opponent): the smallest team wins.

    Rows with a null opponent are all kept. The window partitions by the game,
    so it reuses the join's partitioning and holds at most a handful of rows.
    """
    w = Window.partitionBy(*GAME_KEYS, "opponent").orderBy("team")
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("opponent").isNull() | (F.col("_rn") == 1)).drop("_rn")


def labelled_team_games(offence: DataFrame, schedule: DataFrame) -> DataFrame:
    """Offence rows with opponent and labels, de-duplicated per opponent."""
    return keep_one_per_opponent(attach_schedule(offence, schedule))


def join_allowed(rows: DataFrame, defence: DataFrame, side: str = "opponent") -> DataFrame:
    """Add the 23 allowed measures from a defence rollup.

    ``side="opponent"`` takes the defence row of the opponent in the same game:
    those are the plays this team ran, so the allowed columns repeat its own
    offence where the join matches. ``side="own"`` takes the team's own defence
    row, what its defence allowed in that game.
    """
    d = defence.select(
        F.col("season").alias("_ds"), F.col("week").alias("_dw"), F.col("game_id").alias("_dg"),
        F.col("team").alias("_dteam"), *DEFENCE_COLUMNS,
    )
    key = "opponent" if side == "opponent" else "team"
    cond = (
        (F.col("season") == F.col("_ds")) & (F.col("week") == F.col("_dw")) & (F.col("game_id") == F.col("_dg"))
        & (F.col(key) == F.col("_dteam"))
    )
    return rows.join(d, cond, "left").drop("_ds", "_dw", "_dg", "_dteam")
