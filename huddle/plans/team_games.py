"""Jobs of the team-game build: clean plays, rollups, opponents and labels.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.assemble import LABEL_COLUMNS, join_allowed
from huddle.operators.prepare import PREPARED_COLUMNS
from huddle.operators.rollup import DEFENCE_COLUMNS, KEYS, OFFENCE_COLUMNS
from huddle.plans.inputs import team_game_inputs


def prepared_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current run and pass plays with known EPA and their per-play flags."""
    return team_game_inputs(spark, base_dir, store=()).prepared.select(*PREPARED_COLUMNS)


def offence_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game and team in possession: counts, yards, EPA and twelve rates."""
    return team_game_inputs(spark, base_dir, store=()).offence.select(*KEYS, *OFFENCE_COLUMNS)


def defence_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game and defending team: what the defence allowed."""
    return team_game_inputs(spark, base_dir, store=()).defence.select(*KEYS, *DEFENCE_COLUMNS)


def opponent_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept team-game row with its opponent by exact schedule codes."""
    return team_game_inputs(spark, base_dir, store=()).labelled.select(*KEYS, "opponent")


def labelled_team_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-game rows with home flag, oriented scores, point difference and win."""
    return team_game_inputs(spark, base_dir, store=()).labelled.select(*KEYS, "opponent", *LABEL_COLUMNS)


def offence_defence_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team-game row with the opponent's defence row of the same game."""
    inputs = team_game_inputs(spark, base_dir, store=("pairs",))
    rows = inputs.labelled.select(*KEYS, "opponent")
    return join_allowed(rows, inputs.defence, "opponent")


def own_defence_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each offence row with what the team's own defence allowed in that game."""
    inputs = team_game_inputs(spark, base_dir, store=("pairs",))
    rows = inputs.offence.select(*KEYS)
    return join_allowed(rows, inputs.defence, "own")


def distinct_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (season, week) of prepared plays with game and team-row counts."""
    inputs = team_game_inputs(spark, base_dir)
    games = inputs.pairs.groupBy("season", "week").agg(F.countDistinct("game_id").alias("n_games"))
    rows = inputs.offence.groupBy("season", "week").agg(F.count(F.lit(1)).alias("n_team_rows"))
    return games.join(rows, ["season", "week"], "left").select(
        "season", "week", "n_games", F.coalesce("n_team_rows", F.lit(0)).cast("bigint").alias("n_team_rows")
    )
