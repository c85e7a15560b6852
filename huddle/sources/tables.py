"""Declared schemas and readers for the input tables.

Every table is read with the schema below, never an inferred one, so a
malformed file fails at read time instead of changing column types downstream.
Columns missing from a file come back as nulls, except in plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYS = _schema(
    ("game_id", _S), ("play_id", _L), ("season", _I), ("week", _I), ("league", _S),
    ("posteam", _S), ("defteam", _S), ("qtr", _I), ("game_seconds_remaining", _I),
    ("down", _I), ("ydstogo", _I), ("yardline_100", _I), ("play_type", _S),
    ("yards_gained", _D), ("epa", _D), ("third_down_converted", _I), ("touchdown", _I),
    ("interception", _I), ("fumble_lost", _I), ("pass", _I), ("rush", _I),
    ("play_action", _I), ("shotgun", _I), ("qb_dropback", _I), ("sack", _I),
    ("desc", _S), ("received_at", _TS),
)

GAMES = _schema(
    ("game_id", _S), ("season", _I), ("week", _I), ("season_type", _S), ("league", _S),
    ("home_team", _S), ("away_team", _S), ("home_score", _I), ("away_score", _I),
    ("kickoff", _TS), ("venue", _S), ("updated_at", _TS),
)

TEAMS = _schema(
    ("id", _S), ("abbreviation", _S), ("name", _S), ("city", _S), ("conference", _S),
    ("division", _S), ("founded", _I), ("primary_color", _S), ("secondary_color", _S),
)

TEAM_ALIASES = _schema(
    ("alias", _S), ("team_id", _S), ("first_season", _I), ("last_season", _I),
)

LEAGUES = _schema(("league", _S), ("name", _S), ("tier", _I), ("region", _S))

MATCHUP_REQUESTS = _schema(
    ("request_id", _L), ("requested_at", _TS), ("team_a", _S), ("team_b", _S), ("source", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "plays": PLAYS,
    "games": GAMES,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "leagues": LEAGUES,
    "matchup_requests": MATCHUP_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plays with their declared types; columns that the files lack stay absent, as some measures have a fallback."""
    path = table_path(base_dir, "plays")
    there = set(spark.read.parquet(path).columns)
    return spark.read.schema(T.StructType([f for f in PLAYS.fields if f.name in there])).parquet(path)


def read_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games")


def read_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "teams")


def read_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "team_aliases")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "matchup_requests")
