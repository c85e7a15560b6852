"""Ingestion jobs: clean play and schedule tables, schedule merges, season refresh.

Each job writes its table below the shared work folder (one folder per input
folder) and returns the stored rows, read back from the table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.current import current_plays_by_game, current_schedule, plays_without_keys
from huddle.operators.rollup import KEYS
from huddle.plans.inputs import team_game_inputs
from huddle.sources import store
from huddle.sources.tables import GAMES, PLAYS, read_games, read_plays

PLAY_COLUMNS = [f.name for f in PLAYS.fields]
GAME_COLUMNS = [f.name for f in GAMES.fields]


def ingest_play_table(spark: SparkSession, plays: DataFrame, table: str, rejected: str) -> dict:
    """Write the clean play table from raw messages and set aside rows without keys.

    The clean table holds one row per (game_id, play_id), the latest message,
    NaN epa as null; its seasons are replaced, others kept. Returns the counts
    of rows read, exact repeats, superseded versions, set aside and written.
    """
    store.write_seasons(current_plays_by_game(plays, in_order=True), table, gathered=True)
    plays_without_keys(plays).write.mode("overwrite").parquet(rejected)
    # The counts need the key columns only.
    versions = plays.groupBy("game_id", "play_id", "received_at").count()
    per_play = versions.groupBy("game_id", "play_id").agg(F.sum("count").alias("messages"), F.count("*").alias("versions"))
    keyed = F.col("game_id").isNotNull() & F.col("play_id").isNotNull()
    total = lambda column, condition: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
    n = per_play.agg(
        total("messages", F.lit(True)).alias("read"), total("messages", keyed).alias("keyed"), total("versions", keyed).alias("versions"), F.count_if(keyed).alias("plays")
    ).first()
    report = {
        "rows_read": n["read"],
        "rows_set_aside": n["read"] - n["keyed"],
        "rows_repeated": n["keyed"] - n["versions"],
        "rows_superseded": n["versions"] - n["plays"],
        "rows_written": n["plays"],
    }
    spark.createDataFrame([(json.dumps(report),)], "record string").write.mode("overwrite").text(table + "_report")
    return report


def ingest_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean play table: one current row per play, NaN epa as null, keyless rows set aside."""
    table = store.table_dir(spark, base_dir, "plays")
    ingest_play_table(spark, read_plays(spark, base_dir), table, store.table_dir(spark, base_dir, "plays_rejected"))
    return store.read_stored(spark, table, PLAYS, PLAY_COLUMNS)


def ingest_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current schedule table: one row per game, the latest version."""
    table = store.table_dir(spark, base_dir, "schedule")
    store.write_seasons(current_schedule(read_games(spark, base_dir)), table)
    return store.read_stored(spark, table, GAMES, GAME_COLUMNS)


def median_update_time(games: DataFrame):
    """The median ``updated_at`` of the feed (a bounded-memory percentile)."""
    return games.agg(F.percentile_approx("updated_at", 0.5, 10000).alias("t")).first()["t"]


def merge_score_updates(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Schedule table built from versions before ``cutoff``, then the later versions merged in.

    The default cutoff is the median update time. The merged table equals the
    current schedule over all versions, and merging the same batch again
    changes nothing.
    """
    games = read_games(spark, base_dir).where(F.col("game_id").isNotNull())
    t = cutoff if cutoff is not None else median_update_time(games)
    table = store.table_dir(spark, base_dir, "schedule_merged")
    store.write_seasons(current_schedule(games.where(F.col("updated_at") < F.lit(t))), table)
    batch = games.where(F.col("updated_at") >= F.lit(t))
    store.merge_latest(spark, table, batch, ["game_id"], "updated_at", GAMES)
    return store.read_stored(spark, table, GAMES, GAME_COLUMNS)


REFRESH_COLUMNS = [*KEYS, "opponent", "win", "point_diff", "team_is_home", "team_score", "opp_score"]


def weekly_refresh(spark: SparkSession, base_dir: str, season: int | None = None) -> DataFrame:
    """Recompute the labelled team-game rows of one season and replace only that partition.

    Every row of a season derives from that season's games, so the plays and
    games are read for that season only (season is a game attribute shared by
    all its plays); the partition is then replaced, leaving other seasons as
    stored. Rerunning after a stop rewrites the same partition.
    """
    if season is None:
        season = read_plays(spark, base_dir).agg(F.max("season")).first()[0]
    inputs = team_game_inputs(spark, base_dir, seasons=[season])
    rows = inputs.labelled.where(F.col("season") == F.lit(season)).select(*REFRESH_COLUMNS)
    table = store.table_dir(spark, base_dir, "labelled_team_games")
    store.write_seasons(rows, table)
    stored = spark.read.parquet(table).where(F.col("season") == F.lit(season))
    return stored.select(*REFRESH_COLUMNS)

