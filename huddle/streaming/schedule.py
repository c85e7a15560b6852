"""Streaming ingestion of the schedule change feed.

Each micro-batch adds its newest version of every game to the schedule table,
in a folder of its own that a repeated batch overwrites. The current schedule
is the newest version of each game over all batches, so a version that arrives
late never replaces a newer one, in whatever order batches come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators.current import current_schedule
from huddle.sources.tables import GAMES
from huddle.streaming.plays import batch_path

GAME_COLUMNS = [f.name for f in GAMES.fields]


def schedule_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Schedule versions from a landing folder as a stream."""
    return spark.readStream.schema(GAMES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


class ScheduleSink:
    """``foreachBatch`` sink that upserts micro-batches into the current schedule table."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        current_schedule(batch.select(*GAME_COLUMNS)).write.mode("overwrite").parquet(batch_path(self.table_dir, batch_id))


def read_current_schedule(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current schedule: the newest version of every game over all stored batches."""
    return current_schedule(spark.read.schema(GAMES).parquet(table_dir).select(*GAME_COLUMNS))
