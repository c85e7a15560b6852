"""Shared plan fragments: the clean inputs every job starts from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.assemble import labelled_team_games
from huddle.operators.current import current_plays, current_schedule
from huddle.operators.prepare import PLAY_INPUT_COLUMNS, prepare_plays
from huddle.operators.rollup import offence_rollup, defence_rollup, play_pairs
from huddle.operators.codes import normalise_schedule
from huddle.session import checkpointed
from huddle.sources.tables import PLAYS, read_aliases, read_games, read_plays, read_teams


# Schedule columns the team-game build needs.
SCHEDULE_COLUMNS = ["game_id", "season", "week", "home_team", "away_team", "home_score", "away_score", "updated_at"]


@dataclass
class TeamGameInputs:
    """The stages of the team-game build over one input folder.

    The per-game pre-aggregate and the labelled rows feed several branches
    (both rollups; joins, standings and windows). Both are small next to the
    plays, and those named in ``store`` are checkpointed when first asked for.
    A job that uses a stage once leaves it out, as writing it only costs time.
    """

    plays: DataFrame
    current: DataFrame
    prepared: DataFrame
    schedule: DataFrame
    store: tuple[str, ...] = ("pairs", "labelled")

    def _stage(self, name: str, rows: DataFrame) -> DataFrame:
        return checkpointed(rows) if name in self.store else rows

    @cached_property
    def pairs(self) -> DataFrame:
        return self._stage("pairs", play_pairs(self.prepared))

    @cached_property
    def offence(self) -> DataFrame:
        return offence_rollup(self.prepared, self.pairs)

    @cached_property
    def defence(self) -> DataFrame:
        return defence_rollup(self.prepared, self.pairs)

    @cached_property
    def labelled(self) -> DataFrame:
        return self._stage("labelled", labelled_team_games(self.offence, self.schedule))


def team_game_inputs(
    spark: SparkSession,
    base_dir: str,
    schedule: DataFrame | None = None,
    seasons: list[int] | None = None,
    normalise_codes: bool = False,
    clean_plays: str | None = None,
    store: tuple[str, ...] = TeamGameInputs.store,
) -> TeamGameInputs:
    """Build the stages from the plays and games tables in ``base_dir``.

    ``seasons`` restricts both tables at the scan (a season is an attribute of
    the game, shared by all its plays and versions). ``normalise_codes``
    rewrites legacy schedule codes to current team codes through the alias
    table before opponents and labels are attached; by default codes compare
    exactly as stored.

    ``clean_plays`` names a stored clean play table (written by the play
    ingestion, one current row per play): the build then reads it instead of
    the raw messages and skips the deduplication shuffle, which is the
    largest cost of the build on a big feed.

    ``store`` names the stages that the job uses more than once.
    """
    if clean_plays is not None:
        plays = spark.read.schema(PLAYS).parquet(clean_plays)
    else:
        plays = read_plays(spark, base_dir)
    if seasons is not None:
        plays = plays.where(F.col("season").isin(list(seasons)))
    present = [c for c in PLAY_INPUT_COLUMNS if c in plays.columns]
    if clean_plays is not None:
        current = plays.select(*present)
    else:
        current = current_plays(plays.select(*present))
    prepared = prepare_plays(current)
    if schedule is None:
        games = read_games(spark, base_dir)
        if seasons is not None:
            games = games.where(F.col("season").isin(list(seasons)))
        schedule = current_schedule(games, SCHEDULE_COLUMNS)
    if normalise_codes:
        schedule = normalise_schedule(schedule, read_aliases(spark, base_dir), read_teams(spark, base_dir))
    return TeamGameInputs(plays, current, prepared, schedule, store)
