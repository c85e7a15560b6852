"""Jobs for code hygiene, data-quality audits and split evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.ml import metrics
from huddle.ml.splits import splits_for
from huddle.operators import checks, codes
from huddle.operators.current import current_schedule
from huddle.operators.ratings import adjusted_ratings
from huddle.operators.rollup import KEYS, play_pairs
from huddle.plans.inputs import team_game_inputs
from huddle.sources.tables import read_aliases, read_games, read_plays, read_teams
from huddle.session import checkpointed

SCHEDULE_OUT = ["game_id", "season", "week", "home_team", "away_team", "home_score", "away_score"]


def _schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_schedule(read_games(spark, base_dir), [*SCHEDULE_OUT, "updated_at"])


def team_code_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current schedule with legacy codes rewritten to current team codes."""
    out = codes.normalise_schedule(_schedule(spark, base_dir), read_aliases(spark, base_dir), read_teams(spark, base_dir))
    return out.select(*SCHEDULE_OUT)


def schedule_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's rating per season from its margins, adjusted for all its opponents."""
    return adjusted_ratings(team_code_normalisation(spark, base_dir))


def unmatched_team_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schedule codes matching no team, per season, with the alias's team."""
    return codes.unmatched_codes(_schedule(spark, base_dir), read_teams(spark, base_dir), read_aliases(spark, base_dir))


def win_loss_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses and ties per team and season by current team codes."""
    return codes.win_loss_records(team_code_normalisation(spark, base_dir)).select(
        "season", "team", "games", "wins", "losses", "ties"
    )


def plays_without_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games with prepared plays but no current schedule row."""
    inputs = team_game_inputs(spark, base_dir)
    return checks.plays_without_schedule(play_pairs(inputs.prepared), inputs.schedule)


def match_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Played games and whether both sides have a team-game row."""
    inputs = team_game_inputs(spark, base_dir)
    return checks.match_completeness(inputs.schedule, inputs.offence)


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of each stage of the team-game build, for auditing a run."""
    i = team_game_inputs(spark, base_dir, store=("pairs",))
    stages = {"offence_rows": i.offence, "defence_rows": i.defence, "schedule_games": i.schedule, "labelled_rows": i.labelled}
    return checks.stage_row_counts(i.plays, i.pairs, stages)


def play_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game: messages, plays, exact repeats, superseded versions, plays without EPA."""
    return checks.play_duplicates_report(read_plays(spark, base_dir))


def epa_quantiles_by_team_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile of offensive EPA per team and season."""
    return checks.epa_quantiles(team_game_inputs(spark, base_dir).prepared)


def season_splits(spark: SparkSession, base_dir: str, train=None, validation=None, test=None) -> DataFrame:
    """Each season's split; fails when a split is empty or two overlap."""
    lab = team_game_inputs(spark, base_dir).labelled
    s = splits_for(lab, train, validation, test)
    rows = [(season, name) for name, seasons in s.as_dict().items() for season in seasons]
    schema = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("split", T.StringType())])
    return spark.createDataFrame(rows, schema)


def split_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct teams per default split."""
    lab = team_game_inputs(spark, base_dir).labelled
    s = splits_for(lab)
    return (
        lab.withColumn("split", s.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("team").alias("n_teams"))
    )


def _scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with stand-in scores: EPA per play (null as 0) and EPA total."""
    lab = team_game_inputs(spark, base_dir).labelled
    return lab.select(
        *KEYS, "win", "point_diff", "epa_total",
        F.coalesce(F.col("epa_per_play"), F.lit(0.0)).alias("score"),
        F.when(F.col("epa_per_play") > 0, 1).otherwise(0).alias("prediction"),
    )


def auc_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC-AUC of EPA per play against the win label per split."""
    rows = checkpointed(_scored_rows(spark, base_dir))
    return metrics.auc_by_split(spark, rows, splits_for(rows), "score")


def accuracy_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of 'EPA per play > 0' as a win prediction per split."""
    rows = _scored_rows(spark, base_dir)
    return metrics.accuracy_by_split(rows, splits_for(rows), "prediction")


def mae_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error of EPA total as a point-difference prediction per split."""
    rows = _scored_rows(spark, base_dir)
    return metrics.mae_by_split(rows, splits_for(rows), "epa_total")


def generalisation_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between splits for accuracy and ROC-AUC of the stand-in scores."""
    rows = checkpointed(_scored_rows(spark, base_dir))
    s = splits_for(rows)
    return metrics.generalisation_gap(
        metrics.accuracy_by_split(rows, s, "prediction"), metrics.auc_by_split(spark, rows, s, "score")
    )



def league_strength_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league and season: teams, games, mean EPA per play and the spread of team win shares.

    The weekly strength ranking puts every league in one list; leagues whose
    mean EPA differs much, or whose win shares spread unevenly, make that list
    unfair, and this table shows by how much. The league of a team-game row is
    the league of its current schedule row; rows without one are left out.
    """
    inputs = team_game_inputs(spark, base_dir)
    leagues = current_schedule(read_games(spark, base_dir), ["game_id", "league", "updated_at"]).select(
        "game_id", "league"
    )
    rows = inputs.labelled.join(leagues, "game_id").where(F.col("league").isNotNull())
    per_team = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("_games"), F.avg(F.col("win").cast("double")).alias("_win_share")
    )
    teams = per_team.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("n_teams"), F.stddev_pop("_win_share").alias("win_share_sd")
    )
    games = rows.groupBy("league", "season").agg(
        F.countDistinct("game_id").alias("n_games"), F.avg("epa_per_play").alias("mean_epa_per_play")
    )
    return games.join(teams, ["league", "season"]).select(
        "league", "season", "n_teams", "n_games", "mean_epa_per_play", "win_share_sd"
    )
