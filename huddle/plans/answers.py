"""Jobs that answer users: display names, request checks, summaries, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import answers
from huddle.operators.rolling import momentum
from huddle.operators.rollup import KEYS
from huddle.plans.inputs import team_game_inputs
from huddle.sources.store import table_dir
from huddle.sources.tables import read_requests, read_teams


def team_display_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of every distinct team code users typed."""
    return answers.team_display_lookup(read_requests(spark, base_dir), read_teams(spark, base_dir))


def validate_matchup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with mapped team codes and a status ('ok' or 'missing_side').

    Rejected requests are also written, with their reason, to the
    ``rejected_requests`` table of this input folder.
    """
    checked = answers.validate_requests(read_requests(spark, base_dir), read_teams(spark, base_dir))
    rejected = checked.where(F.col("status") != "ok").select("request_id", F.col("status").alias("reason"))
    rejected.write.mode("overwrite").parquet(table_dir(spark, base_dir, "rejected_requests"))
    return checked


def rejected_matchup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests set aside by the last validation run, with the reason."""
    return spark.read.parquet(table_dir(spark, base_dir, "rejected_requests"))


def _summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = momentum(team_game_inputs(spark, base_dir, store=("labelled",)).labelled)
    return answers.recent_summary(rows, read_teams(spark, base_dir))


def recent_entity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's last five games: name, record, form, EPA, success %, momentum."""
    return _summary(spark, base_dir)


def matchup_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid request, differences between the two teams' recent summaries."""
    checked = answers.validate_requests(read_requests(spark, base_dir), read_teams(spark, base_dir))
    return answers.matchup_comparison(checked, _summary(spark, base_dir))


def confidence_formatting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers formatted from a stand-in probability (success rate) per team-game row."""
    lab = team_game_inputs(spark, base_dir, store=()).labelled
    out = answers.format_answers(lab.select(*KEYS, "opponent", "success_rate"), F.col("success_rate"))
    return out.select(*KEYS, "opponent", "predicted_win", "win_probability", "confidence", "confidence_int")
