"""Jobs of the rolling-feature stage and the model table.

Rows are the labelled team-game rows with their offence measures. Each team's
rows are ordered by season, week and game_id; features at a row use only the
team's earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.dataset import team_game_dataset
from huddle.operators.rolling import ema, lagged_mean, lagged_means, momentum, season_reset_partition
from huddle.operators.rollup import KEYS, OFFENCE_RATES
from huddle.operators.strength import OPP_COLUMNS, add_opponent_strength, rank_teams, snapshot, standings
from huddle.plans.inputs import team_game_inputs


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_game_inputs(spark, base_dir, store=("labelled",)).labelled


def lagged_expanding_mean(spark: SparkSession, base_dir: str, metric: str = "explosive_rate") -> DataFrame:
    """Mean of a metric over each team's strictly earlier rows, across seasons."""
    out = lagged_mean(_labelled(spark, base_dir), metric, "prev_mean")
    return out.select(*KEYS, "prev_mean")


def lagged_ema(spark: SparkSession, base_dir: str, metric: str = "explosive_rate", span: float = 5) -> DataFrame:
    """Exponential average of a metric over each team's strictly earlier rows."""
    out = ema(_labelled(spark, base_dir), metric, "prev_ema", span)
    return out.select(*KEYS, "prev_ema")


def momentum_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Momentum z-score per team-game row, history across seasons."""
    return momentum(_labelled(spark, base_dir)).select(*KEYS, "momentum_score")


def momentum_season_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Momentum with all history restarting at each season."""
    part, order = season_reset_partition()
    return momentum(_labelled(spark, base_dir), partition=part, order=order).select(*KEYS, "momentum_score")


def pre_match_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve offence rates averaged over each team's earlier games only."""
    out = lagged_means(_labelled(spark, base_dir), OFFENCE_RATES, "pre_")
    return out.select(*KEYS, *["pre_" + r for r in OFFENCE_RATES])


def season_to_date_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's games, mean EPA per play and win share before each week."""
    return snapshot(_labelled(spark, base_dir)).select("season", "week", "team", "n_games", "epa_avg", "win_pct")


def recent_form_last4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's mean EPA per play over its last four games before each week."""
    return snapshot(_labelled(spark, base_dir)).select("season", "week", "team", "recent_form_epa")


def strength_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of all teams with history before each week by season-to-date EPA."""
    return rank_teams(snapshot(_labelled(spark, base_dir))).select(
        "season", "week", "team", F.col("rank").cast("int").alias("rank")
    )


def opponent_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team-game row's opponent standing before that week, with defaults."""
    lab = _labelled(spark, base_dir)
    return add_opponent_strength(lab, standings(lab)).select(*KEYS, *OPP_COLUMNS)


def build_team_game_dataset(
    spark: SparkSession, base_dir: str, normalise_codes: bool = False, clean_plays: str | None = None, **options
) -> DataFrame:
    """The labelled model table: measures, allowed measures, labels, strength, momentum.

    Options: ``normalise_codes`` (legacy schedule codes through the alias
    table), ``clean_plays`` (read a stored clean play table instead of the raw
    messages), and those of ``team_game_dataset`` (``defence_side``,
    ``momentum_metric``, ``span``, ``reset_by_season``, ``feature_timing``).
    """
    inputs = team_game_inputs(spark, base_dir, normalise_codes=normalise_codes, clean_plays=clean_plays)
    return team_game_dataset(inputs.labelled, inputs.defence, **options)

