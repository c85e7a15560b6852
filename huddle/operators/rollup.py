"""Per-team, per-game rollups of prepared plays, from the offence and the defence.

Both sides come from one pre-aggregate keyed by ``(season, week, game_id,
posteam, defteam)``: every measure is a sum, so summing the pre-aggregate again
by ``posteam`` or by ``defteam`` is exact. The play-level data is therefore
aggregated once (with map-side partial aggregation, so a hot game never sends
its plays to one reducer), and both rollups read the small pre-aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import ratio
from huddle.operators.prepare import ROLLUP_INPUTS

GAME_KEYS = ["season", "week", "game_id"]
KEYS = GAME_KEYS + ["team"]

OFFENCE_COLUMNS = [
    "plays", "pass_yards", "rush_yards", "turnovers", "epa_total", "epa_per_play", "yards_per_play",
    "pass_epa_per_play", "rush_epa_per_play", "success_rate", "explosive_rate", "third_down_conv_rate",
    "red_zone_td_rate", "pass_rate", "play_action_rate", "shotgun_rate", "sack_rate", "pass_plays",
    "rush_plays", "dropbacks", "sacks", "redzone_trips", "redzone_tds",
]

DEFENCE_COLUMNS = [
    "allowed_pass_yards", "allowed_rush_yards", "takeaways", "allowed_epa_total", "allowed_epa_per_play",
    "allowed_yards_per_play", "allowed_pass_epa_per_play", "allowed_rush_epa_per_play",
    "allowed_success_rate", "allowed_explosive_rate", "third_down_conv_rate_allowed",
    "red_zone_td_rate_allowed", "pass_rate_allowed", "play_action_rate_allowed", "shotgun_rate_allowed",
    "pressure_sack_rate", "plays_allowed", "pass_plays_allowed", "rush_plays_allowed",
    "dropbacks_allowed", "sacks_made", "redzone_trips_allowed", "redzone_tds_allowed",
]

# Offence name -> defence name of the same measure.
DEFENCE_NAME = {
    "plays": "plays_allowed", "pass_yards": "allowed_pass_yards", "rush_yards": "allowed_rush_yards",
    "turnovers": "takeaways", "epa_total": "allowed_epa_total", "epa_per_play": "allowed_epa_per_play",
    "yards_per_play": "allowed_yards_per_play", "pass_epa_per_play": "allowed_pass_epa_per_play",
    "rush_epa_per_play": "allowed_rush_epa_per_play", "success_rate": "allowed_success_rate",
    "explosive_rate": "allowed_explosive_rate", "third_down_conv_rate": "third_down_conv_rate_allowed",
    "red_zone_td_rate": "red_zone_td_rate_allowed", "pass_rate": "pass_rate_allowed",
    "play_action_rate": "play_action_rate_allowed", "shotgun_rate": "shotgun_rate_allowed",
    "sack_rate": "pressure_sack_rate", "pass_plays": "pass_plays_allowed", "rush_plays": "rush_plays_allowed",
    "dropbacks": "dropbacks_allowed", "sacks": "sacks_made", "redzone_trips": "redzone_trips_allowed",
    "redzone_tds": "redzone_tds_allowed",
}

OFFENCE_RATES = [
    "epa_per_play", "yards_per_play", "pass_epa_per_play", "rush_epa_per_play", "success_rate",
    "explosive_rate", "third_down_conv_rate", "red_zone_td_rate", "pass_rate", "play_action_rate",
    "shotgun_rate", "sack_rate",
]

_DOUBLE_INPUTS = {"pass_yards", "rush_yards", "epa", "pass_epa", "rush_epa"}


def play_pairs(prepared: DataFrame) -> DataFrame:
    """Pre-aggregate per game and (posteam, defteam) pair: row count and sums."""
    return prepared.groupBy(*GAME_KEYS, "posteam", "defteam").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ROLLUP_INPUTS]
    )


def _measures(s) -> dict[str, Column]:
    """Offence-named measures over summed columns ``s(name)``."""
    plays = s("n")
    pass_yards, rush_yards = s("pass_yards", 0.0), s("rush_yards", 0.0)
    pass_plays, rush_plays = s("is_pass"), s("is_rush")
    return {
        "plays": plays,
        "pass_yards": pass_yards,
        "rush_yards": rush_yards,
        "turnovers": s("turnover"),
        "epa_total": s("epa", 0.0),
        "epa_per_play": ratio(s("epa", 0.0), plays),
        "yards_per_play": ratio(pass_yards + rush_yards, plays),
        "pass_epa_per_play": ratio(s("pass_epa", 0.0), pass_plays),
        "rush_epa_per_play": ratio(s("rush_epa", 0.0), rush_plays),
        "success_rate": ratio(s("success"), plays),
        "explosive_rate": ratio(s("explosive"), plays),
        "third_down_conv_rate": ratio(s("third_down_conv"), s("is_third_down")),
        "red_zone_td_rate": ratio(s("redzone_td"), s("in_red_zone")),
        "pass_rate": ratio(pass_plays, plays),
        "play_action_rate": ratio(s("play_action_pass"), pass_plays),
        "shotgun_rate": ratio(s("shotgun_play"), plays),
        "sack_rate": ratio(s("sack"), s("dropback")),
        "pass_plays": pass_plays,
        "rush_plays": rush_plays,
        "dropbacks": s("dropback"),
        "sacks": s("sack"),
        "redzone_trips": s("in_red_zone"),
        "redzone_tds": s("redzone_td"),
    }


def _rollup(pairs: DataFrame, team_col: str, side: str) -> DataFrame:
    summed = pairs.where(F.col(team_col).isNotNull()).groupBy(*GAME_KEYS, F.col(team_col).alias("team")).agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ROLLUP_INPUTS]
    )

    def s(name: str, zero=0):
        z = float(zero) if name in _DOUBLE_INPUTS else int(zero)
        return F.coalesce(F.col(name), F.lit(z))

    m = _measures(s)
    if side == "offence":
        out = [m[c].alias(c) for c in OFFENCE_COLUMNS]
    else:
        by_def = {DEFENCE_NAME[k]: v for k, v in m.items()}
        out = [by_def[c].alias(c) for c in DEFENCE_COLUMNS]
    return summed.select(*KEYS, *out)


def offence_rollup(prepared: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per (season, week, game_id, team = posteam) with 23 measures."""
    return _rollup(pairs if pairs is not None else play_pairs(prepared), "posteam", "offence")


def defence_rollup(prepared: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per (season, week, game_id, team = defteam): what the defence allowed."""
    return _rollup(pairs if pairs is not None else play_pairs(prepared), "defteam", "defence")


def rollups(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Offence and defence rollups over one shared pre-aggregate."""
    pairs = play_pairs(prepared)
    return offence_rollup(prepared, pairs), defence_rollup(prepared, pairs)
