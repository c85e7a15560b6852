"""Play preparation: keep run and pass plays with known EPA and derive flags.

The flags are the per-play inputs of every rollup. Null flags count as 0. Two
columns have plan-time fallbacks when the source lacks them: ``play_action``
(then no play-action passes) and ``qb_dropback`` (then a dropback is a pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import flag, zero_if_null

PREPARED_COLUMNS = [
    "game_id", "play_id", "season", "week", "posteam", "defteam", "play_type", "epa",
    "yards_gained", "turnover", "pass_yards", "rush_yards", "success", "explosive",
    "is_third_down", "third_down_conv", "in_red_zone", "redzone_td", "is_pass", "is_rush",
    "pass_epa", "rush_epa", "play_action_pass", "shotgun_play", "dropback", "sack",
]

# Raw play columns the preparation reads; the dedup step keeps only these, so
# the scan never reads the free-text description.
PLAY_INPUT_COLUMNS = [
    "game_id", "play_id", "season", "week", "posteam", "defteam", "down", "yardline_100", "play_type",
    "yards_gained", "epa", "third_down_converted", "touchdown", "interception", "fumble_lost", "pass",
    "rush", "play_action", "shotgun", "qb_dropback", "sack", "received_at",
]

# Per-play 0/1 or numeric columns the rollups sum.
ROLLUP_INPUTS = [
    "is_pass", "is_rush", "pass_yards", "rush_yards", "turnover", "epa", "success",
    "explosive", "is_third_down", "third_down_conv", "in_red_zone", "redzone_td",
    "play_action_pass", "shotgun_play", "dropback", "sack", "pass_epa", "rush_epa",
]


def prepare_plays(current: DataFrame) -> DataFrame:
    """Filter current plays to run/pass with non-null epa and add the flags."""
    cols = set(current.columns)

    def opt(name: str):
        return zero_if_null(F.col(name)) if name in cols else F.lit(0)

    pt, yards, epa = F.col("play_type"), F.col("yards_gained"), F.col("epa")
    is_pass, is_rush = opt("pass").cast("int"), opt("rush").cast("int")
    in_red_zone = flag(F.col("yardline_100") <= 20) if "yardline_100" in cols else F.lit(0)
    play_action = (
        flag((zero_if_null(F.col("play_action")) == 1) & (is_pass == 1)) if "play_action" in cols else F.lit(0)
    )
    dropback = zero_if_null(F.col("qb_dropback")).cast("int") if "qb_dropback" in cols else is_pass
    kept = current.where(pt.isin("run", "pass") & epa.isNotNull())
    return kept.select(
        "game_id", "play_id", "season", "week", "posteam", "defteam", "play_type", "epa", "yards_gained",
        flag((opt("interception") > 0) | (opt("fumble_lost") > 0)).alias("turnover"),
        F.when(pt == "pass", yards).otherwise(F.lit(0.0)).alias("pass_yards"),
        F.when(pt == "run", yards).otherwise(F.lit(0.0)).alias("rush_yards"),
        flag(epa > 0).alias("success"),
        flag(((pt == "pass") & (yards >= 20)) | ((pt == "run") & (yards >= 10))).alias("explosive"),
        flag(F.col("down") == 3).alias("is_third_down"),
        opt("third_down_converted").cast("int").alias("third_down_conv"),
        in_red_zone.cast("int").alias("in_red_zone"),
        flag((in_red_zone == 1) & (opt("touchdown") != 0)).alias("redzone_td"),
        is_pass.alias("is_pass"),
        is_rush.alias("is_rush"),
        F.when(is_pass == 1, epa).otherwise(F.lit(0.0)).alias("pass_epa"),
        F.when(is_rush == 1, epa).otherwise(F.lit(0.0)).alias("rush_epa"),
        play_action.cast("int").alias("play_action_pass"),
        opt("shotgun").cast("int").alias("shotgun_play"),
        dropback.alias("dropback"),
        opt("sack").cast("int").alias("sack"),
    )
