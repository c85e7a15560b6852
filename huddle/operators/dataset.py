"""The labelled team-game model table and its feature list.

One row per team and game: offence measures, allowed measures, labels, the
opponent's strength before the game and a momentum score. Two options keep
the parity meaning as default and offer the useful one:

* ``defence_side``: ``"opponent"`` takes the opponent's defence row of the game
  (which repeats the team's own offence where the join matches); ``"own"``
  takes what the team's own defence allowed.
* ``reset_by_season``: momentum history restarts each season instead of
  running across seasons.
* ``feature_timing``: ``"same_match"`` keeps the measures of the game itself
  (they describe the game being labelled); ``"pre_match"`` replaces each of
  the 46 offence and allowed measures by its mean over the team's earlier
  games, so every feature exists before kickoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.operators.assemble import LABEL_COLUMNS, join_allowed
from huddle.operators.rolling import ORDER, lagged_means, momentum, season_reset_partition
from huddle.operators.rollup import DEFENCE_COLUMNS, KEYS, OFFENCE_COLUMNS
from huddle.operators.strength import OPP_COLUMNS, add_opponent_strength, standings

LEAD_COLUMNS = [*KEYS, "opponent", *LABEL_COLUMNS]
FEATURE_COLUMNS = [*OFFENCE_COLUMNS, *DEFENCE_COLUMNS, *OPP_COLUMNS, "momentum_score"]
NON_FEATURES = {
    "season", "week", "game_id", "team", "opponent", "team_is_home", "team_score", "opp_score",
    "point_diff", "win",
}


def team_game_dataset(
    labelled: DataFrame,
    defence: DataFrame,
    defence_side: str = "opponent",
    momentum_metric: str = "explosive_rate",
    span: float = 5,
    reset_by_season: bool = False,
    feature_timing: str = "same_match",
) -> DataFrame:
    """Assemble the model table from labelled offence rows and the defence rollup."""
    part, order = season_reset_partition() if reset_by_season else (["team"], ORDER)
    # Momentum looks at earlier games only, so it comes from the measures of the games themselves in either table.
    rows = join_allowed(momentum(labelled, momentum_metric, span, partition=part, order=order), defence, defence_side)
    if feature_timing == "pre_match":
        measures = [*OFFENCE_COLUMNS, *DEFENCE_COLUMNS]
        lagged = lagged_means(rows, measures, "_pre_")
        rows = lagged.select(
            *[F.col("_pre_" + c).alias(c) if c in measures else F.col(c) for c in rows.columns]
        )
    elif feature_timing != "same_match":
        raise ValueError(f"unknown feature timing {feature_timing}")
    rows = add_opponent_strength(rows, standings(labelled))
    return rows.select(*LEAD_COLUMNS, *FEATURE_COLUMNS)


def feature_columns(df: DataFrame, include_momentum: bool = True) -> list[str]:
    """Numeric columns that are not identifiers, scores or labels, in table order."""
    out = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in NON_FEATURES
    ]
    if not include_momentum:
        out = [c for c in out if c != "momentum_score"]
    return out
