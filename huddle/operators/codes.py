"""Team codes: legacy aliases, unmatched codes and records by current code.

Schedules before a relocation carry the team's old code. An alias row maps
such a code to the team for a range of seasons (open at the start when
``first_season`` is null). The alias and team tables grow with the data, so
they are joined by key, not broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolved_aliases(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """alias, first_season, last_season, team_id and the team's current abbreviation."""
    t = teams.select(F.col("id").alias("_tid"), F.col("abbreviation").alias("current_code"))
    a = aliases.select("alias", "team_id", "first_season", "last_season")
    return a.join(t, a["team_id"] == t["_tid"], "left").drop("_tid")


def _in_range(season, first, last):
    return (first.isNull() | (season >= first)) & (season <= last)


def _map_side(df: DataFrame, resolved: DataFrame, side: str) -> DataFrame:
    r = resolved.select(
        F.col("alias").alias(f"_{side}_alias"),
        F.col("first_season").alias(f"_{side}_first"),
        F.col("last_season").alias(f"_{side}_last"),
        F.col("current_code").alias(f"_{side}_code"),
    )
    cond = (df[side] == r[f"_{side}_alias"]) & _in_range(df["season"], r[f"_{side}_first"], r[f"_{side}_last"])
    j = df.join(r, cond, "left")
    return j.withColumn(side, F.coalesce(F.col(f"_{side}_code"), F.col(side))).drop(
        f"_{side}_alias", f"_{side}_first", f"_{side}_last", f"_{side}_code"
    )


def normalise_schedule(schedule: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Rewrite legacy home/away codes to current codes where an alias covers the season."""
    resolved = resolved_aliases(aliases, teams)
    out = _map_side(schedule, resolved, "home_team")
    return _map_side(out, resolved, "away_team")


def unmatched_codes(schedule: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (season, code) matching no team abbreviation: games and the alias's team."""
    sides = schedule.select(
        "game_id", "season", F.explode(F.array("home_team", "away_team")).alias("code")
    ).where(F.col("code").isNotNull()).distinct()
    known = teams.select(F.col("abbreviation").alias("code"))
    missing = sides.join(known, "code", "left_anti")
    counted = missing.groupBy("season", "code").agg(F.count(F.lit(1)).alias("n_games"))
    a = aliases.select(
        F.col("alias").alias("_alias"), "team_id", F.col("first_season").alias("_f"), F.col("last_season").alias("_l")
    )
    cond = (counted["code"] == a["_alias"]) & _in_range(counted["season"], a["_f"], a["_l"])
    return counted.join(a, cond, "left").select(
        "season", "code", "n_games", F.col("team_id").alias("resolved_team_id")
    )


def win_loss_records(schedule: DataFrame) -> DataFrame:
    """Wins, losses and ties per (season, team) over games with both scores."""
    played = schedule.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    sides = played.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.signum(F.col("home_score") - F.col("away_score")).alias("r")),
                F.struct(F.col("away_team").alias("team"), F.signum(F.col("away_score") - F.col("home_score")).alias("r")),
            )
        ).alias("s"),
    ).select("season", "s.team", "s.r")
    return sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("r") > 0, 1)).alias("wins"),
        F.count(F.when(F.col("r") < 0, 1)).alias("losses"),
        F.count(F.when(F.col("r") == 0, 1)).alias("ties"),
    )
