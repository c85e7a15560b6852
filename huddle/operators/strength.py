"""Season-to-date standing of every team before each week, and opponent strength.

For each season and each week that has games, every team with at least one
earlier game that season gets a snapshot, whether or not it plays that week:
games so far, mean EPA per play, win share, recent form and a rank.

The snapshot is an as-of lookup done with one window pass per (season, team):
a spine row per (team, later week) is unioned with the team's game rows and
ordered so that the spine row of week ``w`` sorts before the games of week
``w``; running aggregates over the games then hold exactly the history before
``w``. The spine comes from joining each team-season's first week with the
season's weeks. That weeks table is bounded by the calendar (weeks per season
times seasons), not by the data volume, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import composite_strength
from huddle.session import checkpointed

DEFAULTS = {"epa": 0.0, "form": 0.0, "win_pct": 0.5, "rank": 16.5}
OPP_COLUMNS = [
    "opp_season_epa_avg", "opp_recent_form_epa", "opp_win_pct_to_date", "opp_strength_ranking",
    "opp_composite_strength",
]


def season_weeks(team_games: DataFrame) -> DataFrame:
    """Distinct (season, week) with team-game rows."""
    return team_games.select("season", "week").distinct()


def _spine(team_games: DataFrame) -> DataFrame:
    first = team_games.groupBy("season", "team").agg(F.min("week").alias("_first"))
    weeks = F.broadcast(season_weeks(team_games).withColumnRenamed("season", "_s"))
    joined = first.join(weeks, (first["season"] == weeks["_s"]) & (weeks["week"] > first["_first"]))
    return joined.select("season", "team", "week")


def snapshot(team_games: DataFrame, recent: int = 4) -> DataFrame:
    """Per (season, week, team with history): n_games, epa_avg, win_pct, recent_form_epa.

    ``recent_form_epa`` is the mean non-null EPA per play of the team's last
    ``recent`` games of the season before the week (all of them if fewer).
    """
    games = team_games.select("season", "team", "week", "game_id", "epa_per_play", "win")
    by_game = Window.partitionBy("season", "team").orderBy("week", "game_id")
    form = F.avg("epa_per_play").over(by_game.rowsBetween(-(recent - 1), 0))
    games = games.withColumn("_form", F.struct(form.alias("v"))).withColumn("_kind", F.lit(1))
    spine = _spine(team_games).select(
        "season", "team", "week",
        F.lit(None).cast("string").alias("game_id"),
        F.lit(None).cast("double").alias("epa_per_play"),
        F.lit(None).cast("int").alias("win"),
        F.lit(None).cast("struct<v:double>").alias("_form"),
        F.lit(0).alias("_kind"),
    )
    both = games.unionByName(spine)
    w = Window.partitionBy("season", "team").orderBy("week", "_kind", "game_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    out = both.select(
        "season", "week", "team", "_kind",
        F.sum("_kind").over(run).cast("bigint").alias("n_games"),
        F.avg("epa_per_play").over(run).alias("epa_avg"),
        F.avg(F.col("win").cast("double")).over(run).alias("win_pct"),
        F.last("_form", ignorenulls=True).over(run).alias("_last_form"),
    )
    return out.where(F.col("_kind") == 0).select(
        "season", "week", "team", "n_games", "epa_avg", "win_pct", F.col("_last_form.v").alias("recent_form_epa")
    )


def rank_teams(snap: DataFrame, buckets: int = 16) -> DataFrame:
    """Rank 1..n per (season, week) by epa_avg descending, nulls last, ties by team.

    A week's ranking is split into value ranges so that no single task has to
    sort every team of the week: approximate quantiles of epa_avg cut each
    week into ``buckets`` ranges (equal values always share a range), teams
    are numbered within their range, and each range is offset by the number
    of teams in the better ranges. The result is the exact global ranking.
    The cut table holds ``buckets`` values per week, a size set by the
    calendar, so it is broadcast.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = snap.groupBy("season", "week").agg(F.percentile_approx("epa_avg", probs, 1000).alias("_cuts"))
    x = snap.join(F.broadcast(cuts), ["season", "week"], "left")
    above = F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")), lambda c: c > F.col("epa_avg")))
    x = x.withColumn("_b", F.when(F.col("epa_avg").isNull(), F.lit(buckets)).otherwise(above)).drop("_cuts")
    sizes = x.groupBy("season", "week", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offset = F.coalesce(
        F.sum("_n").over(Window.partitionBy("season", "week").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = sizes.select("season", "week", "_b", offset.alias("_off"))
    within = Window.partitionBy("season", "week", "_b").orderBy(F.col("epa_avg").desc_nulls_last(), F.col("team"))
    ranked = x.withColumn("_r", F.row_number().over(within)).join(offsets, ["season", "week", "_b"], "left")
    return ranked.select(*snap.columns, (F.col("_off") + F.col("_r")).cast("int").alias("rank"))


def standings(team_games: DataFrame) -> DataFrame:
    """Snapshot with rank: the per-week standing of every team with history.

    The snapshot (one row per team and later week of its season) feeds the
    rank's cut points, range sizes and numbering, so it is checkpointed.
    """
    return rank_teams(checkpointed(snapshot(team_games)))


def add_opponent_strength(team_games: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Attach the opponent's standing before the game, with neutral defaults.

    Missing values (first week of a season, opponent without history, null
    opponent, null mean) become 0.0 EPA, 0.0 form, 0.5 win share, rank 16.5.
    """
    table = table if table is not None else standings(team_games)
    opp = table.select(
        F.col("season").alias("_s"), F.col("week").alias("_w"), F.col("team").alias("_o"),
        F.col("epa_avg").alias("_epa"), F.col("recent_form_epa").alias("_form"),
        F.col("win_pct").alias("_wp"), F.col("rank").cast("double").alias("_rank"),
    )
    cond = (F.col("season") == F.col("_s")) & (F.col("week") == F.col("_w")) & (F.col("opponent") == F.col("_o"))
    j = team_games.join(opp, cond, "left")
    epa = F.coalesce(F.col("_epa"), F.lit(DEFAULTS["epa"]))
    form = F.coalesce(F.col("_form"), F.lit(DEFAULTS["form"]))
    wp = F.coalesce(F.col("_wp"), F.lit(DEFAULTS["win_pct"]))
    rank = F.coalesce(F.col("_rank"), F.lit(DEFAULTS["rank"]))
    out = j.withColumns(
        {
            "opp_season_epa_avg": epa,
            "opp_recent_form_epa": form,
            "opp_win_pct_to_date": wp,
            "opp_strength_ranking": rank,
            "opp_composite_strength": composite_strength(epa, form, wp, rank),
        }
    )
    return out.drop("_s", "_w", "_o", "_epa", "_form", "_wp", "_rank")
