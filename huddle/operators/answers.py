"""Answers to users: display names, request checks, recent summaries, comparisons.

Requests are handled as a batch: every match-up question in a table is
validated, mapped to team codes and answered with joins, never one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import confidence


def team_display_lookup(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct typed codes with a display name; lower-case code matched on team id."""
    codes = (
        requests.select(F.explode(F.array("team_a", "team_b")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    t = teams.select(F.col("id").alias("_id"), F.col("city").alias("_city"), F.col("name").alias("_name"))
    j = codes.join(t, F.lower(codes["code"]) == t["_id"], "left")
    matched = F.col("_id").isNotNull()
    return j.select(
        "code",
        F.when(matched, F.concat_ws(" ", F.col("_city"), F.col("_name"))).otherwise(F.upper("code")).alias("display_name"),
        matched.alias("matched"),
    )


def validate_requests(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Per request: both sides mapped to team codes, or status 'missing_side'.

    A side is missing when null or empty. A present side maps to the
    abbreviation of the team whose id is its lower-case form, else to its
    upper-case form (surrounding spaces kept). Unknown codes and a team against
    itself pass, as the answers only need codes.
    """
    t = teams.select(F.col("id"), F.col("abbreviation"))
    ta = t.select(F.col("id").alias("_ida"), F.col("abbreviation").alias("_abba"))
    tb = t.select(F.col("id").alias("_idb"), F.col("abbreviation").alias("_abbb"))
    r = requests.select("request_id", "team_a", "team_b")
    j = r.join(ta, F.lower(r["team_a"]) == ta["_ida"], "left").join(tb, F.lower(r["team_b"]) == tb["_idb"], "left")
    missing = (
        F.col("team_a").isNull() | (F.col("team_a") == "") | F.col("team_b").isNull() | (F.col("team_b") == "")
    )
    code_a = F.when(~missing, F.coalesce(F.col("_abba"), F.upper("team_a")))
    code_b = F.when(~missing, F.coalesce(F.col("_abbb"), F.upper("team_b")))
    return j.select(
        "request_id",
        code_a.alias("team_a_code"),
        code_b.alias("team_b_code"),
        F.when(missing, F.lit("missing_side")).otherwise(F.lit("ok")).alias("status"),
    )


def recent_summary(rows: DataFrame, teams: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` games: record, form list (oldest first), means, name.

    The window keeps at most ``n`` rows per team, so the collected form list is
    bounded by ``n`` whatever the history length.
    """
    w = Window.partitionBy("team").orderBy(F.col("season").desc(), F.col("week").desc(), F.col("game_id").desc())
    last = rows.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= n)
    agg = last.groupBy("team").agg(
        F.sum("win").alias("_w"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("epa_per_play").alias("epa_per_play"),
        (F.avg("success_rate") * F.lit(100.0)).alias("success_rate"),
        F.avg("momentum_score").alias("momentum_score"),
        F.sort_array(
            F.collect_list(F.struct(F.col("_back").alias("b"), F.when(F.col("win") == 1, "W").otherwise("L").alias("r"))),
            asc=False,
        ).alias("_form"),
    )
    t = teams.select(F.col("abbreviation").alias("_abbr"), F.col("city").alias("_city"), F.col("name").alias("_name"))
    j = agg.join(t, agg["team"] == t["_abbr"], "left")
    return j.select(
        "team",
        F.when(F.col("_abbr").isNotNull(), F.concat_ws(" ", F.col("_city"), F.col("_name"))).otherwise(F.col("team")).alias("name"),
        F.concat(F.col("_w").cast("string"), F.lit("-"), (F.col("_n") - F.col("_w")).cast("string")).alias("record"),
        "epa_per_play",
        "success_rate",
        F.transform("_form", lambda s: s["r"]).alias("recent_form"),
        "momentum_score",
    )


def matchup_comparison(valid: DataFrame, summary: DataFrame) -> DataFrame:
    """EPA, momentum and success differences between the two sides of each request."""
    a = summary.select(
        F.col("team").alias("_ta"), F.col("epa_per_play").alias("_ea"),
        F.col("momentum_score").alias("_ma"), F.col("success_rate").alias("_sa"),
    )
    b = summary.select(
        F.col("team").alias("_tb"), F.col("epa_per_play").alias("_eb"),
        F.col("momentum_score").alias("_mb"), F.col("success_rate").alias("_sb"),
    )
    v = valid.where(F.col("status") == "ok")
    j = v.join(a, v["team_a_code"] == a["_ta"], "left").join(b, v["team_b_code"] == b["_tb"], "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    diff = z("_ea") - z("_eb")
    return j.select(
        "request_id",
        F.bround(diff, 3).alias("epa_diff"),
        F.bround((z("_ma") - z("_mb")) / F.lit(100.0), 2).alias("momentum_factor"),
        F.bround((z("_sa") - z("_sb")) / F.lit(100.0), 2).alias("success_factor"),
        F.when(diff > 0, F.col("team_a_code")).when(diff < 0, F.col("team_b_code")).otherwise(F.lit("neutral")).alias("favours"),
    )


def format_answers(rows: DataFrame, p: Column) -> DataFrame:
    """Predicted-win flag, probability rounded to 3 places and a confidence score."""
    conf = confidence(p)
    return rows.select(
        "*",
        (p > F.lit(0.5)).alias("predicted_win"),
        F.bround(p, 3).alias("win_probability"),
        conf.alias("confidence"),
        conf.cast("int").alias("confidence_int"),
    )
