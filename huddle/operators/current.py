"""Current state of change feeds: one row per key, the newest version.

Both feeds carry repeated messages. ``latest_per_key`` keeps, per key, the row
with the greatest version column. It is one ``groupBy`` whose buffer is the
row itself packed in a struct led by the version column; Spark computes it as
a partial aggregate before the shuffle, so exact copies (even a group of
copies holding a large share of the rows) collapse inside each map task and
never reach one reducer together. Ties on the version are broken by the
remaining columns, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import nan_to_null


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Per distinct non-null key, the row with the greatest ``version``."""
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version), *[F.col(c) for c in others]).alias("_row")
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    latest = df.where(cond).groupBy(*keys).agg(F.max(packed).alias("_row"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )


def current_plays(plays: DataFrame) -> DataFrame:
    """One row per (game_id, play_id): latest ``received_at``, NaN epa as null."""
    clean = plays.withColumn("epa", nan_to_null("epa"))
    return latest_per_key(clean, ["game_id", "play_id"], "received_at")


#: Messages of one game that a task takes as they come.
MESSAGES_OF_A_TASK = 1_000_000
#: Games that a filter can name.
NAMED_GAMES = 1_000


def current_plays_by_game(plays: DataFrame, in_order: bool = False) -> DataFrame:
    """``current_plays``, with the messages of a game dealt to one task, where all versions of its plays meet.

    Messages travel once, in the order of the feed, and aren't sorted before;
    later steps by season and game need no further shuffle. ``in_order`` deals
    ranges of seasons and games, so that a task holds few seasons.

    Games with very many messages, or with several seasons or none, are
    found first and combined before they are dealt.
    """
    combined = lambda rows: current_plays(rows).hint("rebalance", "season") if in_order else current_plays(rows)
    plays = plays.where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
    games = plays.groupBy("game_id").agg(F.count("*").alias("messages"), F.count("season").alias("known"), F.min("season").alias("first"), F.max("season").alias("last"))
    apart = games.where((F.col("messages") > MESSAGES_OF_A_TASK) | (F.col("known") < F.col("messages")) | (F.col("first") < F.col("last")))
    names = [r[0] for r in apart.select("game_id").limit(NAMED_GAMES + 1).collect()]
    if len(names) > NAMED_GAMES:
        return combined(plays)
    usual = plays.withColumn("epa", nan_to_null("epa")).where(~F.col("game_id").isin(names))
    dealt = usual.repartitionByRange("season", "game_id") if in_order else usual.repartition("season", "game_id")
    current = latest_per_key(dealt, ["season", "game_id", "play_id"], "received_at")
    return current.unionByName(combined(plays.where(F.col("game_id").isin(names)))) if names else current


def plays_without_keys(plays: DataFrame) -> DataFrame:
    """Messages set aside by ingestion because a key is missing."""
    return plays.where(F.col("game_id").isNull() | F.col("play_id").isNull())


def current_schedule(games: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null game_id: the version with the latest ``updated_at``.

    ``columns`` prunes the feed before the dedup so the scan reads only those.
    """
    if columns:
        keep = ["game_id", *[c for c in columns if c not in ("game_id", "updated_at")], "updated_at"]
        games = games.select(*keep)
    return latest_per_key(games, ["game_id"], "updated_at")
