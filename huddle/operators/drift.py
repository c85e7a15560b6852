"""How far each feature's values in a season lie from those of all earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def season_drift(long: DataFrame, ranges: int = 16) -> DataFrame:
    """Means, and the largest gap between the cumulative shares, per season and feature of a long feature table.

    Values are counted first. So that no task sorts all values of a feature,
    they are cut into ranges at approximate quantiles; running totals start
    from the totals of the ranges below, which keeps them exact.
    """
    counts = long.groupBy("feature", "season", "value").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("feature").agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 1000).alias("cuts"))
    # One row for each season, and one for each feature: both are small whatever the number of games.
    seasons = F.broadcast(counts.select(F.col("season").alias("compared")).distinct())
    own = F.when(F.col("season") == F.col("compared"), F.col("n")).otherwise(0)
    compared = (
        counts.join(seasons, F.col("season") <= F.col("compared"))
        .groupBy("compared", "feature", "value").agg(F.sum(own).alias("own"), F.sum(F.col("n") - own).alias("earlier"))
        .join(F.broadcast(cuts), "feature")
        .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    )
    group = ["compared", "feature"]
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = compared.groupBy(*group, "range").agg(*[F.sum(c).alias(c) for c in ("own", "earlier")]).select(
        *group, "range", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c + "_below") for c in ("own", "earlier")],
        *[F.sum(c).over(whole).alias(c + "_all") for c in ("own", "earlier")],
    )
    running = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.sum(c).over(running) + F.col(c + "_below")) / F.col(c + "_all") for c in ("own", "earlier")}
    placed = compared.join(totals, [*group, "range"]).where("own_all > 0 AND earlier_all > 0")
    return placed.select("*", F.abs(share["own"] - share["earlier"]).alias("gap")).groupBy(F.col("compared").alias("season"), "feature").agg(
        F.sum("own").alias("n_rows"), (F.sum(F.col("value") * F.col("own")) / F.sum("own")).alias("season_mean"),
        (F.sum(F.col("value") * F.col("earlier")) / F.sum("earlier")).alias("earlier_mean"), F.max("gap").alias("distance"))
