"""Permutation importance: how much a classifier's ROC-AUC falls when one feature's values are shuffled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.ml.model import score

#: Rows among which values are exchanged, about; each such lot is drawn at random from all rows.
LOT = 50_000


def grouped_auc(scored: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Exact ROC-AUC per group, from the counts of both classes at each score; ties count one half."""
    won = F.col(label) == 1
    counts = scored.groupBy(*group, score).agg(F.count(F.when(won, 1)).alias("p"), F.count(F.when(~won, 1)).alias("n"))
    lower = F.coalesce(F.sum("n").over(Window.partitionBy(*group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = counts.select("*", (F.col("p") * (lower + F.col("n") / 2)).alias("pairs"))
    return pairs.groupBy(*group).agg((F.sum("pairs") / (F.sum("p") * F.sum("n"))).alias("roc_auc"))


def permutation_importance(model: PipelineModel, rows: DataFrame, features: list[str], keys: list[str], label: str = "win", shuffles: int = 5, seed: int = 42) -> DataFrame:
    """``feature``, ``roc_auc``, ``shuffled_roc_auc`` (mean over the shuffles) and ``importance``.

    In each shuffle the rows are put in a random order, and each takes the
    feature's value from the next row, the last from the first. The same model,
    rows and seed give the same result.
    """
    lots = -(-max(rows.count(), 1) // LOT)
    drawn = rows.select(*keys, label, *features, F.explode(F.array(*map(F.lit, range(shuffles)))).alias("shuffle"))
    place = F.xxhash64(*keys, "shuffle", F.lit(seed))
    lot = Window.partitionBy("shuffle", F.pmod(F.xxhash64(place), F.lit(lots))).orderBy(place, *keys)
    values = F.struct(*features)
    first = F.first(values).over(lot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    drawn = drawn.select("*", F.coalesce(F.lead(values).over(lot), first).alias("next"))
    # One copy of the rows for each feature to be exchanged, and one with all values in place.
    copies = drawn.select("*", F.explode(F.array(*map(F.lit, ["", *features]))).alias("feature"))
    exchanged = copies.select("feature", "shuffle", label, *[F.when(F.col("feature") == f, F.col("next")[f]).otherwise(F.col(f)).alias(f) for f in features])
    aucs = grouped_auc(score(model, exchanged), ["feature", "shuffle"], "win_probability", label)
    whole = aucs.where("feature = ''").select("shuffle", F.col("roc_auc").alias("whole"))
    return aucs.where("feature != ''").join(whole, "shuffle").groupBy("feature").agg(
        F.max("whole").alias("roc_auc"), F.avg("roc_auc").alias("shuffled_roc_auc"), F.avg(F.col("whole") - F.col("roc_auc")).alias("importance"))
