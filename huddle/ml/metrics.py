"""Evaluation metrics per time split, computed on the cluster.

ROC-AUC is exact: Spark's binary evaluator with ``numBins=0`` sorts the scores
with a distributed sort and integrates the full ROC curve, which equals the
rank-sum statistic with ties counted one half. Other metrics are aggregates.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.ml.splits import SPLITS, SeasonSplits


def exact_auc(df: DataFrame, score: str, label: str) -> float:
    """ROC-AUC of ``score`` against a 0/1 ``label`` (both classes must be present)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    scored = df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(ev.evaluate(scored))


def auc_by_split(spark: SparkSession, df: DataFrame, splits: SeasonSplits, score: str, label: str = "win") -> DataFrame:
    """Per split: positives, negatives and exact ROC-AUC.

    Class counts of all splits come from one aggregate; the AUC of each split
    is one distributed sort. Persist ``df`` first when it is costly to recompute.
    """
    counts = {
        r["split"]: (int(r["p"]), int(r["n"]))
        for r in df.withColumn("split", splits.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.count(F.when(F.col(label) == 1, 1)).alias("p"), F.count(F.when(F.col(label) == 0, 1)).alias("n"))
        .collect()
    }
    rows = []
    for name in SPLITS:
        p, n = counts.get(name, (0, 0))
        auc = exact_auc(splits.rows(df, name), score, label) if p and n else None
        rows.append((name, p, n, auc))
    schema = T.StructType([
        T.StructField("split", T.StringType()), T.StructField("n_pos", T.LongType()),
        T.StructField("n_neg", T.LongType()), T.StructField("roc_auc", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def accuracy_by_split(df: DataFrame, splits: SeasonSplits, prediction: str, label: str = "win") -> DataFrame:
    """Per split: rows and share of rows whose prediction equals the label (one job)."""
    return (
        df.withColumn("split", splits.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
        )
    )


def mae_by_split(df: DataFrame, splits: SeasonSplits, prediction: str, target: str = "point_diff") -> DataFrame:
    """Per split: rows with a target and their mean absolute error (one job)."""
    return (
        df.where(F.col(target).isNotNull())
        .withColumn("split", splits.label())
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.abs(F.col(target) - F.col(prediction))).alias("mae"),
        )
    )


def generalisation_gap(accuracy: DataFrame, auc: DataFrame) -> DataFrame:
    """Train minus validation and validation minus test, for accuracy and AUC."""
    long = accuracy.select("split", F.lit("acc").alias("m"), F.col("accuracy").alias("v")).unionByName(
        auc.select("split", F.lit("auc").alias("m"), F.col("roc_auc").alias("v"))
    )
    wide = long.groupBy().agg(
        *[
            F.max(F.when((F.col("split") == s) & (F.col("m") == m), F.col("v"))).alias(f"{m}_{s}")
            for m in ("acc", "auc")
            for s in SPLITS
        ]
    )
    return wide.select(
        (F.col("acc_train") - F.col("acc_validation")).alias("train_val_gap_acc"),
        (F.col("acc_validation") - F.col("acc_test")).alias("val_test_gap_acc"),
        (F.col("auc_train") - F.col("auc_validation")).alias("train_val_gap_auc"),
        (F.col("auc_validation") - F.col("auc_test")).alias("val_test_gap_auc"),
    )
