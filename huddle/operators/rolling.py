"""Leak-free rolling features over each entity's earlier rows.

Every feature at a row uses only rows strictly before it in the entity's
order, so a model table built from them never sees the game it describes.

All windows share one partitioning and order, so Spark sorts once and runs
the window operators one after another over the sorted data. Rows per entity
are matches, not events, which keeps each window partition small.

Exponential average with gaps
-----------------------------
The average follows an affine recurrence per row, ``y <- a * y + b``:

* a null value leaves ``y`` as it is (``a = 1, b = 0``) and decays the weight
  of the old average for the next value;
* the first value seeds the average (``a = 0, b = s``);
* a later value after ``g`` nulls gives, with ``d = (1 - alpha) ** (g + 1)``,
  ``y = (d * y + alpha * s) / (d + alpha)``: ``a = d / (d + alpha)``,
  ``b = alpha * s / (d + alpha)``.

Composing affine maps is associative, so the prefix of maps is computed by
log-doubling with ``lag``: after step ``k`` each row holds the composition of
its last ``2 ** k`` maps. ``a`` stays in [0, 1], so the scan neither overflows
nor loses precision, and the work is linear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["season", "week", "game_id"]


def _spec(partition: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(*order)


def _before(partition: list[str], order: list[str]) -> Window:
    return _spec(partition, order).rowsBetween(Window.unboundedPreceding, -1)


def lagged_mean(df: DataFrame, metric: str, out: str, partition=("team",), order=ORDER) -> DataFrame:
    """Mean of the non-null ``metric`` over the entity's strictly earlier rows."""
    return df.withColumn(out, F.avg(F.col(metric)).over(_before(list(partition), list(order))))


def lagged_means(df: DataFrame, metrics: list[str], prefix: str, partition=("team",), order=ORDER) -> DataFrame:
    """``lagged_mean`` of several metrics in one window pass."""
    w = _before(list(partition), list(order))
    return df.select("*", *[F.avg(F.col(m)).over(w).alias(prefix + m) for m in metrics])


def doubling_steps(df: DataFrame, partition: list[str]) -> int:
    """Doubling steps that cover the entity with the most rows."""
    longest = df.groupBy(*partition).count().agg(F.max("count")).first()[0] or 1
    return (longest - 1).bit_length()


def ema(
    df: DataFrame,
    metric: str,
    out: str,
    span: float,
    partition=("team",),
    order=ORDER,
    lagged: bool = True,
    steps: int | None = None,
) -> DataFrame:
    """Exponential average of ``metric`` per entity (alpha = 2 / (span + 1)).

    With ``lagged`` the value at a row averages the entity's earlier rows only
    (null until the first earlier non-null value). The longest history is
    counted first, so ``df`` should be cheap to read again; ``steps``, from
    ``doubling_steps``, saves that count.
    """
    partition, order = list(partition), list(order)
    alpha = 2.0 / (float(span) + 1.0)
    w = _spec(partition, order)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    s = F.col(metric).cast("double")
    base = df.select("*", F.row_number().over(w).alias("_idx"))
    base = base.select("*", F.max(F.when(s.isNotNull(), F.col("_idx"))).over(prior).alias("_last"))
    if alpha >= 1.0:
        a = F.when(s.isNotNull(), F.lit(0.0)).otherwise(F.lit(1.0))
        b = F.when(s.isNotNull(), s).otherwise(F.lit(0.0))
    else:
        gap = (F.col("_idx") - F.col("_last") - F.lit(1)).cast("double")
        d = F.pow(F.lit(1.0 - alpha), gap + F.lit(1.0))
        a = (
            F.when(s.isNull(), F.lit(1.0))
            .when(F.col("_last").isNull(), F.lit(0.0))
            .otherwise(d / (d + F.lit(alpha)))
        )
        b = (
            F.when(s.isNull(), F.lit(0.0))
            .when(F.col("_last").isNull(), s)
            .otherwise(F.lit(alpha) * s / (d + F.lit(alpha)))
        )
    cur = base.withColumns({"_a": a, "_b": b})
    for k in range(doubling_steps(df, partition) if steps is None else steps):
        shift = 1 << k
        pa, pb = F.lag("_a", shift).over(w), F.lag("_b", shift).over(w)
        cur = cur.withColumns(
            {
                "_a": F.when(pa.isNull(), F.col("_a")).otherwise(F.col("_a") * pa),
                "_b": F.when(pb.isNull(), F.col("_b")).otherwise(F.col("_a") * pb + F.col("_b")),
            }
        )
    seen = F.col("_last").isNotNull() | s.isNotNull()
    inclusive = F.when(seen, F.col("_b"))
    value = F.lag(inclusive, 1).over(w) if lagged else inclusive
    return cur.withColumn(out, value).drop("_idx", "_last", "_a", "_b")


def momentum(
    df: DataFrame,
    metric: str = "explosive_rate",
    span: float = 5,
    out: str = "momentum_score",
    partition=("team",),
    order=ORDER,
    sd_floor: float = 1e-12,
    digits: int = 4,
    steps: int | None = None,
) -> DataFrame:
    """Momentum: z-score of (lagged EMA - lagged mean) against earlier deltas.

    The mean and sample standard deviation come from the entity's strictly
    earlier non-null deltas; fewer than two of them, or a spread below
    ``sd_floor``, gives no z. The score is z rounded half-to-even, 0 when absent.
    """
    partition, order = list(partition), list(order)
    x = lagged_mean(df, metric, "_mean", partition, order)
    x = ema(x, metric, "_ema", span, partition, order, steps=steps)
    x = x.withColumn("_delta", F.col("_ema") - F.col("_mean"))
    prior = _before(partition, order)
    x = x.withColumns(
        {
            "_m": F.avg("_delta").over(prior),
            "_sd": F.stddev_samp("_delta").over(prior),
            "_n": F.count("_delta").over(prior),
        }
    )
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") >= F.lit(sd_floor)), (F.col("_delta") - F.col("_m")) / F.col("_sd"))
    out_col = F.coalesce(F.bround(z, digits), F.lit(0.0))
    return x.withColumn(out, out_col).drop("_mean", "_ema", "_delta", "_m", "_sd", "_n")


def season_reset_partition() -> tuple[list[str], list[str]]:
    """Partition and order for features that restart every season."""
    return ["team", "season"], ["week", "game_id"]
