"""Exact Shapley values of feature groups for a fitted classifier.

A group's value is the mean, over all orders in which groups can join, of how
much the log-odds change when the group's features take the row's values
instead of their means. With few groups every subset can be scored, so nothing
is sampled: each row is scored once for each subset.
"""

from __future__ import annotations

from math import factorial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Subsets double with every group.
MOST_GROUPS = 12


def group_contributions(model: PipelineModel, rows: DataFrame, keys: list[str], groups: dict[str, list[str]], means: dict[str, float]) -> DataFrame:
    """``keys``, ``factor``, ``win_probability``, ``base`` and ``contribution``: one row for each row and group.

    ``base`` is the log-odds with all features at their ``means``; with the
    contributions it adds up to the log-odds of the row. Groups without features
    contribute 0. ``keys`` must tell the rows apart, and every feature of the
    model must be in one group. Null features count as 0.
    """
    used = [name for name, features in groups.items() if features]
    if len(used) > MOST_GROUPS:
        raise ValueError(f"{len(used)} groups have too many subsets to score")
    n = len(used)
    subsets = rows.withColumn("_subset", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))))
    present = {feature: F.col("_subset").bitwiseAND(F.lit(1 << i)) != 0 for i, name in enumerate(used) for feature in groups[name]}
    replaced = subsets.select("_subset", *keys, *[F.when(on, F.coalesce(F.col(f).cast("double"), F.lit(0.0))).otherwise(F.lit(float(means[f]))).alias(f) for f, on in present.items() if f not in keys],
                              *[F.when(present[f], F.col(f).cast("double")).otherwise(F.lit(float(means[f]))).alias(f"_{f}") for f in keys if f in present])
    # Features that are also keys keep their name for the model, and the keys move aside.
    shared = [f for f in keys if f in present]
    replaced = replaced.withColumnsRenamed({f: f"_key_{f}" for f in shared}).withColumnsRenamed({f"_{f}": f for f in shared})
    own = [f"_key_{k}" if k in shared else k for k in keys]
    odds = vector_to_array("probability")
    scored = model.transform(replaced).select("_subset", *own, odds[1].alias("_p"), (F.ln(odds[1]) - F.ln(odds[0])).alias("_odds")).withColumnsRenamed(dict(zip(own, keys)))

    def value(i: int):
        """Sum of the log-odds of all subsets, each with the share of orders in which the group joins there or has just joined."""
        shares = []
        for subset in range(2**n):
            inside = subset.bit_count() - (subset >> i & 1)
            share = factorial(inside) * factorial(n - 1 - inside) / factorial(n)
            shares.append(share if subset >> i & 1 else -share)
        return F.sum(F.col("_odds") * F.array(*map(F.lit, shares))[F.col("_subset")])

    pick = lambda column, subset: F.max(F.when(F.col("_subset") == subset, F.col(column)))
    values = [value(used.index(name)) if name in used else F.lit(0.0) for name in groups]
    found = scored.groupBy(*keys).agg(pick("_p", 2**n - 1).alias("win_probability"), pick("_odds", 0).alias("base"), *[v.alias(f"_value_{i}") for i, v in enumerate(values)])
    each = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(f"_value_{i}").alias("contribution")) for i, name in enumerate(groups)])
    return found.select(*keys, "win_probability", "base", F.inline(each)).select(*keys, "factor", "win_probability", "base", "contribution")
