"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flag(cond: Column) -> Column:
    """A 0/1 int from a condition; an unknown (null) condition counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sum_or_zero(c: Column | str, zero=0) -> Column:
    """Sum that gives 0 instead of null over an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(zero))


def confidence(p: Column) -> Column:
    """Answer confidence: min(95, max(50, |p - 0.5| * 200))."""
    return F.least(F.lit(95.0), F.greatest(F.lit(50.0), F.abs(p - F.lit(0.5)) * F.lit(200.0)))


def composite_strength(epa: Column, form: Column, win_pct: Column, rank: Column) -> Column:
    """Weighted opponent strength; weights 0.4 / 0.3 / 0.2 / 0.1, 16.5 is the mid rank of 32."""
    return (
        F.lit(0.4) * epa
        + F.lit(0.3) * form
        + F.lit(0.2) * (win_pct - F.lit(0.5))
        + F.lit(0.1) * (F.lit(16.5) - rank) / F.lit(32.0)
    )
