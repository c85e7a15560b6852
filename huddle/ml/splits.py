"""Time-ordered season splits and expanding season folds.

Splits are decided on the distinct seasons of a table, a list whose length
is the number of seasons, so it is collected to the driver and the splits
become ``season IN (...)`` filters that prune season partitions at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


class SplitError(ValueError):
    """A split is empty or two splits share a season."""


@dataclass(frozen=True)
class SeasonSplits:
    train: list[int]
    validation: list[int]
    test: list[int]

    def as_dict(self) -> dict[str, list[int]]:
        return {"train": self.train, "validation": self.validation, "test": self.test}

    def label(self, season: Column | str = "season") -> Column:
        """The split name of a season, null for seasons in no split."""
        s = F.col(season) if isinstance(season, str) else season
        return (
            F.when(s.isin(self.train), F.lit("train"))
            .when(s.isin(self.validation), F.lit("validation"))
            .when(s.isin(self.test), F.lit("test"))
        )

    def rows(self, df: DataFrame, split: str) -> DataFrame:
        return df.where(F.col("season").isin(self.as_dict()[split]))


def distinct_seasons(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select("season").distinct().collect() if r[0] is not None)


def check_splits(train: list[int], validation: list[int], test: list[int]) -> SeasonSplits:
    parts = {"train": list(train), "validation": list(validation), "test": list(test)}
    for name, seasons in parts.items():
        if not seasons:
            raise SplitError(f"season split '{name}' is empty")
    seen: dict[int, str] = {}
    for name, seasons in parts.items():
        for s in seasons:
            if s in seen:
                raise SplitError(f"season {s} is in both '{seen[s]}' and '{name}'")
            seen[s] = name
    return SeasonSplits(sorted(parts["train"]), sorted(parts["validation"]), sorted(parts["test"]))


def default_splits(seasons: list[int], n_train: int = 6, n_validation: int = 2) -> SeasonSplits:
    """First ``n_train`` sorted seasons train, next ``n_validation`` validate, rest test."""
    s = sorted(set(seasons))
    return check_splits(s[:n_train], s[n_train:n_train + n_validation], s[n_train + n_validation:])


def splits_for(df: DataFrame, train=None, validation=None, test=None) -> SeasonSplits:
    """Explicit splits when all three are given, else the default over ``df``'s seasons."""
    if train is not None and validation is not None and test is not None:
        return check_splits(train, validation, test)
    return default_splits(distinct_seasons(df))


def expanding_folds(seasons: list[int], n_folds: int = 3, first_train: int | None = None, n_val: int = 1):
    """Folds that train on all earlier seasons and validate on the next ``n_val``.

    With 6 training seasons and 3 folds the folds train on seasons 1-3, 1-4 and
    1-5 and validate on seasons 4, 5 and 6.
    """
    s = sorted(set(seasons))
    if first_train is None:
        first_train = len(s) - n_folds * n_val
    if first_train < 1:
        raise SplitError("not enough seasons for the requested folds")
    folds = []
    for i in range(n_folds):
        end = first_train + i * n_val
        folds.append((s[:end], s[end:end + n_val]))
    return folds
