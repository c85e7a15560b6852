"""Team ratings from winning margins, adjusted for the strength of all opponents at once.

Each rating equals the team's mean of margin plus opponent's rating, which is
one linear system per season. Spark adds the games up to one row per pair of
teams, and each season's system is solved by conjugate gradients over its pairs,
so memory follows the number of pairs that met, not the square of the teams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.forecast import schedule_sides

#: Largest error in a team's equation that counts as solved, relative to the largest total margin.
TOLERANCE = 1e-13


def groups_of(team: np.ndarray, opponent: np.ndarray, n: int) -> np.ndarray:
    """For each team the smallest team number that its games link it to; every pair is given both ways."""
    group = np.arange(n)
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, team, group[opponent])
        lowest = lowest[lowest]
        if (lowest == group).all():
            return group
        group = lowest


def solve_ratings(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ratings with a mean of 0 in each group of linked teams, and the groups; every pair is given both ways."""
    n = int(team.max()) + 1
    played = np.bincount(team, games, n)
    group = groups_of(team, opponent, n)
    size = np.bincount(group, minlength=n)[group]

    def centred(x: np.ndarray) -> np.ndarray:
        return x - np.bincount(group, x, n)[group] / size

    rating = np.zeros(n)
    left = centred(np.bincount(team, margin, n))
    enough = TOLERANCE * max(1.0, np.abs(left).max())
    step = scaled = centred(left / played)
    power = left @ scaled
    for _ in range(20 * n):
        if np.abs(left).max() <= enough:
            break
        change = played * step - np.bincount(team, games * step[opponent], n)
        length = power / (step @ change)
        rating, left = rating + length * step, centred(left - length * change)
        scaled = centred(left / played)
        power, before = left @ scaled, power
        step = scaled + power / before * step
    return centred(rating), group


def adjusted_ratings(schedule: DataFrame) -> DataFrame:
    """Rating, games and group of every team and season with a scored game against another team."""
    sides = schedule_sides(schedule).where("margin IS NOT NULL AND team != opponent AND season IS NOT NULL")
    pairs = sides.groupBy("season", "team", "opponent").agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        # Codes in the order of their code points, so that a group's smallest number is its smallest code.
        codes, number = np.unique(np.concatenate([season["team"], season["opponent"]]).astype(str), return_inverse=True)
        team, opponent = np.split(number, 2)
        games = season["games"].to_numpy(float)
        rating, group = solve_ratings(team, opponent, games, season["margin"].to_numpy(float))
        played = np.bincount(team, games).astype(np.int64)
        return pd.DataFrame({"season": season["season"].iloc[0], "team": codes, "group_code": codes[group], "n_games": played, "rating": rating})

    return pairs.groupBy("season").applyInPandas(rate, "season int, team string, group_code string, n_games bigint, rating double")
