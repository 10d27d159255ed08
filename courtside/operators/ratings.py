"""Ratings of teams that allow for the strength of their opponents.

Every possession is one observation of an offence against a defence. Spark
adds the possessions up to one row per season and matchup; what a season then
needs is bounded by its schedule, however many possessions there are, and is
solved in one task per season without a matrix of all pairs of teams.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import game_seasons
from courtside.session import ship_package

PENALTY = 300.0
TOLERANCE = 1e-12


def conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """The x with product(x) = right, for a linear, symmetric and positive definite ``product``."""
    x, rest = np.zeros_like(right), right.copy()
    direction, size = rest.copy(), rest @ rest
    enough = (TOLERANCE**2) * size
    for _ in range(10 * len(right)):
        if size <= enough:
            break
        moved = product(direction)
        step = size / (direction @ moved)
        x += step * direction
        rest -= step * moved
        size, before = rest @ rest, size
        direction = rest + size / before * direction
    return x


def _rate_season(penalty: float):
    def rate(matchups: pa.Table) -> pa.Table:
        offence, defence = (np.array(matchups.column(c).to_pylist(), object) for c in ("poss_team", "def_team"))
        teams, places = np.unique(np.concatenate((offence, defence)), return_inverse=True)
        attack, guard = places[: len(offence)], places[len(offence) :] + len(teams)
        n = matchups.column("possessions").to_numpy().astype(float)
        points = matchups.column("points").to_numpy().astype(float)
        mean = points.sum() / n.sum()

        def added(per_matchup: np.ndarray) -> np.ndarray:
            both = np.bincount(attack, per_matchup, 2 * len(teams))
            return both + np.bincount(guard, per_matchup, 2 * len(teams))

        values = conjugate_gradients(lambda x: added(n * (x[attack] + x[guard])) + penalty * x, added(points - n * mean))
        played = added(n).astype(np.int64)
        return pa.table(
            {
                "season": pa.array([matchups.column("season")[0].as_py()] * len(teams), pa.string()),
                "team": pa.array(teams.tolist(), pa.string()),
                "off_poss": played[: len(teams)],
                "def_poss": played[len(teams) :],
                "off_rating": 100 * (mean + values[: len(teams)]),
                "def_rating": 100 * (mean + values[len(teams) :]),
            }
        )

    return rate


def adjusted_efficiency(poss: DataFrame, schedule: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per season and team, points scored and allowed per 100 possessions, adjusted for the opponents.

    Offences and defences get the values that minimise the squared error of
    every possession's points plus ``penalty`` times the sum of all squared
    values (ridge regression), so teams with few possessions stay near the
    season's mean. A low ``def_rating`` is good. Possessions without an owner or
    points, and games that the schedule does not list, are left out.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    ship_package(poss.sparkSession)
    known = poss.filter(F.col("poss_team").isNotNull() & F.col("possession_points").isNotNull())
    matchups = (
        known.groupBy("game_id", "poss_team", "def_team")
        .agg(F.count("*").alias("possessions"), F.sum("possession_points").alias("points"))
        .join(game_seasons(schedule), "game_id")
        .groupBy("season", "poss_team", "def_team")
        .agg(F.sum("possessions").alias("possessions"), F.sum("points").alias("points"))
    )
    kind = "season string, team string, off_poss long, def_poss long, off_rating double, def_rating double"
    return matchups.groupBy("season").applyInArrow(_rate_season(penalty), kind)
