"""Forecasts of upcoming games from how both teams' possessions have gone so far.

A game is a row of turns, taken by the sides one after the other. Each turn is
one of the owner's possessions so far or one of those that its opponent has
defended, with the points and the seconds that it took; the turn that uses up
the clock is the last. Nothing is simulated: the expected points follow exactly
from those with less time left, and so do the mean and spread of the final
margin, which give the chance to win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import rules
from courtside.operators.modelling import listed_games, team_name
from courtside.session import WorkTables, ship_package

AS_OF = "2024-03-07"
GAMES_AT_ONCE = 64
GAME = ["game_id", "date", "home", "away"]
PARTS = ("home_attack", "away_guard", "away_attack", "home_guard")
_TURNS = "array<struct<seconds:int,n:long,points:double,squares:double>>"


def _turns(*by: Column, possessions: DataFrame) -> DataFrame:
    """Possessions by their length, one list per group: how many, their points and squared points."""
    per = possessions.groupBy(*by, "seconds").agg(
        F.count("*").alias("n"), F.sum("points").alias("points"), F.sum(F.col("points") ** 2).alias("squares")
    )
    names = [c for c in per.columns if c not in ("seconds", "n", "points", "squares")]
    # A list is as long as there are different lengths, which the clock bounds.
    return per.groupBy(*names).agg(F.collect_list(F.struct("seconds", "n", "points", "squares")).cast(_TURNS).alias("turns"))


def _mixture(first: list[dict], second: list[dict], everything: list[dict], seconds: int) -> np.ndarray:
    """Per length up to ``seconds``: the chance of such a turn, and its expected points and squared points."""
    out = np.zeros((3, seconds + 1))
    for turns in (first, second):
        turns = turns if turns and any(t["seconds"] > 0 for t in turns) else everything
        total = sum(t["n"] for t in turns)
        for t in turns:
            out[:, min(t["seconds"], seconds)] += np.array([t["n"], t["points"], t["squares"]]) / (2 * total)
    return out


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row the product of two power series, cut to their length."""
    n = a.shape[-1]
    size = -(-2 * n // 256) * 256  # transforms are fast at such sizes
    return np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:, :n]


def _inverse(a: np.ndarray) -> np.ndarray:
    """Row by row one divided by a power series, with twice as many terms right after each step."""
    out, n = 1 / a[:, :1], a.shape[-1]
    while out.shape[-1] < n:
        longer = min(2 * out.shape[-1], n)
        out = np.pad(out, ((0, 0), (0, longer - out.shape[-1])))
        out = 2 * out - _times(out, _times(out, a[:, :longer]))
    return out


def expected_results(home: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Per game the expected points of both sides and the home side's chance to win.

    ``home`` and ``away`` hold each side's turns, a matrix as from ``_mixture``
    per game; all games are worked out together. What is to come with a given
    time left is what the next turn brings and what follows on the time that it
    leaves. Taken as power series over the seconds left, these sums are
    products, and the two sides' equations are solved for all seconds at once.
    """
    (h, h_scored, _), (a, a_scored, _) = home.swapaxes(0, 1), away.swapaxes(0, 1)
    _, h_points, h_squares = home.sum(axis=2).T[:, :, None]
    _, a_points, a_squares = away.sum(axis=2).T[:, :, None]
    both = -_times(h, a)
    both[:, 0] += 1
    rounds = _inverse(both)
    some_time = np.ones(h.shape)
    some_time[:, 0] = 0  # without time left nothing is to come
    turns = _times(rounds, some_time)
    # By owner of the next turn: home points, away points, then the squared margin.
    home_points = h_points * turns, _times(a, h_points * turns)
    away_points = _times(h, a_points * turns), a_points * turns
    margins = [x - y for x, y in zip(home_points, away_points)]
    h_own = h_squares * some_time + 2 * _times(h_scored, margins[1])
    a_own = a_squares * some_time - 2 * _times(a_scored, margins[0])
    h_square = _times(rounds, h_own + _times(h, a_own))
    squares = h_square, a_own + _times(a, h_square)
    # A coin decides who begins.
    home_total, away_total, square = ((x[:, -1] + y[:, -1]) / 2 for x, y in (home_points, away_points, squares))
    lead = home_total - away_total
    spread = np.sqrt(np.maximum(square - lead**2, 0))
    certain = np.sign(np.round(lead, 6))
    chance = [(1 + (math.erf(x / s / math.sqrt(2)) if s > 1e-6 else c)) / 2 for x, s, c in zip(lead, spread, certain)]
    return np.stack((home_total, away_total, np.array(chance)))


def forecast_games(poss: DataFrame, schedule: DataFrame, as_of=AS_OF, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Expected final scores and the home side's chance to win for games listed on or after ``as_of``.

    ``poss`` are the validated possessions so far; those dated later, without
    an owner or of negative length are left out. A team without a possession
    that took time is taken for the average of all teams. Without any such
    possession there is no forecast. A level score counts as half a win.
    """
    ship_package(poss.sparkSession)
    day = F.lit(str(as_of)).cast("date")
    seconds = F.col("possession_start_time") - F.col("possession_end_time")
    known = poss.filter((F.col("date") < day) & F.col("poss_team").isNotNull() & (seconds >= 0)).select(
        team_name("poss_team").alias("attack"),
        team_name("def_team").alias("guard"),
        seconds.cast("int").alias("seconds"),
        F.coalesce("possession_points", F.lit(0)).cast("double").alias("points"),
    )
    # Saved, since each of a game's parts is summed from them.
    known = WorkTables(poss.sparkSession, "forecast").save(known)
    games = listed_games(schedule).filter(F.col("date") >= day).select(*GAME)
    told = games
    for part in PARTS:
        side, role = part.split("_")
        told = told.join(_turns(F.col(role).alias(side), possessions=known).withColumnRenamed("turns", part), side, "left")
    average = _turns(F.lit(0).alias("all"), possessions=known).filter(F.exists("turns", lambda t: t["seconds"] > 0))
    # A single row.
    told = told.withColumn("all", F.lit(0)).join(F.broadcast(average), "all").select(*GAME, *PARTS, "turns")

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), GAMES_AT_ONCE):
                batch = whole.slice(first, GAMES_AT_ONCE)
                rows = batch.select([*PARTS, "turns"]).to_pylist()
                sides = [np.stack([_mixture(r[a], r[b], r["turns"], game_seconds) for r in rows]) for a, b in (PARTS[:2], PARTS[2:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in GAME), *map(pa.array, expected_results(*sides))],
                    names=[*GAME, "home_points", "away_points", "home_win_probability"],
                )

    kind = "game_id long, date date, home string, away string, home_points double, away_points double, home_win_probability double"
    # Few bytes but much work a game, so the number of tasks is not left to Spark.
    tasks = int(poss.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By two columns, as Spark leaves out a shuffle by the one that the games are grouped by already.
    return told.repartition(tasks, "game_id", "date").mapInArrow(forecast, kind)
