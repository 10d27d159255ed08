"""Tables for models of games: what was known before each game, and how likely a lead is to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import rules
from courtside.operators.games import completed_games
from courtside.session import WorkTables

TOLERANCE = 1e-12
MOST_STEPS = 100


def team_name(column: str) -> Column:
    """A team's name without outer white space."""
    return F.trim(F.col(column), F.lit(" \t\r\n"))


def listed_games(schedule: DataFrame) -> DataFrame:
    """Each game's last listing, with clean team names, unless a team is missing."""
    last = schedule.groupBy("game_id").agg(F.max_by(F.struct("date", "season", "home", "away"), "date").alias("last"))
    games = last.select("game_id", "last.date", "last.season", team_name("last.home").alias("home"), team_name("last.away").alias("away"))
    return games.filter(F.col("home").isNotNull() & F.col("away").isNotNull())


def _team_totals(poss: DataFrame) -> DataFrame:
    """Per game and team: its possessions, and points with their number on offence and on defence."""
    owned = poss.filter(F.col("poss_team").isNotNull())
    sides = F.array(*(F.struct(team_name(c).alias("team"), F.lit(off).alias("off")) for c, off in (("poss_team", 1), ("def_team", 0))))
    rows = owned.select("game_id", F.col("possession_points").alias("points"), F.inline(sides))
    scored = F.when(F.col("points").isNotNull(), 1).otherwise(0)
    return rows.groupBy("game_id", "team").agg(
        F.sum("off").alias("off_poss"),
        F.sum(F.col("off") * F.col("points")).alias("off_points"),
        F.sum(F.col("off") * scored).alias("off_scored"),
        F.sum((1 - F.col("off")) * F.col("points")).alias("def_points"),
        F.sum((1 - F.col("off")) * scored).alias("def_scored"),
    )


def pregame_features(poss: DataFrame, plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per scheduled game: its betting lines and result, and both teams' season up to the day before.

    ``poss`` are the validated possessions of ``plays``. A team's columns come
    from its completed games of the same season with an earlier date, so no
    later result can leak into them: the number of games, days of rest,
    possessions per game, and points per possession scored and allowed.
    """
    games = listed_games(schedule)
    known = lambda c: F.max(F.when(~F.isnan(c), F.col(c))).alias(c)
    lines = plays.groupBy("game_id").agg(known("home_favored_by"), known("total_line"))
    done = completed_games(poss).withColumn("done", F.lit(1))
    finals = poss.groupBy("game_id").agg(F.max("home_score").alias("home_points"), F.max("away_score").alias("away_points"))
    finals = finals.join(done, "game_id")

    both = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("team")) for side in ("home", "away")))
    played = games.select("game_id", "season", "date", F.inline(both)).join(done, "game_id", "left")
    played = played.join(_team_totals(poss), ["game_id", "team"], "left").withColumn("day", F.unix_date("date"))
    # A team's games of one season, so each window is small.
    earlier = Window.partitionBy("season", "team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.sum(F.when(F.col("done") == 1, F.col(c))).over(earlier)
    per = lambda total, count: F.when(count > 0, total / count).cast("double")
    count = F.coalesce(so_far("done"), F.lit(0)).cast("long")
    facts = {
        "games": count,
        "rest_days": (F.col("day") - F.max(F.when(F.col("done") == 1, F.col("day"))).over(earlier)).cast("int"),
        "pace": per(F.coalesce(so_far("off_poss"), F.lit(0)), count),
        "off_ppp": per(so_far("off_points"), so_far("off_scored")),
        "def_ppp": per(so_far("def_points"), so_far("def_scored")),
    }
    form = played.select("game_id", "side", F.struct(*(c.alias(name) for name, c in facts.items())).alias("form"))
    form = form.groupBy("game_id").agg(*(F.max(F.when(F.col("side") == side, F.col("form"))).alias(side) for side in ("home", "away")))
    form = form.select("game_id", *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("home", "away") for name in facts))
    return (
        games.join(lines, "game_id", "left")
        .join(finals.drop("done"), "game_id", "left")
        .join(form, "game_id")
        .select("game_id", "date", "season", "home", "away", *lines.columns[1:], "home_points", "away_points", *form.columns[1:])
    )


def _fit(cases: DataFrame) -> tuple[float, float]:
    """The weights of ``x`` and ``z`` that best tell ``won``, by Newton steps on sums over all cases.

    They minimise their own squares plus the log loss of all cases, each
    counted ``n`` times; a step that does not lower it is halved.
    """

    def sums(a: float, b: float) -> tuple[float, np.ndarray, np.ndarray]:
        score = a * F.col("x") + b * F.col("z")
        chance = 1 / (1 + F.exp(-score))
        missed = F.when(F.col("won") == 1, -score).otherwise(score)
        loss = F.greatest(missed, F.lit(0.0)) + F.log1p(F.exp(-F.abs(missed)))
        off, spread = F.col("n") * (chance - F.col("won")), F.col("n") * chance * (1 - chance)
        parts = [F.col("n") * loss, off * F.col("x"), off * F.col("z")]
        parts += [spread * F.col("x") ** 2, spread * F.col("x") * F.col("z"), spread * F.col("z") ** 2]
        loss, gx, gz, hxx, hxz, hzz = (v or 0.0 for v in cases.agg(*(F.sum(p) for p in parts)).first())
        slope = np.array([gx + 2 * a, gz + 2 * b])
        return loss + a * a + b * b, slope, np.array([[hxx + 2, hxz], [hxz, hzz + 2]])

    at = np.zeros(2)
    best, slope, bend = sums(*at)
    step = -np.linalg.solve(bend, slope)
    for _ in range(MOST_STEPS):
        if np.abs(step).max() <= TOLERANCE * (1 + np.abs(at).max()):
            break
        loss, *there = sums(*(at + step).tolist())
        if loss > best + TOLERANCE * best:
            step = step / 2
            continue
        at, best, (slope, bend) = at + step, loss, there
        step = -np.linalg.solve(bend, slope)
    return float(at[0]), float(at[1])


def win_probability(poss: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """The home side's chance to win at the end of every possession, by its lead and the clock.

    The chance is a logistic function of the time left and of the lead against
    it, with two weights learned from the possessions of completed games that
    did not end level. These are first counted by clock, lead and winner, a
    table whose size the game bounds, so the steps of the fit are cheap.
    Possessions without scores or a clock are left out.
    """
    rated = poss.filter("home_score is not null and away_score is not null and possession_end_time >= 0")
    rated = rated.withColumn("lead", (F.col("home_score") - F.col("away_score")).cast("int"))
    share = F.sqrt((F.col("possession_end_time") + 1) / game_seconds)
    lead: Column = F.col("lead") / share
    finals = rated.groupBy("game_id").agg(F.max("home_score").alias("home"), F.max("away_score").alias("away"))
    decided = finals.filter("home != away").join(completed_games(poss), "game_id", "left_semi")
    decided = decided.select("game_id", (F.col("home") > F.col("away")).cast("int").alias("won"))
    counted = rated.join(decided, "game_id").groupBy("possession_end_time", "lead", "won").agg(F.count("*").alias("n"))
    work = WorkTables(poss.sparkSession, "win-probability")
    cases = work.save(counted.select(share.alias("x"), lead.alias("z"), "won", "n"))
    a, b = _fit(cases)
    work.drop(cases)
    return rated.select(
        *("game_id", "date", "home", "away", "possession_id", "poss_team", "def_team", "poss_team_home_away"),
        "possession_end_time",
        "lead",
        (1 / (1 + F.exp(-(a * share + b * lead)))).alias("home_win_probability"),
    )
