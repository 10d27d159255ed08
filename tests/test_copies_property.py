"""The copy-collapsing plan agrees with plain per-play rules on random dirty games.

Games are generated from a seed with made-up names and descriptions: random
scoring, neutral, end-of-period and NULL-description plays, NULL and dipping
scores, both scores moving on one play, and every row repeated 1 to 12 times,
so runs longer than the explicit head of a run are exercised.
"""

import datetime as dt
import random

import possession_rules as rules
import pytest
from helpers import assert_same_bag
from pyspark.sql import functions as F

from courtside.operators import possessions as PO
from courtside.operators import runs
from courtside.operators import segmentation as SG
from courtside.plans import jobs
from courtside.schema import PLAY_COLUMNS, PLAY_SCHEMA

TEXTS = [
    ("P made Layup.", 2),
    ("P made Three Point Jumper.", 3),
    ("P made Free Throw.", 1),
    ("P missed Jumper.", 0),
    ("P Offensive Rebound.", 0),
    ("P Defensive Rebound.", 0),
    ("P Turnover.", 0),
    ("P Steal.", 0),
    ("P Block.", 0),
    ("Foul on P.", 0),
    ("Team Timeout", 0),
    ("Official TV Timeout", 0),
    ("Deadball Team Rebound.", 0),
    ("End of 1st half", 0),
    (None, 2),
]


def random_games(seed: int, games: int = 4):
    rng = random.Random(seed)
    rows = []
    for g in range(games):
        gid = 400000000 + seed * 100 + g
        home_score = away_score = 0
        secs = 2400
        n = rng.randint(3, 25)
        for pid in range(1, n + 1):
            text, pts = rng.choice(TEXTS)
            side = rng.choice(["home", "away", None])
            if pts and side == "home":
                home_score += pts
            elif pts and side == "away":
                away_score += pts
            if rng.random() < 0.05:
                away_score += 1
            secs = max(secs - rng.randint(0, 60), 0)
            half = 1 if secs >= 1200 else 2
            hs, as_ = home_score, away_score
            if rng.random() < 0.04:
                hs = None
            if rng.random() < 0.04 and hs:
                hs -= 2
            if pid == n:
                text, side, secs = "End of Game", None, 0
            if text and rng.random() < 0.1:
                text = text.upper()
            row = {c: None for c in PLAY_COLUMNS}
            row.update(
                game_id=gid,
                date=dt.date(2024, 1, 6),
                home="H",
                away="A",
                play_id=pid,
                half=half,
                secs_remaining=secs,
                play_length=rng.randint(-2, 40),
                description=(text.replace("P", "Pat Doe") if text else None),
                action_team=side,
                home_score=hs,
                away_score=as_,
                possession_before=rng.choice(["H", "A", None]),
                possession_after=rng.choice(["H", "A", None]),
            )
            copies = rng.choice([1, 1, 1, 2, 3, 5, 6, 7, 12])
            rows.extend([tuple(row[c] for c in PLAY_COLUMNS)] * copies)
    rng.shuffle(rows)
    return rows


def step_rows(rows, *names):
    """The named values of every play that survives, by the plain rules."""
    return [tuple(r[n] for n in names) for plays in rules.by_game(rows).values() for r in rules.surviving(rules.sequenced(plays))]


@pytest.fixture(params=[0, 60, None], ids=["all-collapsed", "mixed", "none-collapsed"])
def hot_rows(request, monkeypatch):
    """Games past this many rows are collapsed into runs: every game, some, or none."""
    if request.param is not None:
        monkeypatch.setattr(runs, "HOT_GAME_ROWS", request.param)
    return request.param


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_pipeline_equals_plain_rules(spark, seed, hot_rows):
    rows = random_games(seed)
    plays = spark.createDataFrame(rows, PLAY_SCHEMA).repartition(3)
    every = [p for game in rules.by_game(rows).values() for p in rules.sequenced(game)]
    deltas = ("game_id", "seq", "home_score", "away_score", "home_points", "away_points")
    assert_same_bag(PO.score_deltas(plays).collect(), [tuple(p[n] for n in deltas) for p in every])
    point = ("game_id", "seq", "home_points", "away_points")
    assert_same_bag(PO.resolve_owner(plays).collect(), step_rows(rows, *point, "owner", "team"))
    assert_same_bag(PO.label_sides(plays).collect(), step_rows(rows, *point, "team", "defence", "side"))
    assert_same_bag(PO.number_possessions(plays).collect(), step_rows(rows, *point, "team", "change", "possession_id"))
    assert_same_bag(PO.starting_clock(plays).collect(), step_rows(rows, *point, "secs_remaining", "start"))
    assert_same_bag(PO.aggregate_possessions(plays).collect(), rules.unvalidated(rows))
    assert_same_bag(PO.possessions(plays).collect(), rules.validated(rows))


def test_possessions_of_a_whole_play_table_equal_plain_rules(spark, sf001):
    plays = jobs.read_play_table(spark, sf001)
    expected = rules.validated([tuple(r) for r in plays.collect()])
    assert expected
    assert_same_bag(jobs.possessions(spark, sf001).collect(), expected)


def brute_clock_possessions(rows):
    """Clock possessions in plain Python, one row per play."""
    by_game = {}
    for r in rows:
        d = dict(zip(PLAY_COLUMNS, r))
        text = (d["description"] or "").lower()
        if d["description"] is not None and any(k in text for k in ("block", "steal", "foul")):
            continue
        team = d["away"] if d["action_team"] == "away" else d["home"]
        by_game.setdefault(d["game_id"], []).append(
            (d["game_id"], d["play_id"], d["secs_remaining"], d["play_length"], team, d["description"])
        )
    out = []

    def key(t):
        secs, pid, desc, team = t[2], t[1], t[5], t[4]
        return (secs is None, -(secs or 0), pid is None, pid or 0, desc is None, desc or "", team is None, team or "", t[3] is None, t[3] or 0)

    for plays in by_game.values():
        plays.sort(key=key)
        timed = []
        for i, t in enumerate(plays, start=1):
            start = 2400 if i == 1 else (None if t[2] is None or t[3] is None else t[2] + t[3])
            length = None if start is None or t[2] is None else start - t[2]
            if length is not None and length > 0:
                timed.append((*t[:2], i, t[2], t[3], t[4], t[5], start, length))
        for j, t in enumerate(timed):
            nxt = timed[j + 1][5] if j + 1 < len(timed) else None
            end = 0 if (t[5] is not None and nxt is not None and t[5] == nxt) else 1
            out.append((t[0], t[1], t[2], t[3], t[4], t[5], t[6], t[7], t[8], nxt, end))
    # possession_start is the next row's end flag.
    final = []
    for j, t in enumerate(out):
        nxt = out[j + 1] if j + 1 < len(out) and out[j + 1][0] == t[0] else None
        final.append((*t, nxt[10] if nxt else None))
    return final


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_clock_possessions_equal_brute_force(spark, seed, hot_rows):
    rows = random_games(seed)
    plays = spark.createDataFrame(rows, PLAY_SCHEMA).repartition(4)
    got = SG.clock_possessions(plays).collect()
    assert_same_bag(got, brute_clock_possessions(rows))


def test_row_order_and_partitions_do_not_matter(spark, hot_rows):
    rows = random_games(21, games=6)
    a = PO.possessions(spark.createDataFrame(rows, PLAY_SCHEMA).repartition(1)).collect()
    b = PO.possessions(spark.createDataFrame(list(reversed(rows)), PLAY_SCHEMA).repartition(7)).collect()
    assert_same_bag(a, b)


def test_games_are_independent(spark):
    rows = random_games(31, games=5)
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)
    whole = PO.possessions(plays)
    for gid in [r[0] for r in plays.select("game_id").distinct().collect()]:
        alone = PO.possessions(plays.filter(F.col("game_id") == gid)).collect()
        assert_same_bag(alone, whole.filter(F.col("game_id") == gid).collect())


def test_kept_games_reproduce_home_score(spark):
    plays = spark.createDataFrame(random_games(41, games=8), PLAY_SCHEMA)
    poss = PO.possessions(plays)
    check = poss.groupBy("game_id").agg(
        F.sum(F.when(F.col("poss_team") == F.col("home"), F.col("possession_points")).otherwise(0)).alias("calc"),
        F.max("home_score").alias("actual"),
    )
    assert check.filter(F.col("calc") != F.col("actual")).count() == 0


@pytest.mark.parametrize(
    "view", [PO.sequence_plays, PO.split_scoring, PO.number_possessions, SG.play_clock, SG.clock_possessions, SG.number_feed_possessions]
)
def test_copies_of_one_game_come_from_several_tasks(spark, monkeypatch, view):
    rows = [r for r in random_games(77, games=2)]
    often = spark.createDataFrame(rows, PLAY_SCHEMA).withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("_i")
    game = often.agg(F.min("game_id")).first()[0]
    plays = often.filter(F.col("game_id") == game)
    plain = view(plays).groupBy(*[c for c in view(plays).columns]).count().collect()
    monkeypatch.setattr(runs, "HOT_GAME_ROWS", 1000)
    monkeypatch.setattr(runs, "COPIES_A_TASK", 10_000)
    spread = view(plays)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 3 and max(sizes) < 0.7 * sum(sizes)
    assert_same_bag(spread.groupBy(*spread.columns).count().collect(), plain)
