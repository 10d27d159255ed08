"""Single-behaviour checks of text, window and distribution operators.

Play descriptions, team names and values below are made up for the test.
"""

import datetime as dt
import math

import numpy as np
import pytest
from helpers import plays_from_csv
from pyspark.sql import functions as F

from courtside.operators import distributions as DI
from courtside.operators import plays as PL
from courtside.operators import segmentation as SG
from courtside.plans import refresh as RF


def one_col(spark, values, name="description"):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)], f"game_id bigint, play_id int, {name} string")


def test_rebounders(spark):
    df = one_col(spark, ["Di Orr Offensive Rebound.", None, "  Zoë O'Neil Defensive Rebound.\t", "X offensive rebound defensive rebound"])
    rows = PL.extract_rebounders(df).orderBy("play_id").collect()
    assert (rows[0].offensive_rebound_player, rows[0].defensive_rebound_player) == ("di orr", "")
    assert (rows[1].offensive_rebound_player, rows[1].defensive_rebound_player) == ("", "")
    assert rows[2].defensive_rebound_player == "zoë o'neil"
    assert rows[3].offensive_rebound_player == "x" and rows[3].defensive_rebound_player == "x"


def test_play_types(spark):
    df = one_col(spark, ["player turn over", "Foul on Cy Fox.", "Foul Turnover", "H Timeout", None])
    got = [r.play_type for r in PL.classify_play_type(df).orderBy("play_id").collect()]
    assert got == ["Turnover", "Foul", "Turnover", None, None]


def test_substring_flags_match_inside_names(spark):
    df = one_col(spark, ["Foul on Amadeo Ruiz.", "X  made Layup.", "turn over"])
    rows = PL.flag_events(df).orderBy("play_id").collect()
    assert rows[0].shot_attempt == 1 and rows[0].made_shot == 1
    assert rows[2].turnover == 0


def test_paint_keywords(spark):
    df = one_col(spark, ["Bo Lee missed Dunk."])
    assert PL.flag_paint_attempts(df).first().paint_attempt == 1
    assert PL.flag_paint_attempts(df, ["layup"]).first().paint_attempt == 0


def test_mark_possession_ends(spark):
    plays = plays_from_csv(
        spark,
        """
game_id,play_id,half,secs_remaining,play_length,action_team,description,home_score,away_score
1,1,1,2390,10,home,a,0,0
1,2,1,2380,10,home,b,0,0
1,3,1,2370,10,away,c,0,0
""",
    )
    rows = SG.clock_possessions(plays).orderBy("play_id2").collect()
    assert [r.end_of_possession for r in rows] == [0, 1, 1]
    assert [r.possession_start for r in rows] == [1, 1, None]


def test_feed_possession_ids(spark):
    df = spark.createDataFrame(
        [(1, 1, 100, "a", "H", "H"), (1, 2, 90, "b", "H", "A"), (1, 3, 80, "c", None, None), (1, 4, 70, "d", "A", "A")],
        "game_id bigint, play_id int, secs_remaining int, description string, possession_before string, possession_after string",
    )
    rows = SG.number_feed_possessions(df).orderBy("play_id").collect()
    assert [r.possession_id for r in rows] == [0, 1, 2, 2]


def test_date_spine(spark):
    got = [r.date for r in RF.date_spine(spark, "2023-10-01", "2023-10-04").orderBy("date").collect()]
    assert got == [dt.date(2023, 10, 1), dt.date(2023, 10, 2), dt.date(2023, 10, 3)]
    assert RF.date_spine(spark, "2023-10-04", "2023-10-04").count() == 0
    assert RF.date_spine(spark, "2023-10-05", "2023-10-04").count() == 0


def values(spark, xs):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "x double")


def test_histograms(spark):
    h = DI.density_histogram(values(spark, [0, 1, 2, 3, 4]), "x", bins=2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 3]
    assert [r.density for r in h] == pytest.approx([0.2, 0.3])
    flat = DI.histogram(values(spark, [5, 5]), "x", bins=2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in flat] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]
    assert DI.histogram(values(spark, [None, float("nan")]), "x").count() == 0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    xs = np.round(rng.normal(70, 12, 500)).tolist()
    counts, edges = np.histogram(xs, bins=13)
    got = DI.histogram(values(spark, xs), "x", bins=13).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()
    assert [r.lower for r in got] == pytest.approx(edges[:-1].tolist())


def test_kde_example(spark):
    rows = DI.gaussian_kde(values(spark, [-1, 0, 1]), "x", num_points=3).orderBy("point").collect()
    assert [r.density for r in rows] == pytest.approx([0.249343, 0.318156, 0.249343], abs=1e-6)
    assert DI.gaussian_kde(values(spark, [2, 2, 2]), "x").count() == 0
    assert DI.gaussian_kde(values(spark, [2]), "x").count() == 0


def test_kde_matches_formula(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(0, 1, 400)
    rows = DI.gaussian_kde(values(spark, xs.tolist()), "x", num_points=50).orderBy("point").collect()
    n = len(xs)
    h = xs.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), 50)
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r.x for r in rows] == pytest.approx(grid.tolist())
    assert [r.density for r in rows] == pytest.approx(dens.tolist(), rel=1e-9, abs=1e-12)


def test_density_area_is_one(spark):
    rng = np.random.default_rng(5)
    h = DI.density_histogram(values(spark, rng.normal(size=300).tolist()), "x", bins=30).collect()
    assert sum(r.density * (r.upper - r.lower) for r in h) == pytest.approx(1.0)


def test_approximate_distribution_series(spark):
    out = DI.approximate_distribution(values(spark, [1, 2, 2, 3, 5]), "x", bins=4, num_points=7)
    got = {r.series: r["n"] for r in out.groupBy("series").agg(F.count("*").alias("n")).collect()}
    assert got == {"histogram": 4, "kde": 7}


def test_team_tempo_counts_overtime_and_the_last_listed_season(spark):
    from courtside.operators.games import team_tempo

    poss = spark.createDataFrame(
        [(1, "H", 2, 1200), (1, "A", 3, 0), (1, "H", None, 600), (1, None, 0, None), (2, "H", 1, None), (3, "H", 9, 0)],
        "game_id long, poss_team string, possession_points long, possession_end_time int",
    )
    plays = spark.createDataFrame([(1, 1), (1, 3), (1, 3), (2, 2)], "game_id long, half int")
    listed = [(1, "2023-01-02", "2022-23"), (1, "2023-11-05", "2023-24"), (2, "2022-12-01", "2022-23")]
    schedule = spark.createDataFrame(listed, "game_id long, date string, season string")
    assert sorted(tuple(r) for r in team_tempo(poss, plays, schedule).collect()) == [
        ("2022-23", "H", 1, 1, 1, 0.0, None, 100.0),
        ("2023-24", "A", 1, 1, 3, 45.0, 40 / 45, 300.0),
        ("2023-24", "H", 1, 2, 2, 45.0, 80 / 45, 100.0),
    ]


def test_opening_length_follows_the_feeds_first_play(spark):
    plays = plays_from_csv(spark, "game_id,play_id,secs_remaining,play_length\n1,1,2381,0\n1,2,2370,11\n1,1,,4\n1,3,2360,\n")
    got = sorted(map(tuple, PL.repair_opening_length(plays).collect()), key=repr)
    assert got == [(1, 1, 2381, 19), (1, 1, None, None), (1, 2, 2370, 11), (1, 3, 2360, None)]


def test_event_flags(spark):
    texts = {
        "Al Orr made Three Point Jumper.": {"shot_attempt", "made_shot", "shot_3pt_flag"},
        "AL ORR MADE FREE THROW.": {"shot_attempt", "made_shot", "free_throw_attempt", "made_free_throw"},
        "Al Orr missed Free Throw.": {"shot_attempt", "free_throw_attempt"},
        "Bo Steal.": {"steal"},
        "Bo Turnover.": {"turnover"},
        "Cy Block.": {"block"},
        "Cy Defensive Rebound.": {"defensive_rebound"},
        "Cy  Offensive Rebound. ": {"offensive_rebound"},
        "End of Game": set(),
        None: set(),
    }
    for row in PL.flag_events(one_col(spark, list(texts))).collect():
        facts = row.asDict()
        assert {name for name, value in facts.items() if name not in ("game_id", "play_id", "description") and value} == texts[row.description]


def test_results_are_ordered_by_home_team_and_date(spark):
    from courtside.operators import ordering as OR

    day = lambda d: dt.date(2024, 1, d)
    rows = [("B", "x", 1, day(1)), ("A", "x", 2, day(3)), ("A", "y", 4, day(2)), ("A", "x", 3, day(2)), (None, "x", 5, day(1))]
    frame = spark.createDataFrame(rows, "home string, away string, game_id long, date date")
    assert [r.game_id for r in sorted(OR.order_results(frame).collect(), key=lambda r: r.position)] == [3, 4, 2, 1, 5]


def test_why_games_are_pending(spark):
    plays = plays_from_csv(
        spark,
        """
game_id,play_id,half,secs_remaining,action_team,description,home_score,away_score
1,1,1,2390,home,A made Layup.,2,0
1,2,2,0,,End of Game,2,0
2,1,1,2390,home,A made Layup.,2,0
3,1,1,2390,home,A made Layup.,2,0
3,2,1,2380,,Official TV Timeout,7,0
3,3,2,0,,End of Game,7,0
""",
    )
    listed = spark.createDataFrame([(g, dt.date(2024, 1, 6)) for g in (1, 2, 3, 4, 4)], "game_id long, date date")
    got = {r.game_id: r.reason for r in RF.backfill_reasons(listed, plays, as_of="2024-02-01").collect()}
    assert got == {2: "incomplete", 3: "rejected", 4: "not_loaded"}


def test_details_name_the_acting_and_shooting_team(spark):
    plays = plays_from_csv(spark, "game_id,play_id,action_team,shot_team\n1,1,away,A\n1,2,home,\n1,3,,H\n")
    got = {r.play_id: (r.action_team, r.shot_team) for r in PL.play_details(plays).collect()}
    assert got == {1: ("A", "A"), 2: ("H", None), 3: ("H", "H")}
