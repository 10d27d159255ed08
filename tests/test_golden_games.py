"""Six small hand-made games with possessions derived by hand.

All rows are made up for the test: every game is on 2024-01-06 between home
team H and away team A.
"""

import datetime as dt

import pytest
from helpers import assert_same_bag, plays_from_csv
from pyspark.sql import functions as F

from courtside.operators import games as GM
from courtside.operators import possessions as PO
from courtside.plans import refresh as RF

GOLDEN = """
game_id,play_id,half,secs_remaining,play_length,action_team,description,home_score,away_score
1,1,1,2380,0,home,Al Ray made Three Point Jumper.,0,0
1,2,1,2360,20,away,Bo Lee missed Layup.,3,0
1,3,1,2360,0,home,Cy Fox Block.,3,0
1,4,1,2355,5,home,Cy Fox Defensive Rebound.,3,0
1,5,1,2340,15,home,Al Ray Turnover.,3,0
1,6,1,2340,0,away,Bo Lee Steal.,3,0
1,7,1,2330,10,away,Bo Lee missed Dunk.,3,0
1,8,1,2328,2,away,Di Orr Offensive Rebound.,3,0
1,9,1,2325,3,home,Foul on Cy Fox.,3,0
1,10,1,2325,0,away,Di Orr made Free Throw.,3,1
1,11,1,1200,1125,,End of 1st half,3,1
1,12,2,1180,20,home,H Deadball Team Rebound.,3,1
1,13,2,30,1150,home,,5,1
1,14,2,0,30,,End of Game,6,1
2,1,1,2390,0,away,Bo Lee made Layup.,0,2
2,2,1,2300,90,,Official TV Timeout,2,2
2,3,2,0,2300,,End of Game,2,2
3,1,1,2390,0,home,Al Ray made Layup.,2,0
3,2,1,2300,90,,Official TV Timeout,2,2
3,3,2,0,2300,,End of Game,2,2
4,1,1,2390,0,away,Bo Lee missed Jumper.,0,0
4,2,1,2370,20,home,Al Ray made Layup.,2,1
5,1,1,2390,0,home,Al Ray missed Jumper.,0,0
5,2,1,2385,5,away,Foul on Bo Lee.,0,0
5,3,1,2380,5,home,H Timeout,0,0
5,4,1,2375,5,away,Foul on Di Orr.,0,0
5,5,1,2370,5,home,Al Ray made Layup.,2,0
6,1,1,2370,20,home,Al Ray made Layup.,2,0
6,2,1,2390,7,away,Bo Lee missed Jumper.,0,0
"""

# game_id, possession_id, poss_team, def_team, side, start, end, home_score, away_score, play_length,
# points, home_points, away_points, turnover, steal, shot_attempt, made_shot, three_point_shot,
# free_throw_attempt, free_throw_made, block, offensive_rebound, defensive_rebound
EXPECTED = """
1,1,H,A,home,2400,2380,3,0,20,3,3,0,0,0,1,1,1,0,0,0,0,0
1,2,A,H,away,2380,2355,3,0,25,0,0,0,0,0,1,0,0,0,0,1,0,1
1,3,H,A,home,2355,2340,3,0,15,0,0,0,1,1,0,0,0,0,0,0,0,0
1,4,A,H,away,2340,2325,3,1,15,1,0,1,0,0,1,0,0,1,1,0,1,0
1,5,H,A,home,2325,30,5,1,1150,2,2,0,0,0,0,0,0,0,0,0,0,0
1,6,A,H,away,30,0,5,1,30,0,0,0,0,0,0,0,0,0,0,0,0,0
3,1,H,A,home,2400,0,2,2,2310,2,2,0,0,0,1,1,0,0,0,0,0,0
4,1,A,H,away,2400,2390,0,0,10,0,0,0,0,0,1,0,0,0,0,0,0,0
4,3,H,A,home,2390,2370,2,1,20,2,2,0,0,0,1,1,0,0,0,0,0,0
4,3,A,H,away,2370,2370,2,1,20,1,0,1,0,0,1,1,0,0,0,0,0,0
5,1,H,A,home,2400,2380,0,0,20,0,0,0,0,0,1,0,0,0,0,0,0,0
5,1,,A,home,2380,2375,0,0,5,0,0,0,0,0,0,0,0,0,0,0,0,0
5,2,H,A,home,2375,2370,2,0,5,2,2,0,0,0,1,1,0,0,0,0,0,0
6,1,A,H,away,2400,2390,0,0,7,0,0,0,0,0,1,0,0,0,0,0,0,0
6,2,H,A,home,2390,2370,2,0,30,2,2,0,0,0,1,1,0,0,0,0,0,0
"""


def expected_rows():
    out = []
    for line in EXPECTED.strip().splitlines():
        f = line.split(",")
        nums = [int(x) for x in f[5:]]
        out.append(
            (int(f[0]), dt.date(2024, 1, 6), "H", "A", int(f[1]), f[2] or None, f[3], f[4], *nums)
        )
    return out


@pytest.fixture(scope="module")
def golden(spark):
    return plays_from_csv(spark, GOLDEN)


def test_possessions_match_hand_derivation(golden):
    assert_same_bag(PO.possessions(golden).collect(), expected_rows())


def test_possession_schema(golden):
    out = PO.possessions(golden)
    assert [f.dataType.simpleString() for f in out.schema.fields][:12] == [
        "bigint", "date", "string", "string", "bigint", "string", "string", "string", "int", "int", "int", "int",
    ]


def test_invalid_games(golden):
    assert {r.game_id for r in PO.invalid_games(PO.aggregate_possessions(golden)).collect()} == {2}
    both = PO.invalid_games(PO.aggregate_possessions(golden), validate="both")
    assert {r.game_id for r in both.collect()} == {2, 3}
    assert PO.invalid_games(PO.aggregate_possessions(golden), validate="none").count() == 0


def test_completed_and_unloaded(spark, golden):
    done = GM.completed_games(PO.possessions(golden))
    assert {r.game_id for r in done.collect()} == {1, 3}
    schedule = spark.createDataFrame(
        [(g, dt.date(2024, 1, 6), "2023-24", "H", "A") for g in range(1, 8)],
        "game_id bigint, date date, season string, home string, away string",
    )
    work = RF.plan_backfill(schedule, golden, "2023-10-01", "2024-01-07")
    assert {r.game_id for r in work.collect()} == {2, 4, 5, 6, 7}


def test_game_summary_and_results(golden):
    summary = {r.game_id: (r.home_poss_score, r.away_poss_points) for r in GM.game_summary(PO.possessions(golden)).collect()}
    assert summary == {1: (5, 1), 3: (2, 0), 4: (2, 1), 5: (2, 0), 6: (2, 0)}
    results = GM.game_results(golden)
    assert {r.game_id: r.home_margin for r in results.collect()} == {1: 5, 2: 0, 3: 0, 4: 1, 5: 2, 6: 2}
    adv = GM.home_advantage(results).first()
    assert adv.mean_home_margin == pytest.approx(10 / 6) and adv.games == 6


def test_team_index(golden):
    summary = GM.game_summary(PO.possessions(golden))
    assert sorted(tuple(r) for r in GM.team_index(summary).collect()) == [("A", 1), ("H", 0)]
    assert [tuple(r) for r in GM.team_index(summary, sides="home").collect()] == [("H", 0)]


def test_running_scores_trace_game_one(golden):
    rows = PO.running_scores(golden).filter(F.col("game_id") == 1).orderBy("possession_id").collect()
    assert [r.home_score_calc for r in rows] == [3, 3, 3, 3, 5, 5]
    assert [r.away_score_calc for r in rows] == [0, 0, 0, 1, 1, 1]
