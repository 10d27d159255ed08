"""Reports on teams, players and seasons against plain Python over whole small tables."""

import collections
import datetime as dt
import statistics

import numpy as np
import possession_rules as rules
import pytest
from helpers import assert_same_bag, plays_from_csv

from courtside.operators import distributions as DI
from courtside.operators import games as GM
from courtside.operators import possessions as PO
from courtside.operators import ratings as RA
from courtside.plans import jobs
from courtside.session import table


@pytest.fixture(scope="module")
def plays(spark, sf001):
    return [tuple(r) for r in table(spark, sf001, "plays").collect()]


@pytest.fixture(scope="module")
def seasons(spark, sf001):
    listed = {}
    for r in sorted(table(spark, sf001, "schedule").collect(), key=lambda r: r.date):
        listed[r.game_id] = r.season
    return listed


def outcome(descriptions):
    """How a possession ended, from its plays' texts in order."""
    said = [(d or "").lower() for d in descriptions]
    for text in reversed(said):
        if "turnover" in text:
            return "turnover"
        if "made" in text or "missed" in text:
            kinds = {"free throw": "free_throw", "three point": "three", "layup": "paint", "dunk": "paint"}
            kind = next((k for phrase, k in kinds.items() if phrase in text), "two")
            return f"{kind}_{'made' if 'made' in text else 'missed'}"
    return "timeout" if any("timeout" in text for text in said) else "other"


def test_outcomes_by_shot_kind(spark, sf001, plays):
    texts = collections.defaultdict(list)
    for own in rules.by_game(plays).values():
        for r in rules.surviving(rules.sequenced(own)):
            texts[r["game_id"], r["date"], r["home"], r["away"], r["possession_id"], r["team"], r["defence"], r["side"]].append(r["description"])
    found = collections.defaultdict(list)
    for p in rules.validated(plays):
        if p[5] is not None:
            found[outcome(texts[p[:8]])].append(p)
    count = sum(map(len, found.values()))
    expected = []
    for name, own in found.items():
        seconds = [p[12] for p in own if p[12] is not None]
        middle = (statistics.fmean(seconds), float(statistics.median(seconds))) if seconds else (None, None)
        expected.append((name, len(own), len(own) / count, sum(p[13] for p in own), *middle))
    assert len(expected) > 8
    assert_same_bag(jobs.outcomes_by_shot_kind(spark, sf001).collect(), expected)


def test_last_deciding_play_counts(spark):
    frame = plays_from_csv(
        spark,
        """
game_id,play_id,half,secs_remaining,play_length,action_team,description,home_score,away_score
1,1,1,2390,10,home,A missed Three Point Jumper.,0,0
1,2,1,2380,10,home,B Offensive Rebound.,0,0
1,3,1,2370,10,home,B made Layup.,2,0
1,4,1,2350,20,away,C Turnover.,2,0
1,5,1,2340,10,home,D missed Free Throw.,2,0
""",
    )
    endings = PO.possession_endings(frame).orderBy("possession_id").collect()
    assert [r.outcome for r in endings] == ["paint_made", "turnover", "free_throw_missed"]


def test_game_flow(spark, sf001, plays):
    expected = []
    for game_id, own in rules.by_game(plays).items():
        halves, leader = collections.defaultdict(lambda: [0, 0, 0]), 0
        for p in rules.sequenced(own):
            half = halves[p["half"]]
            if None in (p["home_score"], p["away_score"]):
                continue
            margin = p["home_score"] - p["away_score"]
            half[0] += margin * leader < 0
            half[1:] = max(half[1], margin), max(half[2], -margin)
            leader = margin or leader
        expected += [(game_id, half, *facts, max(facts[1:])) for half, facts in halves.items()]
    assert_same_bag(jobs.game_flow(spark, sf001).collect(), expected)


def test_a_tie_between_two_leads_is_passed_over(spark):
    frame = plays_from_csv(
        spark,
        """
game_id,play_id,half,secs_remaining,action_team,description,home_score,away_score
1,1,1,2390,home,A missed Jumper.,0,0
1,2,1,1300,home,A made Jumper.,2,0
1,3,1,1250,away,B made Jumper.,2,2
1,4,2,1100,away,B made Jumper.,2,4
1,5,2,1000,home,A made Jumper.,4,4
1,6,2,900,away,B made Jumper.,4,6
""",
    )
    assert_same_bag(PO.game_flow(frame).collect(), [(1, 1, 0, 2, 0, 2), (1, 2, 1, 0, 2, 2)])


def test_ratings_equal_a_direct_solution(spark, sf001, plays, seasons):
    by_season = collections.defaultdict(list)
    for p in rules.validated(plays):
        if p[0] in seasons and p[5] is not None:
            by_season[seasons[p[0]]].append((p[5], p[6], p[13]))
    expected = []
    for season, own in by_season.items():
        teams = sorted({t for p in own for t in p[:2]})
        columns = np.zeros((len(own), 2 * len(teams)))
        for row, (offence, defence, _) in enumerate(own):
            columns[row, [teams.index(offence), len(teams) + teams.index(defence)]] = 1
        points = np.array([p[2] for p in own], float)
        values = np.linalg.solve(columns.T @ columns + 50 * np.eye(2 * len(teams)), columns.T @ (points - points.mean()))
        count = columns.sum(axis=0).astype(int).tolist()
        rating = (100 * (points.mean() + values)).tolist()
        n = len(teams)
        expected += [(season, t, count[i], count[n + i], rating[i], rating[n + i]) for i, t in enumerate(teams)]
    assert_same_bag(jobs.adjusted_efficiency(spark, sf001, penalty=50).collect(), expected)


def test_ratings_without_possessions(spark, sf001):
    poss = jobs.possessions(spark, sf001).limit(0)
    assert RA.adjusted_efficiency(poss, table(spark, sf001, "schedule")).count() == 0
    with pytest.raises(ValueError):
        RA.adjusted_efficiency(poss, table(spark, sf001, "schedule"), penalty=0)


def test_each_season_is_a_sample_of_its_own(spark):
    # Made-up scores: one season of three values, one of equal values, one of a single value.
    scores = {"a": [0.0, 21.0, 30.0], "b": [5.0, 5.0], "c": [7.0]}
    frame = spark.createDataFrame([(s, v) for s, vs in scores.items() for v in vs], "season string, v double")
    together = DI.approximate_distribution(frame, "v", bins=30, num_points=50, by=["season"]).collect()
    for season, values in scores.items():
        alone = DI.approximate_distribution(spark.createDataFrame([(v,) for v in values], "v double"), "v", 30, 50)
        assert_same_bag([r[1:] for r in together if r.season == season], [tuple(r) for r in alone.collect()])
    held = {r.idx for r in together if r.season == "a" and r.series == "histogram" and r.density > 0}
    assert held == {0, 21, 29}
    assert {r.season for r in together if r.series == "kde"} == {"a"}


def test_season_score_distributions(spark, sf001, seasons):
    finals = collections.defaultdict(list)
    for r in jobs.game_results(spark, sf001).collect():
        if r.game_id in seasons:
            finals[seasons[r.game_id]].append(float(r.home_score or 0))
    got = collections.defaultdict(dict)
    for r in jobs.season_score_distributions(spark, sf001, num_points=20).collect():
        got[r.season, r.series][r.idx] = (r.x, r.density)
    assert {s for s, _ in got} == set(finals)
    for season, values in finals.items():
        if len(set(values)) < 2:
            continue
        width = (max(values) - min(values)) / 30
        assert sum(d for _, d in got[season, "histogram"].values()) * width == pytest.approx(1)
        h = statistics.stdev(values) * len(values) ** -0.2
        for x, density in got[season, "kde"].values():
            kernels = [np.exp(-(((x - v) / h) ** 2) / 2) for v in values]
            assert density == pytest.approx(sum(kernels) / (len(values) * h * np.sqrt(2 * np.pi)))


BOX = """
game_id,play_id,action_team,description,shooter,assist,shot_outcome,secs_remaining
1,1,home,Al  Orr made Three Point Jumper. Assisted by Bo.,Al  Orr,Bo ,made,2300
1,2,home,AL ORR made Layup.,AL ORR,,made,2200
1,3,home,Bo missed Free Throw.,Bo,,missed,2100
1,4,away,Cy Defensive Rebound.,,,,2000
1,5,home,Bo Offensive Rebound.,,,,1900
"""


def test_box_scores_ignore_repeated_loads(spark):
    from pyspark.sql import functions as F

    once = plays_from_csv(spark, BOX).withColumns(
        {"three_pt": F.col("play_id") == 1, "free_throw": F.when(F.col("play_id") == 3, True)}
    )
    again = once.withColumn("secs_remaining", F.lit(5))
    expected = [(1, "H", "al orr", 5, 2, 2, 1, 1, 0, 0, 0, 0, 0), (1, "H", "bo", 0, 0, 0, 0, 0, 0, 1, 1, 1, 0), (1, "A", "cy", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1)]
    for frame in (once, once.unionByName(again).unionByName(once)):
        assert_same_bag(GM.player_box_scores(frame).collect(), expected)


def test_box_scores_equal_plain_counts(spark, sf001, plays):
    columns = GM.BOX_SCORE_COLUMNS
    distinct = {tuple(p[c] for c in columns) for own in rules.by_game(plays).values() for p in own}
    box = collections.defaultdict(collections.Counter)
    for row in distinct:
        p = dict(zip(columns, row))
        team = p["away"] if p["action_team"] == "away" else p["home"]
        credit = lambda name, *facts: box[p["game_id"], team, " ".join(name.lower().split())].update(facts)
        if (p["shooter"] or "").strip():
            made = p["shot_outcome"] == "made"
            kinds = ["ft"] if p["free_throw"] else ["fg", "three"] if p["three_pt"] else ["fg"]
            credit(p["shooter"], *kinds, *(k + " made" for k in kinds if made))
        if (p["assist"] or "").strip():
            credit(p["assist"], "assist")
        text = (p["description"] or "").lower()
        cut = text.split("offensive rebound")[0] if "offensive rebound" in text else text.split("defensive rebound")[0]
        for phrase in ("offensive rebound", "defensive rebound"):
            if phrase in text and cut.strip():
                credit(cut, phrase)
    order = ["fg made", "fg", "three made", "three", "ft made", "ft", "assist", "offensive rebound", "defensive rebound"]
    expected = [(*k, c["ft made"] + 2 * c["fg made"] + c["three made"], *(c[o] for o in order)) for k, c in box.items()]
    assert_same_bag(jobs.player_box_scores(spark, sf001).collect(), expected)


def test_rebound_rates(spark, sf001, plays):
    totals, credited = collections.defaultdict(collections.Counter), collections.Counter()
    for p in rules.validated(plays):
        if p[5] is not None:
            totals[p[0], p[5]].update(rebounds=p[24], missed=p[18] - p[19])
    for row in GM.rebounds_by_player(table(spark, sf001, "plays")).collect():
        credited[row.team] += row.offensive_rebounds
    got = jobs.rebound_rates(spark, sf001).collect()
    expected = {k: (c["rebounds"], c["missed"], c["rebounds"] / c["missed"] if c["missed"] else None) for k, c in totals.items()}
    assert {(r.game_id, r.team): (r.offensive_rebounds, r.missed_field_goals, r.rebound_rate) for r in got} == expected
    one = max(got, key=lambda r: r.player_rebounds)
    own = GM.rebounds_by_player(table(spark, sf001, "plays").filter(f"game_id = {one.game_id}")).collect()
    assert one.player_rebounds == sum(r.offensive_rebounds for r in own if r.team == one.team)
