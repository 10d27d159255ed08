"""Global positions against a plain sort, and the shape of the possession plan."""

import pytest
from pyspark.sql import functions as F

from courtside.operators import ordering as OR
from courtside.operators import possessions as PO
from courtside.operators import runs
from courtside.plans import jobs as J


def key_of(row, by):
    if by == "game_play":
        return (row.game_id is None, row.game_id or 0, row.play_id is None, row.play_id or 0)
    if by == "game_clock":
        return (row.game_id is None, -(row.game_id or 0), row.secs_remaining is None, -(row.secs_remaining or 0))
    return (
        row.date is None, row.date, row.game_id is None, row.game_id or 0,
        row.secs_remaining is None, -(row.secs_remaining or 0),
    )


@pytest.mark.parametrize("by", ["date_clock", "game_clock", "game_play"])
def test_positions_follow_the_order(spark, sf001, by):
    plays = J.plays_of(spark, sf001)
    rows = OR.order_plays(plays, by).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert len(rows) == plays.count()
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [key_of(r, by) for r in ordered]
    assert keys == sorted(keys)


def test_game_timeline_of_busiest_game(spark, sf001):
    gid = J.busiest_game(spark, sf001)
    rows = J.game_timeline(spark, sf001, gid).collect()
    assert {r.game_id for r in rows} == {gid}
    ordered = sorted(rows, key=lambda r: r.position)
    ids = [r.play_id for r in ordered]
    assert ids == sorted(ids)
    by_start = J.game_timeline(spark, sf001, gid, order="start_time").collect()
    starts = [r.secs_remaining + r.play_length for r in sorted(by_start, key=lambda r: r.position)]
    assert starts == sorted(starts, reverse=True)


def test_preview_is_top_n(spark, sf001):
    plays = J.plays_of(spark, sf001)
    top = J.preview_plays(spark, sf001, n=5).collect()
    first = (
        plays.orderBy(
            F.col("game_id").asc_nulls_last(), F.col("play_id").asc_nulls_last(),
            F.col("secs_remaining").desc_nulls_last(), F.col("description").asc_nulls_last(),
        )
        .select("game_id", "play_id", "secs_remaining", "description")
        .limit(5)
        .collect()
    )
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    assert [tuple(r)[1:] for r in top] == [tuple(r) for r in first]


@pytest.mark.parametrize("hot_rows, exchanges", [(None, 1), (0, 2)])
def test_possession_plan_shape(spark, sf001, monkeypatch, hot_rows, exchanges):
    """One exchange by game; a second only for collapsing the rows of hot games."""
    if hot_rows is not None:
        monkeypatch.setattr(runs, "HOT_GAME_ROWS", hot_rows)
    df = PO.possessions(J.plays_of(spark, sf001))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == exchanges
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Sort [") <= 2


def test_scan_prunes_columns_and_pushes_date_filter(spark, sf001):
    df = J.read_play_table(spark, sf001, "2024-01-01", "2024-02-01").select("game_id", "date")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    assert "ReadSchema: struct<game_id:bigint,date:date>" in plan
