"""Global orders with a 1-based position, computed without a single-task window.

A window with no partition key would pull every row into one task. Instead
the rows are sorted with Spark's range-partitioned sort, where each row gets its
place within its partition. A table with one row per partition then tells how
many rows precede it. Rows that tie are ordered by a number of their own, so
that the copies of a heavily repeated row can be split between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import shared_dir

PLAY_ORDERS = {
    "date_clock": lambda: [
        F.col("date").asc_nulls_last(),
        F.col("game_id").asc_nulls_last(),
        F.col("secs_remaining").desc_nulls_last(),
    ],
    "game_clock": lambda: [F.col("game_id").desc_nulls_last(), F.col("secs_remaining").desc_nulls_last()],
    "game_play": lambda: [F.col("game_id").asc_nulls_last(), F.col("play_id").asc_nulls_last()],
}


# Spark's increasing ids hold the partition above the row's place within it.
_PLACE_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """df with ``name`` = 1, 2, 3, ... in ``order``; rows tied on it are numbered in any order."""
    shared_dir(df.sparkSession)
    ids = F.monotonically_increasing_id()
    placed = df.withColumn("_tie", ids).sort(*order, "_tie").drop("_tie").withColumn("_id", ids)
    # Written once, so that the places and the offsets below agree.
    placed = placed.checkpoint(eager=True).withColumn("_part", F.shiftright("_id", _PLACE_BITS))
    sizes = placed.groupBy("_part").count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per partition, so the broadcast is bounded by the partition count.
    within = F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_before") + within + 1).alias(name))


def order_plays(plays: DataFrame, by: str = "date_clock") -> DataFrame:
    """Every play with its position in one of the three play orders."""
    if by not in PLAY_ORDERS:
        raise ValueError(f"by must be one of {sorted(PLAY_ORDERS)}, got {by!r}")
    return with_position(plays, PLAY_ORDERS[by]())


def order_results(results: DataFrame) -> DataFrame:
    """Game results by home team, then date, then game id."""
    order = [F.col("home").asc_nulls_last(), F.col("date").asc_nulls_last(), F.col("game_id").asc_nulls_last()]
    return with_position(results, order)


def game_timeline(plays: DataFrame, game_id: int, order: str = "play_id") -> DataFrame:
    """One game's plays with a position by feed id or by start time, latest first."""
    if order == "play_id":
        keys = [F.col("play_id").asc_nulls_last()]
    elif order == "start_time":
        keys = [(F.col("secs_remaining") + F.col("play_length")).desc_nulls_last()]
    else:
        raise ValueError(f"order must be 'play_id' or 'start_time', got {order!r}")
    return with_position(plays.filter(F.col("game_id") == F.lit(game_id)), keys)


def preview_plays(plays: DataFrame, n: int = 5) -> DataFrame:
    """First n plays by game, feed id, clock and text; a distributed top-n."""
    order = [
        F.col("game_id").asc_nulls_last(),
        F.col("play_id").asc_nulls_last(),
        F.col("secs_remaining").desc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]
    top = plays.select("game_id", "play_id", "secs_remaining", "description").orderBy(*order).limit(n)
    # At most n rows reach this window.
    pos = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select(pos.alias("position"), "game_id", "play_id", "secs_remaining", "description")
