"""Run-length encoding of repeated play rows.

The play table is appended load after load, so a game can hold many exact
copies of every play; one re-fetched game may hold a large share of all rows.
Per-game windows would put all of those copies into one task. Instead, equal
rows of such a game are first collapsed into one run with a copy count. The
collapse is an ordinary aggregate, so Spark combines copies map-side before
the shuffle and spreads the shuffle over every grouping column, never over the
game alone. Games are found hot by a one-column count; the rows of all other
games skip the collapse and its shuffle and go straight to the per-game step.

The copies of a run are consecutive in every play order used here, and they
see identical neighbours except at the run's edges. A run is therefore
expanded into a few *class rows*: the first ``head`` copies and the last
``tail`` copies explicitly, and the copies in between as one row carrying
their count in ``_w``. Window steps with a look-back of at most ``head``
(or a look-ahead of at most ``tail``) rows give every copy in the middle
block the same values, so per-game windows run over a bounded number of rows
per game: its distinct plays times a small constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
OFFSET = "_off"
WEIGHT = "_w"


def collapse_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of ``columns``, with the number of copies."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def split_by_copies(df: DataFrame, columns: list[str], key: str = "game_id") -> tuple[DataFrame, DataFrame]:
    """The rows of games in which no two rows agree in ``columns``, and the rows of all other games.

    Found by a checksum per row. Equal rows always share it, so the first part
    holds no copies; should two different rows ever share one, their game only
    comes with the second part, whose rows are still to be compared.
    """
    sums = df.groupBy(key, F.xxhash64(*columns).alias("_sum")).count()
    # One id per repeated game.
    ids = F.broadcast(sums.filter("count > 1").select(F.col(key).alias("_repeated")).distinct())
    repeated = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(ids, repeated, "left_anti"), df.join(ids, repeated, "left_semi")


def _class(off, weight) -> F.Column:
    return F.struct(off.cast("long").alias(OFFSET), weight.cast("long").alias(WEIGHT))


def expand_classes(df: DataFrame, head: int = 0, tail: int = 0) -> DataFrame:
    """Split each run into class rows (see module docstring).

    Adds ``_off``, the 0-based index of the class's first copy in its run,
    and ``_w``, the number of copies the class stands for; drops ``_copies``.
    """
    m = F.col(COPIES).cast("long")
    every_copy = F.transform(F.sequence(F.lit(0).cast("long"), m - 1), lambda i: _class(i, F.lit(1)))
    parts = []
    if head:
        parts.append(F.array(*[_class(F.lit(i), F.lit(1)) for i in range(head)]))
    parts.append(F.array(_class(F.lit(head), m - head - tail)))
    if tail:
        parts.append(F.transform(F.sequence(m - tail, m - 1), lambda i: _class(i, F.lit(1))))
    blocks = F.concat(*parts) if len(parts) > 1 else parts[0]
    classes = F.when(m <= head + tail + 1, every_copy).otherwise(blocks)
    return df.select("*", F.inline(classes)).drop(COPIES)


# The copies of a repeated game are expanded in chunks, dealt to as many tasks as their number needs.
CHUNK_COPIES = 1_000
COPIES_A_TASK = 250_000


def expand_copies(df: DataFrame, weight: str = WEIGHT, *, copies: int = 0, index: str = "_i") -> DataFrame:
    """One row per copy a class row stands for, with ``index`` from 0.

    ``copies``, if known to be many, is how many rows this makes about. The
    task that holds the game then hands on chunks, and others expand them.
    """
    last = F.col(weight).cast("long") - 1
    if not copies:
        return df.withColumn(index, F.explode(F.sequence(F.lit(0).cast("long"), last)))
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(CHUNK_COPIES).cast("long"))))
    dealt = chunks.repartition(math.ceil(copies / COPIES_A_TASK))
    own = F.sequence(F.col("_chunk"), F.least(last, F.col("_chunk") + (CHUNK_COPIES - 1)))
    return dealt.withColumn(index, F.explode(own)).drop("_chunk")


# A real game has a few hundred plays, a few versions at most; a game past
# this many rows is being re-appended. Only such games are collapsed.
HOT_GAME_ROWS = 20_000

# The hot games are read to the driver as literals; past this many of them
# every game is collapsed instead.
MAX_HOT_GAMES = 10_000


def split_repeated(df: DataFrame, key: str = "game_id") -> list[tuple[DataFrame, int]]:
    """The rows of ordinary games with 0, and those of games with more than HOT_GAME_ROWS rows with their number.

    One aggregate over the key column alone, combined map-side; at most
    MAX_HOT_GAMES + 1 values reach the driver. Beyond that, all games count as
    repeated, as they do if HOT_GAME_ROWS is 0.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > HOT_GAME_ROWS).limit(MAX_HOT_GAMES + 1).collect() if HOT_GAME_ROWS > 0 else None
    if hot is None or len(hot) > MAX_HOT_GAMES:
        return [(df, max(df.count(), 1))]
    if not hot:
        return [(df, 0)]
    is_hot = F.coalesce(F.col(key).isin([r[key] for r in hot]), F.lit(False))
    return [(df.filter(~is_hot), 0), (df.filter(is_hot), sum(r["_n"] for r in hot))]


def by_repetition(df: DataFrame, view: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``view`` over ordinary games and over repeated ones, each called with the number of repeated rows."""
    return reduce(DataFrame.unionByName, [view(part, copies) for part, copies in split_repeated(df)])


def copy_counts(df: DataFrame, columns: list[str], copies: int | None = None) -> DataFrame:
    """Rows with ``_copies``: runs with their count for repeated games, 1 for every other row.

    Only rows of repeated games pay for the collapse and its exchange; every
    other game keeps its rows as they are. ``copies`` is the number of repeated
    rows where ``df`` has been split already.
    """

    def counted(part: DataFrame, repeated: int) -> DataFrame:
        return collapse_copies(part, columns) if repeated else part.withColumn(COPIES, F.lit(1).cast("long"))

    df = df.select(*columns)
    return by_repetition(df, counted) if copies is None else counted(df, copies)


def class_rows(df: DataFrame, columns: list[str], head: int = 0, tail: int = 0, copies: int | None = None) -> DataFrame:
    """Class rows (see module docstring) for repeated games; every other row is its own class.

    ``copies`` is the number of repeated rows where ``df`` has been split already.
    """

    def classed(part: DataFrame, repeated: int) -> DataFrame:
        if repeated:
            return expand_classes(collapse_copies(part, columns), head=head, tail=tail)
        return part.withColumn(OFFSET, F.lit(0).cast("long")).withColumn(WEIGHT, F.lit(1).cast("long"))

    df = df.select(*columns)
    return by_repetition(df, classed) if copies is None else classed(df, copies)
