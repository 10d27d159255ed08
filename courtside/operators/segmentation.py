"""Two further ways to cut a game into possessions.

Clock possessions order the detail view by clock and mark where one team's
run of timed plays ends. Feed possessions count the changes in the feed's own
possession labels. Both keep every repeated row in their output, so, as in
the possession pipeline, copies are collapsed into runs first and the
per-game windows run over a bounded number of class rows per game.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside import rules
from courtside.functions import text as T
from courtside.operators import plays as PL
from courtside.operators import runs

CLOCK_COLUMNS = ["game_id", "play_id", "secs_remaining", "play_length", "action_team", "description"]


def drop_secondary_events(details: DataFrame, phrases: Sequence[str] = rules.SECONDARY_EVENTS) -> DataFrame:
    """Drop plays mentioning a block, steal or foul; keep plays without a description."""
    return details.filter(~F.coalesce(T.contains_any(T.lowered(), phrases), F.lit(False)))


def _clock_order() -> list[F.Column]:
    return [
        F.col("secs_remaining").desc_nulls_last(),
        F.col("play_id").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("action_team").asc_nulls_last(),
        F.col("play_length").asc_nulls_last(),
        F.col(runs.OFFSET).asc(),
    ]


def _clock_classes(plays: DataFrame, game_seconds: int, copies: int) -> DataFrame:
    """Class rows of the remaining plays with play_id2 (first copy), start time and length."""
    remaining = drop_secondary_events(PL.play_details(plays)).select(*CLOCK_COLUMNS)
    # The first copy is special (the opening tip); the look-ahead of the end
    # marks reaches two rows, so the last two copies are explicit.
    classes = runs.class_rows(remaining, CLOCK_COLUMNS, head=1, tail=2, copies=copies)
    w = Window.partitionBy("game_id").orderBy(*_clock_order())
    end = F.sum(runs.WEIGHT).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seq = classes.withColumn("play_id2", end - F.col(runs.WEIGHT) + 1)
    start = (
        F.when(F.col("play_id2") == 1, F.lit(game_seconds))
        .otherwise(F.col("secs_remaining") + F.col("play_length"))
        .cast("int")
    )
    timed = seq.withColumn("play_start_time", start).withColumn(
        "play_length_2", (F.col("play_start_time") - F.col("secs_remaining")).cast("int")
    )
    return timed


def _clock_view(plays: DataFrame, game_seconds: int, columns: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` over the class rows of every game, one row per copy, with play_id2 counted per copy."""

    def view(part: DataFrame, copies: int) -> DataFrame:
        out = runs.expand_copies(step(_clock_classes(part, game_seconds, copies)), copies=copies)
        return out.withColumn("play_id2", (F.col("play_id2") + F.col("_i")).cast("int")).select(*columns)

    return runs.by_repetition(plays, view)


def _timed(classes: DataFrame) -> DataFrame:
    return classes.filter(F.col("play_length_2") > 0)


SEQ_OUT = ["game_id", "play_id", "play_id2", "secs_remaining", "play_length", "action_team", "description"]
CLOCK_OUT = SEQ_OUT + ["play_start_time", "play_length_2"]
ENDS_OUT = CLOCK_OUT + ["next_possession_team", "end_of_possession", "possession_start"]


def sequence_by_clock(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    return _clock_view(plays, game_seconds, SEQ_OUT, lambda classes: classes)


def play_clock(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    return _clock_view(plays, game_seconds, CLOCK_OUT, lambda classes: classes)


def keep_timed_plays(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    return _clock_view(plays, game_seconds, CLOCK_OUT, _timed)


def _mark_ends(timed: DataFrame, team_col: str) -> DataFrame:
    w = Window.partitionBy("game_id").orderBy("play_id2")
    nxt = F.lead(team_col).over(w)
    marked = timed.withColumn("next_possession_team", nxt).withColumn(
        "end_of_possession",
        F.when(
            F.col(team_col).isNotNull()
            & F.col("next_possession_team").isNotNull()
            & (F.col(team_col) == F.col("next_possession_team")),
            F.lit(0),
        ).otherwise(F.lit(1)),
    )
    return marked.withColumn("possession_start", F.lead("end_of_possession").over(w).cast("int"))


def clock_possessions(
    plays: DataFrame, team_col: str = "action_team", game_seconds: int = rules.GAME_SECONDS
) -> DataFrame:
    """Timed, non-secondary plays by clock, with the end of each team run marked."""
    if team_col not in CLOCK_OUT:
        raise ValueError(f"team_col must be one of {CLOCK_OUT}, got {team_col!r}")
    return _clock_view(plays, game_seconds, ENDS_OUT, lambda classes: _mark_ends(_timed(classes), team_col))


mark_possession_ends = clock_possessions


FEED_COLUMNS = ["game_id", "play_id", "secs_remaining", "description", "possession_before", "possession_after"]


def _feed_numbered(plays: DataFrame, copies: int) -> DataFrame:
    """Runs of feed rows with possession_change and the id of each run's last copy."""
    collapsed = runs.copy_counts(plays, FEED_COLUMNS, copies)
    before, after = F.col("possession_before"), F.col("possession_after")
    change = F.when(before.isNotNull() & after.isNotNull() & (before == after), F.lit(0)).otherwise(F.lit(1))
    w = (
        Window.partitionBy("game_id")
        .orderBy(
            F.col("play_id").asc_nulls_last(),
            F.col("secs_remaining").desc_nulls_last(),
            F.col("description").asc_nulls_last(),
            before.asc_nulls_last(),
            after.asc_nulls_last(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = collapsed.withColumn("possession_change", change)
    return flagged.withColumn("_id_end", F.sum(F.col("possession_change") * F.col(runs.COPIES)).over(w))


def _feed_per_copy(numbered: DataFrame, copies: int) -> DataFrame:
    out = runs.expand_copies(numbered, runs.COPIES, copies=copies)
    pid = F.col("_id_end") - (F.col(runs.COPIES) - 1 - F.col("_i")) * F.col("possession_change")
    return out.withColumn("possession_id", pid.cast("long"))


def number_feed_possessions(plays: DataFrame) -> DataFrame:
    """Possession ids from the feed's own labels, from 0, in feed order."""

    def view(part: DataFrame, copies: int) -> DataFrame:
        return _feed_per_copy(_feed_numbered(part, copies), copies).select(
            *FEED_COLUMNS, F.col("possession_change").cast("int").alias("possession_change"), "possession_id"
        )

    return runs.by_repetition(plays, view)


def annotate_rebounds(plays: DataFrame) -> DataFrame:
    """Rebound flags, rebounder names and feed possession ids for every play."""
    ld = T.lowered()

    def view(part: DataFrame, copies: int) -> DataFrame:
        numbered = _feed_numbered(part, copies).select(
            "*",
            T.flag(ld, [rules.OFFENSIVE_REBOUND]).alias("offensive_rebound"),
            T.flag(ld, [rules.DEFENSIVE_REBOUND]).alias("defensive_rebound"),
        )
        named = numbered.select("*", *PL.rebounder_columns())
        return _feed_per_copy(named, copies).select(
            "game_id",
            "play_id",
            "description",
            "offensive_rebound",
            "defensive_rebound",
            "offensive_rebound_player",
            "defensive_rebound_player",
            "possession_before",
            "possession_after",
            F.col("possession_change").cast("int").alias("possession_change"),
            "possession_id",
        )

    return runs.by_repetition(plays, view)
