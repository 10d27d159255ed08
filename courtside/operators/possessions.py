"""Plays to validated possessions.

The pipeline, in order: repair the opening play's length; sequence each
game's plays by period, total score, feed id and clock; flag events and infer
the obvious owner; repair end-of-period and opening scores; take score
deltas; keep live plays; split plays on which both scores move; resolve the
owner, filling neutral plays from the two before; number possessions by
owner changes; take each play's starting clock; aggregate possessions; and
drop every game whose possession points fail to reproduce its home score.

Physical plan: the rows of games that hold far more rows than a game has
plays (repeated appends) are collapsed into runs of copies first (see
``runs``), an aggregate with map-side combine; other games skip that step.
The per-game windows then share a single exchange on ``game_id`` and a
single sort, and run over class rows, a bounded number per game. Aggregation
and validation reuse that partitioning, so apart from the hot games' collapse
the pipeline has one exchange and no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import rules
from courtside.functions import text as T
from courtside.operators import runs
from courtside.schema import CORE_COLUMNS, POSSESSION_COLUMNS

# Copies of one run looked back at explicitly; the owner fill reads two rows
# back and the change test one more, so five explicit copies reach a state in
# which every further copy behaves the same.
HEAD_COPIES = 5

VALIDATE_MODES = ("home", "both", "none")


def sequence_order() -> list[Column]:
    """Play order within a game: half, total score, feed id, clock, then text.

    The last keys only break ties between rows that agree on the first seven,
    which the order leaves free.
    """
    return [
        F.col("half").asc_nulls_last(),
        F.col("_total").asc_nulls_last(),
        F.col("play_id").asc_nulls_last(),
        F.col("secs_remaining").desc_nulls_first(),
        F.col("description").asc_nulls_last(),
        F.col("action_team").asc_nulls_last(),
        F.col("home_score").asc_nulls_last(),
        F.col("away_score").asc_nulls_last(),
        F.col("play_length").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("home").asc_nulls_last(),
        F.col("away").asc_nulls_last(),
        F.col(runs.OFFSET).asc(),
    ]


def opening_points(text: Column) -> Column:
    """Points of a play from its lower-cased text: 3 for a made three, 1 for a made free throw, 2 for another make."""
    made = text.contains("made")
    return (
        F.when(made & text.contains("three point"), F.lit(3))
        .when(text.contains("made free throw"), F.lit(1))
        .when(made, F.lit(2))
        .otherwise(F.lit(0))
    )


@dataclass
class Stages:
    """Lazy intermediate frames of the pipeline, all over class rows."""

    sequenced: DataFrame  # every class row, with seq and both score repairs and deltas
    kept: DataFrame  # live class rows
    units: DataFrame  # kept rows as units by scoring side, owner resolved and numbered
    copies: int | None  # how many rows of repeated games these are, if they were told apart before


def build_stages(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS, copies: int | None = None) -> Stages:
    ld = T.lowered("description")
    base = plays.select(*CORE_COLUMNS).withColumn("play_length", _opening_length(game_seconds))
    classes = runs.class_rows(base, CORE_COLUMNS, head=HEAD_COPIES, copies=copies).withColumn(
        "_total", F.col("home_score") + F.col("away_score")
    )

    w = Window.partitionBy("game_id").orderBy(*sequence_order())
    seq_end = F.sum(runs.WEIGHT).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end_row = F.coalesce(ld.contains(rules.END_OF_PERIOD), F.lit(False))
    pts = opening_points(ld)
    # One window computes both score repairs and the deltas: the previous
    # row's repaired score is rebuilt from lags one and two rows back.
    step1 = classes.select(
        "*",
        (seq_end - F.col(runs.WEIGHT) + 1).alias("seq"),
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c, k).over(w).alias(f"_{c}{k}") for c in ("home_score", "away_score") for k in (1, 2)],
        F.lag(end_row, 1).over(w).alias("_end1"),
        F.lag("action_team", 1).over(w).alias("_action1"),
        F.lag(pts, 1).over(w).alias("_pts1"),
        T.obvious_owner(ld, F.col("home"), F.col("away"), F.col("action_team")).alias("poss_team_obvious"),
        end_row.alias("_end_row"),
    )

    def repaired(side: str, end, first, action, points, own, prev) -> Column:
        return F.when(end, prev).when(first & (action == side), points).otherwise(own).cast("int")

    first, second = F.col("_rn") == 1, F.col("_rn") == 2
    step2 = step1.select(
        "*",
        F.col("_home_score1").alias("_prev_home_raw"),
        F.col("_away_score1").alias("_prev_away_raw"),
        repaired("home", F.col("_end_row"), first, F.col("action_team"), pts, F.col("home_score"), F.col("_home_score1")).alias("_rep_home"),
        repaired("away", F.col("_end_row"), first, F.col("action_team"), pts, F.col("away_score"), F.col("_away_score1")).alias("_rep_away"),
        repaired("home", F.coalesce(F.col("_end1"), F.lit(False)), second, F.col("_action1"), F.col("_pts1"), F.col("_home_score1"), F.col("_home_score2")).alias("_rep_home1"),
        repaired("away", F.coalesce(F.col("_end1"), F.lit(False)), second, F.col("_action1"), F.col("_pts1"), F.col("_away_score1"), F.col("_away_score2")).alias("_rep_away1"),
    )
    sequenced = step2.select(
        "*",
        (F.col("_rep_home") - F.coalesce(F.col("_rep_home1"), F.lit(0))).alias("home_points_play"),
        (F.col("_rep_away") - F.coalesce(F.col("_rep_away1"), F.lit(0))).alias("away_points_play"),
    )

    live = (F.col("action_team").isNotNull() | (F.col("secs_remaining") == 0)) & ~ld.contains(rules.DEADBALL)
    unscored = F.col("description").isNull() & (
        (F.col("home_points_play") + F.col("away_points_play")) > 0
    )
    is_kept = F.coalesce(live, F.lit(False)) | F.coalesce(unscored, F.lit(False))
    # Home points on plays that are dropped, up to here; only explain_rejections reads them.
    lost = F.when(~is_kept, F.coalesce("home_points_play", F.lit(0)) * F.col(runs.WEIGHT)).otherwise(F.lit(0))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = sequenced.withColumn("_lost_points", F.sum(lost).over(upto)).filter(is_kept)

    units = _resolve(kept, w, game_seconds)
    return Stages(sequenced=sequenced, kept=kept, units=units, copies=copies)


def _opening_length(game_seconds: int) -> Column:
    return (
        F.when(F.col("play_id") == 1, F.lit(game_seconds) - F.col("secs_remaining"))
        .otherwise(F.col("play_length"))
        .cast("int")
    )


def _resolve(kept: DataFrame, w: Window, game_seconds: int) -> DataFrame:
    """Owner, owner changes, possession ids and starting clock, then one row per unit.

    A play on which both scores move counts as two units, the home half
    before the away half. Both halves stay on one row through the windows,
    so every window here shares the sequence order and its sort; the halves
    become separate rows only at the end.
    """
    hp, ap = F.col("home_points_play"), F.col("away_points_play")
    home_moved = F.coalesce(hp != 0, F.lit(False))
    away_moved = F.coalesce(ap != 0, F.lit(False))
    split = home_moved & away_moved
    obv = F.col("poss_team_obvious")

    def lagged(expr, k: int) -> Column:
        return F.lag(expr, k).over(w)

    # One window reads everything the owner fill and the change test need:
    # obvious owners up to three rows back and the previous rows' deltas,
    # from which the previous row's own owner is rebuilt.
    step1 = kept.select(
        "*",
        split.alias("_split"),
        *[lagged(obv, k).alias(f"_obv{k}") for k in (1, 2, 3)],
        *[lagged(split, k).alias(f"_split{k}") for k in (1, 2)],
        lagged(home_moved, 1).alias("_home_moved1"),
        lagged(away_moved, 1).alias("_away_moved1"),
        lagged(F.col("home"), 1).alias("_home1"),
        lagged(F.col("away"), 1).alias("_away1"),
        lagged(F.col("secs_remaining"), 1).alias("_secs1"),
    )

    def owner(h_moved, a_moved, home, away, own, back1, split_back1, back2) -> Column:
        # Two units back is the previous row's home half when that row was split.
        fill = F.when(F.coalesce(split_back1, F.lit(False)), back1).otherwise(back2)
        return F.when(h_moved, home).when(a_moved, away).otherwise(F.coalesce(own, back1, fill))

    poss1 = owner(home_moved, away_moved, F.col("home"), F.col("away"), obv, F.col("_obv1"), F.col("_split1"), F.col("_obv2"))
    prev1 = owner(
        F.coalesce(F.col("_home_moved1"), F.lit(False)),
        F.coalesce(F.col("_away_moved1"), F.lit(False)),
        F.col("_home1"),
        F.col("_away1"),
        F.col("_obv1"),
        F.col("_obv2"),
        F.col("_split2"),
        F.col("_obv3"),
    )
    prev_last = F.when(F.coalesce(F.col("_split1"), F.lit(False)), F.col("_away1")).otherwise(prev1)
    step2 = step1.withColumn("_poss1", poss1).withColumn("_prev_last", prev_last)
    prev = F.col("_prev_last")
    change1 = F.when(prev.isNull(), F.lit(1)).when(prev != F.col("_poss1"), F.lit(1)).otherwise(F.lit(0))
    change2 = F.when(
        F.col("_split"),
        F.when(F.col("_poss1").isNull(), F.lit(1)).when(F.col("_poss1") != F.col("away"), F.lit(1)).otherwise(F.lit(0)),
    )
    step3 = step2.withColumn("_change1", change1).withColumn("_change2", change2)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = (F.col("_change1") + F.coalesce(F.col("_change2"), F.lit(0))) * F.col(runs.WEIGHT)
    step4 = step3.withColumn("_pid_end", F.sum(changes).over(upto))

    first = F.col("seq") == 1
    start1 = F.when(first, F.lit(game_seconds)).otherwise(F.col("_secs1")).cast("int")
    start2 = F.when(first, F.lit(game_seconds)).otherwise(F.col("secs_remaining")).cast("int")
    zero = F.lit(0)

    def unit(h, a, owner, change, start, part):
        return F.struct(
            h.alias("_hp"),
            a.alias("_ap"),
            owner.alias("poss_team"),
            change.alias("change_in_possession"),
            start.alias("starting_secs"),
            F.lit(part).alias("_part"),
        )

    u1 = unit(
        F.when(home_moved, hp).otherwise(zero),
        F.when(home_moved, zero).when(away_moved, ap).otherwise(zero),
        F.col("_poss1"),
        F.col("_change1"),
        start1,
        0,
    )
    u2 = F.when(F.col("_split"), unit(zero, ap, F.col("away"), F.col("_change2"), start2, 1))
    units = F.filter(F.array(u1, u2), lambda u: u.isNotNull())
    keep = [c for c in step4.columns if c not in ("home_points_play", "away_points_play")]
    exploded = (
        step4.select(*keep, F.inline(units))
        .withColumnRenamed("_hp", "home_points_play")
        .withColumnRenamed("_ap", "away_points_play")
        .withColumn("points", F.col("home_points_play") + F.col("away_points_play"))
    )
    # A middle block whose copies each change owner stands for one possession
    # per copy ("span"); otherwise its copies share one possession ("mult").
    spans = F.col("change_in_possession") == 1
    away = F.col("poss_team") == F.col("away")
    return exploded.select(
        "*",
        (F.col("_pid_end") - (F.col(runs.WEIGHT) - 1) * F.col("change_in_possession")).alias("_pid_first"),
        F.when(spans, F.col(runs.WEIGHT)).otherwise(F.lit(1)).cast("long").alias("_span"),
        F.when(spans, F.lit(1)).otherwise(F.col(runs.WEIGHT)).cast("long").alias("_mult"),
        F.when(away, F.col("home")).otherwise(F.col("away")).alias("def_team"),
        F.when(away, F.lit("away")).otherwise(F.lit("home")).alias("poss_team_home_away"),
    )


def _grouped_possessions(units: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Possession groups; a group with _span > 1 stands for that many possessions.

    Event flags are read from the text only here, after the windows, so the
    window buffers do not carry them. ``extra`` are further aggregates over a
    possession's plays.
    """
    units = units.select("*", *T.event_flags(T.lowered()))
    mult = F.col("_mult")

    def wsum(expr: Column, name: str) -> Column:
        return F.sum(expr * mult).alias(name)

    home_owned = F.col("poss_team") == F.col("home")
    away_owned = F.col("poss_team") == F.col("away")
    return units.groupBy(
        "game_id",
        "date",
        "home",
        "away",
        F.col("_pid_first").alias("possession_id"),
        "poss_team",
        "def_team",
        "poss_team_home_away",
        "_span",
    ).agg(
        F.max("starting_secs").alias("possession_start_time"),
        F.min("secs_remaining").alias("possession_end_time"),
        F.max("_rep_home").alias("home_score"),
        F.max("_rep_away").alias("away_score"),
        wsum(F.col("play_length"), "play_length"),
        wsum(F.col("points"), "possession_points"),
        wsum(F.when(home_owned, F.col("points")).otherwise(F.lit(0)), "home_poss_score"),
        wsum(F.when(away_owned, F.col("points")).otherwise(F.lit(0)), "away_poss_points"),
        wsum(F.col("turnover"), "turnover"),
        wsum(F.col("steal"), "steal"),
        wsum(F.col("shot_attempt") - F.col("free_throw_attempt"), "shot_attempt"),
        wsum(F.col("made_shot") - F.col("made_free_throw"), "made_shot"),
        wsum(F.col("shot_3pt_flag"), "three_point_shot"),
        wsum(F.col("free_throw_attempt"), "free_throw_attempt"),
        wsum(F.col("made_free_throw"), "free_throw_made"),
        wsum(F.col("block"), "block"),
        wsum(F.col("offensive_rebound"), "offensive_rebound"),
        wsum(F.col("defensive_rebound"), "defensive_rebound"),
        *extra,
    )


def _expand_spans(groups: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per possession: a spanning group gives consecutive ids."""
    ids = F.explode(F.sequence(F.col("possession_id"), F.col("possession_id") + F.col("_span") - 1))
    return groups.withColumn("possession_id", ids).select(*POSSESSION_COLUMNS, *extra)


def _audit_columns(over_game: Window) -> list[Column]:
    home_owned = F.col("poss_team") == F.col("home")
    away_owned = F.col("poss_team") == F.col("away")
    zero = F.lit(0)
    return [
        F.sum(F.when(home_owned, F.col("possession_points")).otherwise(zero)).over(over_game).alias("calc_home_score"),
        F.sum(F.when(home_owned, F.lit(1)).otherwise(zero)).over(over_game).cast("long").alias("calc_home_poss"),
        F.max("home_score").over(over_game).alias("actual_home_score"),
        F.sum(F.when(away_owned, F.col("possession_points")).otherwise(zero)).over(over_game).alias("calc_away_score"),
        F.sum(F.when(away_owned, F.lit(1)).otherwise(zero)).over(over_game).cast("long").alias("calc_away_poss"),
        F.max("away_score").over(over_game).alias("actual_away_score"),
    ]


AUDIT_COLUMNS = [
    "game_id",
    "date",
    "home",
    "away",
    "calc_home_score",
    "calc_home_poss",
    "actual_home_score",
    "calc_away_score",
    "calc_away_poss",
    "actual_away_score",
]


def invalid_condition(validate: str = "home") -> Column:
    if validate not in VALIDATE_MODES:
        raise ValueError(f"validate must be one of {VALIDATE_MODES}, got {validate!r}")
    home_bad = F.coalesce(F.col("calc_home_score") != F.col("actual_home_score"), F.lit(False))
    away_bad = F.coalesce(F.col("calc_away_score") != F.col("actual_away_score"), F.lit(False))
    if validate == "home":
        return home_bad
    if validate == "both":
        return home_bad | away_bad
    return F.lit(False)


def _validated_groups(groups: DataFrame, validate: str) -> DataFrame:
    """Possession groups of valid games, computed with windows on the existing partitioning."""
    per_team_game = Window.partitionBy("game_id", "date", "home", "away")
    audited = groups.select("*", *_audit_columns(per_team_game))
    flagged = audited.withColumn("_bad", invalid_condition(validate).cast("int"))
    per_game = Window.partitionBy("game_id")
    return flagged.withColumn("_game_bad", F.max("_bad").over(per_game)).filter(F.col("_game_bad") == 0)


# Public operators ---------------------------------------------------------


def aggregate_possessions(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """One row per possession, before game validation."""
    return _expand_spans(_grouped_possessions(build_stages(plays, game_seconds).units))


def audit_games(poss: DataFrame) -> DataFrame:
    """Per (game, date, home, away): possession points credited to each side beside its max score."""
    home_owned = F.col("poss_team") == F.col("home")
    away_owned = F.col("poss_team") == F.col("away")
    zero = F.lit(0)
    return poss.groupBy("game_id", "date", "home", "away").agg(
        F.sum(F.when(home_owned, F.col("possession_points")).otherwise(zero)).alias("calc_home_score"),
        F.sum(F.when(home_owned, F.lit(1)).otherwise(zero)).cast("long").alias("calc_home_poss"),
        F.max("home_score").alias("actual_home_score"),
        F.sum(F.when(away_owned, F.col("possession_points")).otherwise(zero)).alias("calc_away_score"),
        F.sum(F.when(away_owned, F.lit(1)).otherwise(zero)).cast("long").alias("calc_away_poss"),
        F.max("away_score").alias("actual_away_score"),
    )


def invalid_games(poss: DataFrame, validate: str = "home") -> DataFrame:
    """Audit rows whose credited points differ from the recorded score."""
    return audit_games(poss).filter(invalid_condition(validate))


def drop_invalid_games(poss: DataFrame, invalid: DataFrame) -> DataFrame:
    """Possessions of games not listed in invalid, matched by game_id alone."""
    return poss.join(invalid.select("game_id").distinct(), "game_id", "left_anti").select(*poss.columns)


def possessions(plays: DataFrame, validate: str = "home", game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Validated possessions: every possession of every game that passes validation.

    Validation runs as windows over the game partition the pipeline already
    has, so the plan is computed once and needs no join.
    """
    groups = _grouped_possessions(build_stages(plays, game_seconds).units)
    return _expand_spans(_validated_groups(groups, validate))


# Shot kinds by the phrases that tell them, first match first; any other shot is a two.
SHOT_KINDS = (("free_throw", ("free throw",)), ("three", ("three point",)), ("paint", rules.PAINT_KEYWORDS))


def _deciding_event(text: Column) -> Column:
    """What a play decides: 'turnover', or a shot's kind and result such as 'paint_made'; else NULL."""
    made = text.contains("made")
    kind = F.lit("two")
    for name, phrases in reversed(SHOT_KINDS):
        kind = F.when(T.contains_any(text, phrases), F.lit(name)).otherwise(kind)
    shot = F.concat_ws("_", kind, F.when(made, F.lit("made")).otherwise(F.lit("missed")))
    return F.when(text.contains("turnover"), F.lit("turnover")).when(made | text.contains("missed"), shot)


def possession_endings(plays: DataFrame, validate: str = "home", game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """The validated possessions with ``outcome``: what their last deciding play was.

    The last turnover or shot among a possession's plays decides. Without one
    the outcome is 'timeout' if any play mentions a timeout, else 'other'. It is
    found in the aggregate that forms the possessions, without another pass.
    """
    text = T.lowered()
    event = _deciding_event(text)
    last = F.max(F.when(event.isNotNull(), F.struct("seq", event.alias("event")))).alias("_last")
    timeout = F.max(F.coalesce(text.contains("timeout"), F.lit(False))).alias("_timeout")
    groups = _grouped_possessions(build_stages(plays, game_seconds).units, (last, timeout))
    ended = _expand_spans(_validated_groups(groups, validate), ("_last", "_timeout"))
    without = F.when(F.col("_timeout"), F.lit("timeout")).otherwise(F.lit("other"))
    return ended.withColumn("outcome", F.coalesce("_last.event", without)).drop("_last", "_timeout")


def game_flow(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Lead changes and each side's largest lead per game and half, from the repaired scores.

    A row changes the lead when the last lead before it in the game, ties
    passed over, was the other side's; it counts in its own half. Rows without
    both scores tell nothing. A side that never led has a largest lead of 0.
    """
    sequenced = build_stages(plays, game_seconds).sequenced
    margin = F.col("_rep_home") - F.col("_rep_away")
    # The pipeline's own order, so its sort is used again.
    before = Window.partitionBy("game_id").orderBy(*sequence_order()).rowsBetween(Window.unboundedPreceding, -1)
    led = sequenced.select(
        "game_id",
        "half",
        margin.alias("margin"),
        F.last(F.when(margin != 0, F.signum(margin)), ignorenulls=True).over(before).alias("leader"),
    )
    changed = F.coalesce(F.signum("margin") * F.col("leader") < 0, F.lit(False))

    def largest(lead: Column) -> Column:
        return F.greatest(F.coalesce(F.max(lead), F.lit(0)), F.lit(0)).cast("int")

    return led.groupBy("game_id", "half").agg(
        F.count_if(changed).alias("lead_changes"),
        largest(F.col("margin")).alias("largest_home_lead"),
        largest(-F.col("margin")).alias("largest_away_lead"),
        largest(F.abs("margin")).alias("largest_lead"),
    )


def explain_rejections(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """The plays at which the points of a rejected game's possessions part from its home score.

    ``gap`` is the highest home score so far minus the points credited to the
    home team's possessions. A row per play at which it changes tells the play
    before it (``from_seq``), the change, and the home points on plays between
    the two that the pipeline drops: where they equal the change, the dropped
    plays are to blame. The last gap is what the game was rejected for.
    """
    keys = ["game_id", "date", "home", "away"]
    game = Window.partitionBy(*keys)
    # Ordered by seq alone, so both halves of a play on which both sides scored count at once.
    so_far = game.orderBy("seq")
    credit = F.when(F.col("poss_team") == F.col("home"), F.col("points") * F.col("_mult")).otherwise(F.lit(0))
    gap = F.coalesce(F.max("_rep_home").over(so_far), F.lit(0)) - F.sum(credit).over(so_far)
    rejected = F.coalesce(F.max("_rep_home").over(game) != F.sum(credit).over(game), F.lit(False))
    told = build_stages(plays, game_seconds).units.select(
        *keys, "seq", "play_id", "_part", "_lost_points", F.col(runs.WEIGHT).alias("copies"), gap.alias("gap"), rejected.alias("rejected")
    )
    told = told.filter(F.col("rejected") & (F.col("_part") == 0))
    before = {
        "from_seq": F.lag(F.col("seq") + F.col("copies") - 1, 1, 0).over(so_far),
        "_gap": F.lag("gap", 1, 0).over(so_far),
        "_lost": F.lag("_lost_points", 1, 0).over(so_far),
    }
    changed = told.select("*", *(c.alias(name) for name, c in before.items())).filter("gap != _gap")
    return changed.select(
        *keys,
        F.col("seq").cast("int").alias("seq"),
        "play_id",
        F.col("from_seq").cast("int").alias("from_seq"),
        F.col("gap").cast("long").alias("gap"),
        (F.col("gap") - F.col("_gap")).cast("long").alias("change"),
        (F.col("_lost_points") - F.col("_lost")).cast("long").alias("dropped_points"),
    )


def game_status(plays: DataFrame, validate: str = "home", game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Per game with possessions: ``rejected`` by validation, and ``completed``.

    A game is completed when it is not rejected and one of its possessions
    ends at clock 0. One pass over the pipeline; the per-game aggregate reuses
    its partitioning.
    """
    groups = _grouped_possessions(build_stages(plays, game_seconds).units)
    per_team_game = Window.partitionBy("game_id", "date", "home", "away")
    audited = groups.select("*", *_audit_columns(per_team_game)).withColumn("_bad", invalid_condition(validate))
    per_game = audited.groupBy("game_id").agg(
        F.max(F.col("_bad").cast("int")).alias("_bad"),
        F.max((F.col("possession_end_time") == 0).cast("int")).alias("_end"),
    )
    rejected = F.col("_bad") == 1
    return per_game.select(
        "game_id", rejected.alias("rejected"), (~rejected & (F.coalesce(F.col("_end"), F.lit(0)) == 1)).alias("completed")
    )


def audit_from_plays(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """audit_games computed on the compressed possession groups."""
    groups = _grouped_possessions(build_stages(plays, game_seconds).units)
    return audit_games(groups)


def running_scores(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Cumulative possession points beside the recorded score, possession by possession."""
    groups = _grouped_possessions(build_stages(plays, game_seconds).units)
    upto = Window.partitionBy("game_id").orderBy("possession_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ran = groups.select(
        "*",
        F.sum("home_poss_score").over(upto).alias("home_score_calc"),
        F.sum("away_poss_points").over(upto).alias("away_score_calc"),
    )
    ids = F.explode(F.sequence(F.col("possession_id"), F.col("possession_id") + F.col("_span") - 1))
    return ran.withColumn("possession_id", ids).select(
        "game_id",
        "date",
        "home",
        "away",
        "possession_id",
        "poss_team",
        "def_team",
        "poss_team_home_away",
        "home_score",
        "away_score",
        "home_score_calc",
        "away_score_calc",
    )


# Per-play views of the pipeline's steps ------------------------------------


def _play_view(view: Callable[[Stages], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A function of plays from one of the pipeline's stages.

    Repeated games go through the stages apart from the others, so that their
    copies can be spread over tasks in the end.
    """

    @wraps(view)
    def over_plays(plays: DataFrame) -> DataFrame:
        return runs.by_repetition(plays, lambda part, copies: view(build_stages(part, copies=copies)))

    return over_plays


def _per_copy(df: DataFrame, copies: int) -> DataFrame:
    """Expand class rows to one row per copy, numbering seq per copy."""
    out = runs.expand_copies(df, copies=copies)
    return out.withColumn("seq", (F.col("seq") + F.col("_i")).cast("int"))


@_play_view
def sequence_plays(st: Stages) -> DataFrame:
    return _per_copy(st.sequenced, st.copies).select(
        "game_id", "seq", "play_id", "half", "secs_remaining", "home_score", "away_score", "description", "action_team"
    )


@_play_view
def repair_period_end_scores(st: Stages) -> DataFrame:
    home = F.when(F.col("_end_row"), F.col("_prev_home_raw")).otherwise(F.col("home_score"))
    away = F.when(F.col("_end_row"), F.col("_prev_away_raw")).otherwise(F.col("away_score"))
    return _per_copy(st.sequenced, st.copies).select(
        "game_id", "seq", "description", home.alias("home_score"), away.alias("away_score")
    )


@_play_view
def repair_opening_score(st: Stages) -> DataFrame:
    return _per_copy(st.sequenced, st.copies).select(
        "game_id",
        "seq",
        "action_team",
        "description",
        F.col("_rep_home").alias("home_score"),
        F.col("_rep_away").alias("away_score"),
    )


@_play_view
def score_deltas(st: Stages) -> DataFrame:
    return _per_copy(st.sequenced, st.copies).select(
        "game_id",
        "seq",
        F.col("_rep_home").alias("home_score"),
        F.col("_rep_away").alias("away_score"),
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
    )


@_play_view
def keep_live_plays(st: Stages) -> DataFrame:
    return _per_copy(st.kept, st.copies).select(
        "game_id",
        "seq",
        "secs_remaining",
        "action_team",
        "description",
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
    )


@_play_view
def scoring_plays(st: Stages) -> DataFrame:
    hp, ap = F.col("home_points_play"), F.col("away_points_play")
    sides = F.array(
        F.when(F.coalesce(hp != 0, F.lit(False)), F.struct(F.lit("home").alias("side"), hp.alias("h"), F.lit(0).alias("a"))),
        F.when(F.coalesce(ap != 0, F.lit(False)), F.struct(F.lit("away").alias("side"), F.lit(0).alias("h"), ap.alias("a"))),
    )
    rows = _per_copy(st.kept, st.copies).select("game_id", "seq", F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("s"))
    return rows.select(
        "game_id",
        "seq",
        F.col("s.side").alias("side"),
        F.col("s.h").cast("int").alias("home_points_play"),
        F.col("s.a").cast("int").alias("away_points_play"),
    )


@_play_view
def non_scoring_plays(st: Stages) -> DataFrame:
    hp, ap = F.col("home_points_play"), F.col("away_points_play")
    quiet = ~F.coalesce(hp != 0, F.lit(False)) & ~F.coalesce(ap != 0, F.lit(False))
    return _per_copy(st.kept.filter(quiet), st.copies).select(
        "game_id", "seq", F.lit(0).alias("home_points_play"), F.lit(0).alias("away_points_play")
    )


@_play_view
def split_scoring(st: Stages) -> DataFrame:
    return _per_copy(st.units, st.copies).select(
        "game_id",
        "seq",
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
        F.col("points").cast("int").alias("points"),
    )


def _unit_rows(st: Stages) -> DataFrame:
    out = runs.expand_copies(st.units, copies=st.copies)
    return out.select(
        "*",
        (F.col("seq") + F.col("_i")).cast("int").alias("_seq_copy"),
        (F.col("_pid_first") + F.col("_i") * F.col("change_in_possession")).alias("_pid_copy"),
    )


@_play_view
def resolve_owner(st: Stages) -> DataFrame:
    return _unit_rows(st).select(
        "game_id",
        F.col("_seq_copy").alias("seq"),
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
        "poss_team_obvious",
        "poss_team",
    )


@_play_view
def label_sides(st: Stages) -> DataFrame:
    return _unit_rows(st).select(
        "game_id",
        F.col("_seq_copy").alias("seq"),
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
        "poss_team",
        "def_team",
        "poss_team_home_away",
    )


@_play_view
def number_possessions(st: Stages) -> DataFrame:
    return _unit_rows(st).select(
        "game_id",
        F.col("_seq_copy").alias("seq"),
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
        "poss_team",
        F.col("change_in_possession").cast("int").alias("change_in_possession"),
        F.col("_pid_copy").cast("long").alias("possession_id"),
    )


@_play_view
def starting_clock(st: Stages) -> DataFrame:
    return _unit_rows(st).select(
        "game_id",
        F.col("_seq_copy").alias("seq"),
        F.col("home_points_play").cast("int").alias("home_points_play"),
        F.col("away_points_play").cast("int").alias("away_points_play"),
        "secs_remaining",
        "starting_secs",
    )
