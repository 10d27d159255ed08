"""Column expressions over play descriptions, all native Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside import rules


def lowered(col: str | Column = "description") -> Column:
    return F.lower(F.col(col) if isinstance(col, str) else col)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """True when text contains any phrase; NULL text gives NULL."""
    out = None
    for p in phrases:
        term = text.contains(p.lower())
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def flag(text: Column, phrases: Iterable[str]) -> Column:
    """1 when text contains any phrase, else 0 (NULL text gives 0)."""
    return F.when(contains_any(text, phrases), F.lit(1)).otherwise(F.lit(0))


def event_flags(text: Column, flags: dict[str, tuple[str, ...]] | None = None) -> list[Column]:
    """The event flag columns, named as in the rule table."""
    flags = rules.EVENT_FLAGS if flags is None else flags
    return [flag(text, phrases).alias(name) for name, phrases in flags.items()]


def actor_name(home: Column, away: Column, action_team: Column) -> Column:
    """Team name of the acting side: away when action_team is 'away', else home."""
    return F.when(action_team == F.lit("away"), away).otherwise(home)


def opponent_name(home: Column, away: Column, action_team: Column) -> Column:
    return F.when(action_team == F.lit("away"), home).otherwise(away)


def obvious_owner(
    text: Column,
    home: Column,
    away: Column,
    action_team: Column,
    owner_rules=rules.OWNER_RULES,
) -> Column:
    """Team that obviously owns the ball, by the first matching rule; else NULL."""
    actor = actor_name(home, away, action_team)
    opponent = opponent_name(home, away, action_team)
    out = None
    for phrase, who in owner_rules:
        value = actor if who == "actor" else opponent
        cond = text.contains(phrase)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def text_before(text: Column, phrase: str) -> Column:
    """Text before the first occurrence of phrase, stripped of white space."""
    head = F.substring_index(text, phrase, 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def play_type(text: Column, types=rules.PLAY_TYPES) -> Column:
    out = None
    for label, phrases in types:
        cond = contains_any(text, phrases)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
