"""Keyword rules read from play descriptions.

Rules are data: every matcher is a plain substring test on the lower-cased
description, so callers can pass their own lists.
"""

from __future__ import annotations

# Event flags: flag name -> phrases, any of which sets the flag.
EVENT_FLAGS = {
    "turnover": ("turnover",),
    "steal": ("steal",),
    "shot_attempt": ("made", "missed"),
    "made_shot": ("made",),
    "shot_3pt_flag": ("three point",),
    "free_throw_attempt": ("free throw",),
    "made_free_throw": ("made free throw",),
    "block": ("block",),
    "offensive_rebound": ("offensive rebound",),
    "defensive_rebound": ("defensive rebound",),
}

# Obvious owner of the ball: (phrase, owner) in priority order, first match
# wins. "actor" is the acting team, "opponent" the other team.
OWNER_RULES = (
    ("turnover", "actor"),
    ("steal", "opponent"),
    ("made", "actor"),
    ("missed", "actor"),
    ("offensive rebound", "actor"),
    ("defensive rebound", "opponent"),
    ("block", "opponent"),
)

# Phrase that marks an end-of-period row.
END_OF_PERIOD = "end of"

# Phrase that marks a dead-ball row, dropped from live play.
DEADBALL = "deadball"

# Plays removed before clock-based segmentation.
SECONDARY_EVENTS = ("block", "steal", "foul")

# Shots at the rim.
PAINT_KEYWORDS = ("layup", "dunk")

# Play types, in priority order: label -> phrases.
PLAY_TYPES = (
    ("Turnover", ("turnover", "turn over")),
    ("Foul", ("foul",)),
)

# Rebound phrases.
OFFENSIVE_REBOUND = "offensive rebound"
DEFENSIVE_REBOUND = "defensive rebound"

# Length of regulation in seconds; the clock counts down from here.
GAME_SECONDS = 2400
