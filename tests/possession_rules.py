"""The possession rules in plain Python, one play at a time, to compare the Spark pipeline with."""

from __future__ import annotations

from collections import defaultdict

from courtside.schema import PLAY_COLUMNS

FLAGS = {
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
OWNER_PHRASES = ("turnover", "steal", "made", "missed", "offensive rebound", "defensive rebound", "block")
OPPONENT_OWNS = {"steal", "defensive rebound", "block"}


def up(value):
    return (value is None, 0 if value is None else value.encode() if isinstance(value, str) else value)


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def greatest(values):
    return max((v for v in values if v is not None), default=None)


def obvious_owner(play):
    actor, opponent = (play["away"], play["home"]) if play["action_team"] == "away" else (play["home"], play["away"])
    said = (play["description"] or "").lower()
    phrase = next((p for p in OWNER_PHRASES if p in said), None)
    return None if phrase is None else opponent if phrase in OPPONENT_OWNS else actor


def sequenced(plays):
    """One game's plays in trusted order, with flags, repaired scores and the points of each side."""

    def key(p):
        both = None if p["home_score"] is None or p["away_score"] is None else p["home_score"] + p["away_score"]
        clock = p["secs_remaining"]
        rest = ("description", "action_team", "home_score", "away_score", "play_length", "date", "home", "away")
        return (up(p["half"]), up(both), up(p["play_id"]), (clock is not None, -(clock or 0)), *(up(p[c]) for c in rest[:5]), *(up(str(p[c])) for c in rest[5:]))

    plays = [dict(p) for p in sorted(plays, key=key)]
    raw = [(p["home_score"], p["away_score"]) for p in plays]
    before = {"home": None, "away": None}
    for place, play in enumerate(plays):
        said = (play["description"] or "").lower()
        play.update({flag: int(any(p in said for p in phrases)) for flag, phrases in FLAGS.items()}, seq=place + 1, owner=obvious_owner(play))
        if play["play_id"] == 1:
            play["play_length"] = None if play["secs_remaining"] is None else 2400 - play["secs_remaining"]
        if "end of" in said:
            play["home_score"], play["away_score"] = raw[place - 1] if place else (None, None)
        elif place == 0 and play["action_team"] in ("home", "away"):
            three = play["made_shot"] and play["shot_3pt_flag"]
            play[f"{play['action_team']}_score"] = 3 if three else 1 if play["made_free_throw"] else 2 * play["made_shot"]
        for side in before:
            score = play[f"{side}_score"]
            play[f"{side}_points"] = None if score is None else score - (before[side] or 0)
            before[side] = score
    return plays


def is_live(play):
    points = (play["home_points"], play["away_points"])
    if play["description"] is None:
        return None not in points and sum(points) > 0
    return (play["action_team"] is not None or play["secs_remaining"] == 0) and "deadball" not in play["description"].lower()


def surviving(plays):
    """Live plays, doubled where both sides score, with owner, possession and starting clock."""
    rows = []
    for play in filter(is_live, plays):
        home, away = play["home_points"] or 0, play["away_points"] or 0
        halves = [(home, 0), (0, away)] if home and away else [(home, away)]
        rows += [play | {"home_points": h, "away_points": a} for h, a in halves]
    number, ids = 0, {}
    for place, row in enumerate(rows):
        earlier = [rows[i]["owner"] if i >= 0 else None for i in (place - 1, place - 2)]
        filled = next((o for o in (row["owner"], *earlier) if o is not None), None)
        row["team"] = row["home"] if row["home_points"] else row["away"] if row["away_points"] else filled
        last = rows[place - 1]["team"] if place else None
        row["change"] = int(last is None or (row["team"] is not None and row["team"] != last))
        number += row["change"]
        ids[row["seq"]] = number
        row["start"] = 2400 if row["seq"] == 1 else rows[place - 1]["secs_remaining"] if place else None
    for row in rows:
        row["possession_id"] = ids[row["seq"]]
        row["side"] = "away" if row["team"] is not None and row["team"] == row["away"] else "home"
        row["defence"] = row["home"] if row["side"] == "away" else row["away"]
    return rows


def aggregated(rows):
    """Possession rows in the order of the possession table's columns."""
    groups = defaultdict(list)
    for r in rows:
        groups[r["game_id"], r["date"], r["home"], r["away"], r["possession_id"], r["team"], r["defence"], r["side"]].append(r)
    out = []
    for key, own in groups.items():
        column = lambda name: [r[name] for r in own]
        points = sum(r["home_points"] + r["away_points"] for r in own)
        throws, made_throws = sum(column("free_throw_attempt")), sum(column("made_free_throw"))
        ends = [-v for v in column("secs_remaining") if v is not None]
        out.append(
            (
                *key,
                greatest(column("start")),
                -max(ends) if ends else None,
                greatest(column("home_score")),
                greatest(column("away_score")),
                total(column("play_length")),
                points,
                points if key[5] == key[2] else 0,
                points if key[5] == key[3] else 0,
                sum(column("turnover")),
                sum(column("steal")),
                sum(column("shot_attempt")) - throws,
                sum(column("made_shot")) - made_throws,
                sum(column("shot_3pt_flag")),
                throws,
                made_throws,
                *(sum(column(c)) for c in ("block", "offensive_rebound", "defensive_rebound")),
            )
        )
    return out


def by_game(rows):
    """Plays as dictionaries, per game."""
    games = defaultdict(list)
    for row in rows:
        games[row[0]].append(dict(zip(PLAY_COLUMNS, row)))
    return games


def unvalidated(rows):
    return [p for plays in by_game(rows).values() for p in aggregated(surviving(sequenced(plays)))]


def validated(rows):
    """Possessions of the games whose home team's points add up to its highest score."""
    found, points, highest = unvalidated(rows), defaultdict(int), defaultdict(list)
    for p in found:
        points[p[:4]] += p[13] if p[5] == p[2] else 0
        highest[p[:4]].append(p[10])
    wrong = {game[0] for game, scores in highest.items() if greatest(scores) not in (None, points[game])}
    return [p for p in found if p[0] not in wrong]
