"""Row-local play transforms: flags, owners, repairs and text searches.

None of these shuffle; each is a projection or filter that stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import rules
from courtside.functions import text as T


def opening_length(game_seconds: int = rules.GAME_SECONDS) -> Column:
    """Play length with the feed's play 1 set to the time since tip-off."""
    return (
        F.when(F.col("play_id") == 1, F.lit(game_seconds) - F.col("secs_remaining"))
        .otherwise(F.col("play_length"))
        .cast("int")
    )


def repair_opening_length(plays: DataFrame, game_seconds: int = rules.GAME_SECONDS) -> DataFrame:
    """Where the raw play_id is 1, play_length = game_seconds - secs_remaining."""
    return plays.select("game_id", "play_id", "secs_remaining", opening_length(game_seconds).alias("play_length"))


def flag_events(plays: DataFrame, flags: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add the ten 0/1 event flags read from the lower-cased description."""
    ld = T.lowered()
    return plays.select("game_id", "play_id", "description", *T.event_flags(ld, flags))


def infer_owner(plays: DataFrame, owner_rules=rules.OWNER_RULES) -> DataFrame:
    """Add poss_team_obvious: the team named by the first matching owner rule."""
    owner = T.obvious_owner(T.lowered(), F.col("home"), F.col("away"), F.col("action_team"), owner_rules)
    return plays.select(
        "game_id", "play_id", "home", "away", "action_team", "description", owner.alias("poss_team_obvious")
    )


def resolved_action_team() -> Column:
    return T.actor_name(F.col("home"), F.col("away"), F.col("action_team"))


def play_details(plays: DataFrame) -> DataFrame:
    """Detail projection with the acting and shooting sides as team names."""
    team = resolved_action_team()
    return plays.select(
        "game_id",
        "date",
        F.col("home").alias("home_team"),
        F.col("away").alias("away_team"),
        "home_favored_by",
        "total_line",
        "referees",
        "arena_location",
        "arena",
        team.alias("action_team"),
        "description",
        "secs_remaining",
        "play_length",
        "away_score",
        "home_score",
        "foul",
        F.when(F.col("shot_team").isNotNull(), team).alias("shot_team"),
        "shot_outcome",
        "shooter",
        "assist",
        "three_pt",
        "free_throw",
        "play_id",
    )


def flag_paint_attempts(plays: DataFrame, keywords: Sequence[str] = rules.PAINT_KEYWORDS) -> DataFrame:
    """paint_attempt is 1 when the description holds any keyword."""
    return plays.select(
        "game_id", "play_id", "description", T.flag(T.lowered(), keywords).alias("paint_attempt")
    )


def search_plays(plays: DataFrame, phrase: str = rules.OFFENSIVE_REBOUND) -> DataFrame:
    """Plays whose description contains phrase, ignoring case."""
    return plays.filter(T.lowered().contains(phrase.lower()))


def flag_rebounds(plays: DataFrame) -> DataFrame:
    ld = T.lowered()
    return plays.select(
        "game_id",
        "play_id",
        "description",
        T.flag(ld, [rules.OFFENSIVE_REBOUND]).alias("offensive_rebound"),
        T.flag(ld, [rules.DEFENSIVE_REBOUND]).alias("defensive_rebound"),
    )


def rebounder_columns() -> list[Column]:
    """offensive_rebound_player and defensive_rebound_player over flag columns.

    The lower-cased text is cut at 'offensive rebound' when present, else at
    'defensive rebound', so both columns share the cut when both phrases occur.
    """
    ld = T.lowered()
    cut = F.when(ld.contains(rules.OFFENSIVE_REBOUND), T.text_before(ld, rules.OFFENSIVE_REBOUND)).otherwise(
        T.text_before(ld, rules.DEFENSIVE_REBOUND)
    )
    name = F.coalesce(cut, F.lit(""))
    return [
        F.when(F.col("offensive_rebound") == 1, name).otherwise(F.lit("")).alias("offensive_rebound_player"),
        F.when(F.col("defensive_rebound") == 1, name).otherwise(F.lit("")).alias("defensive_rebound_player"),
    ]


def extract_rebounders(plays: DataFrame) -> DataFrame:
    """Flag rebounds and name the rebounder from the text before the phrase."""
    flagged = flag_rebounds(plays)
    return flagged.select("*", *rebounder_columns())


def classify_play_type(plays: DataFrame, types=rules.PLAY_TYPES) -> DataFrame:
    """play_type 'Turnover' or 'Foul' from the description, else NULL."""
    return plays.select("game_id", "play_id", "description", T.play_type(T.lowered(), types).alias("play_type"))


def fill_scores(results: DataFrame, cols: Sequence[str] = ("home_score",)) -> DataFrame:
    """Scores as double with NULL replaced by 0.0."""
    return results.select(
        "game_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    )
