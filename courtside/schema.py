"""Fixed schemas of the play table and of the possession table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 27 play columns, in table order, with their Spark types.
PLAY_FIELDS = [
    ("game_id", LongType()),
    ("date", DateType()),
    ("home", StringType()),
    ("away", StringType()),
    ("play_id", IntegerType()),
    ("half", IntegerType()),
    ("secs_remaining", IntegerType()),
    ("secs_remaining_absolute", IntegerType()),
    ("description", StringType()),
    ("action_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("play_length", IntegerType()),
    ("possession_before", StringType()),
    ("possession_after", StringType()),
    ("home_favored_by", DoubleType()),
    ("total_line", DoubleType()),
    ("referees", StringType()),
    ("arena_location", StringType()),
    ("arena", StringType()),
    ("foul", BooleanType()),
    ("shot_team", StringType()),
    ("shot_outcome", StringType()),
    ("shooter", StringType()),
    ("assist", StringType()),
    ("three_pt", BooleanType()),
    ("free_throw", BooleanType()),
]

PLAY_SCHEMA = StructType([StructField(n, t, True) for n, t in PLAY_FIELDS])
PLAY_COLUMNS = [n for n, _ in PLAY_FIELDS]

# The columns the possession pipeline reads.
CORE_COLUMNS = [
    "game_id",
    "date",
    "home",
    "away",
    "play_id",
    "half",
    "secs_remaining",
    "play_length",
    "description",
    "action_team",
    "home_score",
    "away_score",
]

POSSESSION_KEY = [
    "game_id",
    "date",
    "home",
    "away",
    "possession_id",
    "poss_team",
    "def_team",
    "poss_team_home_away",
]

POSSESSION_MEASURES = [
    "possession_start_time",
    "possession_end_time",
    "home_score",
    "away_score",
    "play_length",
    "possession_points",
    "home_poss_score",
    "away_poss_points",
    "turnover",
    "steal",
    "shot_attempt",
    "made_shot",
    "three_point_shot",
    "free_throw_attempt",
    "free_throw_made",
    "block",
    "offensive_rebound",
    "defensive_rebound",
]

POSSESSION_COLUMNS = POSSESSION_KEY + POSSESSION_MEASURES

POSSESSION_SCHEMA = StructType(
    [
        StructField("game_id", LongType()),
        StructField("date", DateType()),
        StructField("home", StringType()),
        StructField("away", StringType()),
        StructField("possession_id", LongType()),
        StructField("poss_team", StringType()),
        StructField("def_team", StringType()),
        StructField("poss_team_home_away", StringType()),
        StructField("possession_start_time", IntegerType()),
        StructField("possession_end_time", IntegerType()),
        StructField("home_score", IntegerType()),
        StructField("away_score", IntegerType()),
    ]
    + [StructField(c, LongType()) for c in POSSESSION_MEASURES[4:]]
)


def conform_plays(df: DataFrame) -> DataFrame:
    """Select the 27 play columns in table order with their fixed types.

    Columns the input lacks become NULL. Text scores are read through double,
    so '3.0' becomes 3, and unparseable values become NULL instead of failing.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in PLAY_FIELDS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = df[name]
        if isinstance(dtype, IntegerType):
            cols.append(src.try_cast("double").try_cast(dtype).alias(name))
        else:
            cols.append(src.try_cast(dtype).alias(name))
    return df.select(*cols)
