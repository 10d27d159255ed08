"""Game-level summaries, team views and table profiles.

Every operator here is a grouped aggregate with map-side partial
aggregation; none holds a whole game or the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import text as T
from courtside.operators import plays as PL
from courtside.operators import runs
from courtside.schema import PLAY_COLUMNS

GAME_KEYS = ["game_id", "date", "home", "away"]


def _keys_present(cols) -> F.Column:
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def game_summary(poss: DataFrame) -> DataFrame:
    """Each side's possession points per game; groups with a NULL key are dropped."""
    return (
        poss.filter(_keys_present(GAME_KEYS))
        .groupBy(*GAME_KEYS)
        .agg(
            F.coalesce(F.sum("home_poss_score"), F.lit(0)).cast("long").alias("home_poss_score"),
            F.coalesce(F.sum("away_poss_points"), F.lit(0)).cast("long").alias("away_poss_points"),
        )
    )


def game_results(plays: DataFrame) -> DataFrame:
    """Final raw score and home margin per game."""
    keys = ["home", "away", "game_id", "date"]
    agg = (
        plays.filter(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.max("home_score").alias("home_score"), F.max("away_score").alias("away_score"))
    )
    return agg.withColumn("home_margin", (F.col("home_score") - F.col("away_score")).cast("int"))


def home_advantage(results: DataFrame) -> DataFrame:
    """Mean home margin over games with a margin, and how many there are."""
    return results.agg(
        F.avg("home_margin").cast("double").alias("mean_home_margin"),
        F.count("home_margin").cast("long").alias("games"),
    )


def home_advantage_median(results: DataFrame) -> DataFrame:
    """Exact median home score minus exact median away score.

    Spark's exact median keeps a count per distinct value, and final scores
    take few distinct values, so the aggregation buffer stays small.
    """
    return results.agg(
        (F.median(F.col("home_score").cast("double")) - F.median(F.col("away_score").cast("double")))
        .cast("double")
        .alias("median_gap")
    )


def count_games(df: DataFrame) -> DataFrame:
    """Distinct non-NULL game ids."""
    return df.agg(F.countDistinct("game_id").cast("long").alias("games"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: its type, its non-null count and the table's row count, in one scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)]
    )
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn_{i}").cast("long").alias("non_null"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("__total").cast("long").alias("total_rows"))


def team_index(summary: DataFrame, sides: str = "both") -> DataFrame:
    """Dense 0-based team index in order of first appearance in the summary.

    Home teams come first, by their first row as home; with sides='both',
    teams never at home follow, by their first row as away. The final
    numbering runs over one row per team, a set bounded by the league.
    """
    if sides not in ("both", "home"):
        raise ValueError(f"sides must be 'both' or 'home', got {sides!r}")
    keys = F.struct(*GAME_KEYS).alias("game")
    seen = [F.struct(F.col(side).alias("team"), F.lit(group).alias("group"), keys) for group, side in enumerate(("home", "away"))]
    rows = summary.select(F.inline(F.array(*seen[: 2 if sides == "both" else 1])))
    teams = rows.groupBy("team").agg(F.min(F.struct("group", "game")).alias("_first"))
    order = Window.orderBy("_first", "team")
    return teams.select("team", (F.row_number().over(order) - 1).cast("int").alias("team_index"))


def completed_games(poss: DataFrame) -> DataFrame:
    """Games with a possession ending at clock 0."""
    return poss.filter(F.col("possession_end_time") == 0).select("game_id").distinct()


def game_seasons(schedule: DataFrame) -> DataFrame:
    """The season under which each game was listed last; copies of a listing don't matter."""
    return schedule.groupBy("game_id").agg(F.max_by("season", "date").alias("season"))


def team_tempo(poss: DataFrame, plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per season and team: possessions per 40 minutes and points per 100 possessions.

    A game belongs to the season under which it was listed last; unlisted games
    are left out. It lasts until the lowest clock that any of its possessions
    reaches, plus five minutes for every overtime period among its plays.
    """
    season = game_seasons(schedule)
    overtime = plays.filter(F.col("half") > 2).groupBy("game_id").agg(F.countDistinct("half").alias("periods"))
    each = poss.groupBy("game_id", F.col("poss_team").alias("team")).agg(
        F.count("*").alias("possessions"), F.sum("possession_points").alias("points"), F.min("possession_end_time").alias("end")
    )
    each = each.withColumn("end", F.min("end").over(Window.partitionBy("game_id"))).filter(F.col("team").isNotNull())
    seconds = F.coalesce(2400 - F.col("end") + 300 * F.coalesce("periods", F.lit(0)), F.lit(0))
    totals = (
        each.join(season, "game_id")
        .join(overtime, "game_id", "left")
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            F.sum("possessions").alias("possessions"),
            F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
            (F.sum(seconds) / 60).alias("minutes"),
        )
    )
    pace = F.when(F.col("minutes") > 0, 40 * F.col("possessions") / F.col("minutes"))
    return totals.withColumn("possessions_per_40", pace).withColumn("points_per_100", 100 * F.col("points") / F.col("possessions"))


def team_possession_efficiency(poss: DataFrame) -> DataFrame:
    """Per team: offensive and defensive possessions, points and seconds, and their rates.

    Each possession is emitted once for its offence and once for its defence
    and a single aggregate groups by team, so no join is needed.
    """
    owned = poss.filter(F.col("poss_team").isNotNull())
    roles = F.array(
        F.struct(F.col("poss_team").alias("team"), F.lit(True).alias("off")),
        F.struct(F.col("def_team").alias("team"), F.lit(False).alias("off")),
    )
    sides = owned.select("possession_points", "play_length", F.inline(roles))
    off, dfn = F.col("off"), ~F.col("off")
    agg = sides.groupBy("team").agg(
        F.sum(F.when(off, 1).otherwise(0)).cast("long").alias("off_poss"),
        F.sum(F.when(off, F.col("possession_points"))).cast("long").alias("off_points"),
        F.sum(F.when(off, F.col("play_length"))).cast("long").alias("off_seconds"),
        F.sum(F.when(dfn, 1).otherwise(0)).cast("long").alias("def_poss"),
        F.sum(F.when(dfn, F.col("possession_points"))).cast("long").alias("def_points"),
        F.sum(F.when(dfn, F.col("play_length"))).cast("long").alias("def_seconds"),
    )

    def rate(num: str, den: str) -> F.Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")

    return agg.select(
        "team",
        "off_poss",
        "off_points",
        "off_seconds",
        rate("off_points", "off_poss").alias("off_ppp"),
        rate("off_seconds", "off_poss").alias("off_spp"),
        "def_poss",
        "def_points",
        "def_seconds",
        rate("def_points", "def_poss").alias("def_ppp"),
        rate("def_seconds", "def_poss").alias("def_spp"),
    )


def repeated_loads(plays: DataFrame) -> DataFrame:
    """Per game: rows, distinct rows and the most copies of one row.

    Only games that hold copies have their rows compared in every column. That
    aggregate groups by all of them, so copies are combined map-side and a
    heavily repeated game spreads over the whole shuffle.
    """
    once, repeated = runs.split_by_copies(plays.select(*PLAY_COLUMNS), PLAY_COLUMNS)
    rows = F.count(F.lit(1)).cast("long")
    single = once.groupBy("game_id").agg(rows.alias("total_rows"), rows.alias("distinct_rows"), F.lit(1).cast("long").alias("max_copies"))
    copies = runs.collapse_copies(repeated, PLAY_COLUMNS).groupBy("game_id").agg(
        F.sum(runs.COPIES).cast("long").alias("total_rows"),
        rows.alias("distinct_rows"),
        F.max(runs.COPIES).cast("long").alias("max_copies"),
    )
    return single.unionByName(copies)


def play_type_counts(plays: DataFrame) -> DataFrame:
    """Turnovers and fouls per game and acting team, repeats counted."""
    typed = plays.select(
        "game_id", PL.resolved_action_team().alias("team"), T.play_type(T.lowered()).alias("play_type")
    )
    return (
        typed.filter(F.col("play_type").isNotNull())
        .groupBy("game_id", "team", "play_type")
        .agg(F.count(F.lit(1)).cast("long").alias("plays"))
    )


def credited_rebounds(plays: DataFrame) -> DataFrame:
    """One row per rebound credited to a player: game_id, team, player, and o or d as 1."""
    ld = T.lowered()
    rebounds = plays.filter(ld.contains("rebound")).select(
        "game_id",
        "description",
        PL.resolved_action_team().alias("team"),
        T.flag(ld, ["offensive rebound"]).alias("offensive_rebound"),
        T.flag(ld, ["defensive rebound"]).alias("defensive_rebound"),
    )
    named = rebounds.select("game_id", "team", *PL.rebounder_columns())
    roles = F.array(
        F.struct(F.col("offensive_rebound_player").alias("player"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(F.col("defensive_rebound_player").alias("player"), F.lit(0).alias("o"), F.lit(1).alias("d")),
    )
    return named.select("game_id", "team", F.inline(roles)).filter(F.col("player") != "")


def rebounds_by_player(plays: DataFrame) -> DataFrame:
    """Offensive and defensive rebounds per rebounder and team across the play table."""
    return credited_rebounds(plays).groupBy("team", "player").agg(
        F.sum("o").cast("long").alias("offensive_rebounds"), F.sum("d").cast("long").alias("defensive_rebounds")
    )


def possession_outcome() -> F.Column:
    """How a possession ended, by first match: turnover, made field goal, free throws, missed field goal, other."""
    return (
        F.when(F.col("turnover") > 0, F.lit("turnover"))
        .when(F.col("made_shot") > 0, F.lit("made_field_goal"))
        .when(F.col("free_throw_attempt") > 0, F.lit("free_throws"))
        .when(F.col("shot_attempt") > 0, F.lit("missed_field_goal"))
        .otherwise(F.lit("other"))
    )


def possession_outcomes(poss: DataFrame) -> DataFrame:
    """Per outcome: possessions, share of all possessions, points and seconds per possession.

    Possessions with a NULL owner are left out. Seconds are start minus end
    clock; the exact median keeps one count per distinct duration, which is
    bounded by the game length.
    """
    owned = poss.filter(F.col("poss_team").isNotNull()).select(
        possession_outcome().alias("outcome"),
        "possession_points",
        (F.col("possession_start_time") - F.col("possession_end_time")).alias("seconds"),
    )
    per = owned.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("long").alias("possessions"),
        F.avg("possession_points").cast("double").alias("points_per_possession"),
        F.avg("seconds").cast("double").alias("mean_seconds"),
        F.median(F.col("seconds").cast("double")).cast("double").alias("median_seconds"),
    )
    # One row per outcome, five at most, so the share is taken over a tiny frame.
    total = F.sum("possessions").over(Window.partitionBy(F.lit(0)))
    return per.select(
        "outcome",
        "possessions",
        (F.col("possessions") / total).cast("double").alias("share"),
        "points_per_possession",
        "mean_seconds",
        "median_seconds",
    )


def outcomes_by_shot_kind(endings: DataFrame) -> DataFrame:
    """Per outcome of ``possession_endings``: possessions, their share of all, points and seconds.

    Possessions without an owner are left out. The exact median keeps a count
    per distinct number of seconds.
    """
    owned = endings.filter(F.col("poss_team").isNotNull())
    per = owned.groupBy("outcome").agg(
        F.count("*").alias("possessions"),
        F.sum("possession_points").cast("long").alias("points"),
        F.avg("play_length").alias("mean_seconds"),
        F.median(F.col("play_length").cast("double")).alias("median_seconds"),
    )
    # One row per outcome, eleven at most.
    total = F.sum("possessions").over(Window.partitionBy(F.lit(0)))
    return per.select(
        "outcome", "possessions", (F.col("possessions") / total).alias("share"), "points", "mean_seconds", "median_seconds"
    )


def rebound_rates(poss: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game and team, offensive rebounds per missed field goal, beside the rebounds credited to players.

    The rate can exceed one, because missed free throws are rebounded too. It
    is NULL without a missed field goal. Possessions drop some plays and count
    split ones twice, so the two rebound counts may differ; where they are far
    apart, a game's feed deserves a look.
    """
    owned = poss.filter(F.col("poss_team").isNotNull()).groupBy("game_id", F.col("poss_team").alias("team"))
    totals = owned.agg(
        F.coalesce(F.sum("offensive_rebound"), F.lit(0)).cast("long").alias("offensive_rebounds"),
        F.coalesce(F.sum("shot_attempt") - F.sum("made_shot"), F.lit(0)).cast("long").alias("missed_field_goals"),
    )
    credited = credited_rebounds(plays).groupBy("game_id", "team").agg(F.sum("o").alias("credited"))
    missed = F.col("missed_field_goals")
    return totals.join(credited, ["game_id", "team"], "left").select(
        "game_id",
        "team",
        "offensive_rebounds",
        "missed_field_goals",
        F.when(missed != 0, F.col("offensive_rebounds") / missed).cast("double").alias("rebound_rate"),
        F.coalesce("credited", F.lit(0)).cast("long").alias("player_rebounds"),
    )


# A play's copies agree in these columns; other columns may differ between two loads of a game.
BOX_SCORE_COLUMNS = [
    "game_id",
    "play_id",
    "home",
    "away",
    "description",
    "action_team",
    "shooter",
    "assist",
    "shot_outcome",
    "three_pt",
    "free_throw",
]


def _player_name(name: F.Column) -> F.Column:
    """Lower-cased, without outer white space, and with single spaces inside; NULL if nothing is left."""
    clean = F.regexp_replace(F.regexp_replace(F.lower(name), r"\s+", " "), "^ | $", "")
    return F.when(clean != "", clean)


def player_box_scores(plays: DataFrame) -> DataFrame:
    """Per game, team and player: points, shots made and tried, assists and rebounds.

    Plays count once however often a game was loaded. Only games that hold
    copies pay for that: their distinct plays are an aggregate over all the
    columns that matter, so copies are combined before the shuffle and a game's
    plays spread over all tasks. Each play then gives one row per player that it
    names.
    """
    ld = T.lowered()
    once, repeated = runs.split_by_copies(plays.select(*BOX_SCORE_COLUMNS), BOX_SCORE_COLUMNS)
    distinct = once.unionByName(repeated.distinct())
    named = distinct.select(
        "*",
        PL.resolved_action_team().alias("team"),
        T.flag(ld, ["offensive rebound"]).alias("offensive_rebound"),
        T.flag(ld, ["defensive rebound"]).alias("defensive_rebound"),
    ).select("*", *PL.rebounder_columns())
    free, three = F.coalesce("free_throw", F.lit(False)), F.coalesce("three_pt", F.lit(False))
    made = F.coalesce(F.col("shot_outcome") == "made", F.lit(False))
    counts = {
        "field_goals_made": ("shooter", ~free & made),
        "field_goal_attempts": ("shooter", ~free),
        "three_points_made": ("shooter", ~free & three & made),
        "three_point_attempts": ("shooter", ~free & three),
        "free_throws_made": ("shooter", free & made),
        "free_throw_attempts": ("shooter", free),
        "assists": ("assist", F.lit(True)),
        "offensive_rebounds": ("offensive_rebound_player", F.lit(True)),
        "defensive_rebounds": ("defensive_rebound_player", F.lit(True)),
    }
    roles = [
        F.struct(
            _player_name(F.col(role)).alias("player"),
            *[(condition & F.lit(role == whose)).cast("int").alias(name) for name, (whose, condition) in counts.items()],
        )
        for role in ("shooter", "assist", "offensive_rebound_player", "defensive_rebound_player")
    ]
    credits = named.select("game_id", "team", F.inline(F.array(*roles))).filter(F.col("player").isNotNull())
    totals = credits.groupBy("game_id", "team", "player").agg(*[F.sum(name).cast("long").alias(name) for name in counts])
    points = F.col("free_throws_made") + 2 * F.col("field_goals_made") + F.col("three_points_made")
    return totals.select("game_id", "team", "player", points.cast("long").alias("points"), *counts)
