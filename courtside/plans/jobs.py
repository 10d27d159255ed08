"""Jobs over a data folder holding the ``plays``, ``schedule`` and ``landed_files`` tables.

Each job takes a SparkSession and the folder, reads the tables it needs as
Parquet and returns a lazy DataFrame (a few first run one-row aggregates to
fix a parameter from the data). Parameters that a caller would choose are
keyword arguments with the defaults documented on each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import distributions as DI
from courtside.operators import forecasts as FO
from courtside.operators import games as GM
from courtside.operators import modelling as MO
from courtside.operators import ordering as OR
from courtside.operators import plays as PL
from courtside.operators import possessions as PO
from courtside.operators import ratings as RA
from courtside.operators import segmentation as SG
from courtside.plans import refresh as RF
from courtside.session import table, work_dir
from courtside.sources import game_files as GF
from courtside.sources import tables as TB


def plays_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "plays")


def schedule_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "schedule")


def landed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "landed_files")


def default_as_of(spark: SparkSession, data_dir: str) -> dt.date:
    """The day after the last listed date, so the range covers the whole schedule."""
    last = schedule_of(spark, data_dir).agg(F.max("date")).first()[0]
    return (last or dt.date.fromisoformat(RF.SEASON_START)) + dt.timedelta(days=1)


# Possession pipeline -------------------------------------------------------


def possessions(spark, data_dir, validate="home"):
    """Validated possessions of every game in the play table."""
    return PO.possessions(plays_of(spark, data_dir), validate=validate)


def repair_opening_length(spark, data_dir):
    return PL.repair_opening_length(plays_of(spark, data_dir))


def sequence_plays(spark, data_dir):
    return PO.sequence_plays(plays_of(spark, data_dir))


def flag_events(spark, data_dir):
    return PL.flag_events(plays_of(spark, data_dir))


def infer_owner(spark, data_dir):
    return PL.infer_owner(plays_of(spark, data_dir))


def repair_period_end_scores(spark, data_dir):
    return PO.repair_period_end_scores(plays_of(spark, data_dir))


def repair_opening_score(spark, data_dir):
    return PO.repair_opening_score(plays_of(spark, data_dir))


def score_deltas(spark, data_dir):
    return PO.score_deltas(plays_of(spark, data_dir))


def keep_live_plays(spark, data_dir):
    return PO.keep_live_plays(plays_of(spark, data_dir))


def scoring_plays(spark, data_dir):
    return PO.scoring_plays(plays_of(spark, data_dir))


def non_scoring_plays(spark, data_dir):
    return PO.non_scoring_plays(plays_of(spark, data_dir))


def split_scoring(spark, data_dir):
    return PO.split_scoring(plays_of(spark, data_dir))


def resolve_owner(spark, data_dir):
    return PO.resolve_owner(plays_of(spark, data_dir))


def label_sides(spark, data_dir):
    return PO.label_sides(plays_of(spark, data_dir))


def number_possessions(spark, data_dir):
    return PO.number_possessions(plays_of(spark, data_dir))


def starting_clock(spark, data_dir):
    return PO.starting_clock(plays_of(spark, data_dir))


def aggregate_possessions(spark, data_dir):
    return PO.aggregate_possessions(plays_of(spark, data_dir))


def audit_games(spark, data_dir):
    """Per game: points credited to each side beside its highest recorded score."""
    return PO.audit_from_plays(plays_of(spark, data_dir)).select(*PO.AUDIT_COLUMNS)


def invalid_games(spark, data_dir, validate="home"):
    audit = PO.audit_from_plays(plays_of(spark, data_dir))
    return audit.filter(PO.invalid_condition(validate)).select(*PO.AUDIT_COLUMNS)


def drop_invalid_games(spark, data_dir, validate="home"):
    """aggregate_possessions minus every game listed by invalid_games, matched by game_id."""
    plays = plays_of(spark, data_dir)
    return PO.drop_invalid_games(PO.aggregate_possessions(plays), invalid_games(spark, data_dir, validate))


def running_scores(spark, data_dir):
    return PO.running_scores(plays_of(spark, data_dir))


def publish_possession_view(spark, data_dir, name="possession_vw"):
    """Register the validated possessions for SQL and select everything from the name."""
    TB.register_views(plays_of(spark, data_dir), name)
    return spark.sql(f"SELECT * FROM {name}")


# Games, teams and profiles --------------------------------------------------


def completed_games(spark, data_dir):
    return GM.completed_games(possessions(spark, data_dir))


def game_summary(spark, data_dir):
    return GM.game_summary(possessions(spark, data_dir))


def game_results(spark, data_dir):
    return GM.game_results(plays_of(spark, data_dir))


def home_advantage(spark, data_dir):
    return GM.home_advantage(game_results(spark, data_dir))


def home_advantage_median(spark, data_dir):
    return GM.home_advantage_median(game_results(spark, data_dir))


def count_games(spark, data_dir):
    return GM.count_games(plays_of(spark, data_dir))


def profile_plays(spark, data_dir):
    return GM.profile(plays_of(spark, data_dir))


def team_index(spark, data_dir, sides="both"):
    return GM.team_index(game_summary(spark, data_dir), sides)


def order_results(spark, data_dir):
    return OR.order_results(game_results(spark, data_dir))


def team_possession_efficiency(spark, data_dir):
    return GM.team_possession_efficiency(possessions(spark, data_dir))


def team_tempo(spark, data_dir):
    """Pace and scoring of every team per season."""
    plays = plays_of(spark, data_dir)
    return GM.team_tempo(PO.possessions(plays), plays, schedule_of(spark, data_dir))


def repeated_loads(spark, data_dir):
    return GM.repeated_loads(plays_of(spark, data_dir))


def play_type_counts(spark, data_dir):
    return GM.play_type_counts(plays_of(spark, data_dir))


def rebounds_by_player(spark, data_dir):
    return GM.rebounds_by_player(plays_of(spark, data_dir))


def fill_scores(spark, data_dir, cols=("home_score",)):
    return PL.fill_scores(game_results(spark, data_dir), cols)


# Distributions ----------------------------------------------------------------


def score_histogram(spark, data_dir, bins=10, col="home_score"):
    return DI.histogram(game_results(spark, data_dir), col, bins)


def density_histogram(spark, data_dir, bins=30, col="home_score"):
    return DI.density_histogram(game_results(spark, data_dir), col, bins)


def _score_sample(spark, data_dir, col):
    """Final home scores with missing ones as zero; of any other column the values that there are."""
    return fill_scores(spark, data_dir) if col == "home_score" else game_results(spark, data_dir)


def score_kde(spark, data_dir, num_points=1000, col="home_score"):
    return DI.gaussian_kde(_score_sample(spark, data_dir, col), col, num_points)


def approximate_distribution(spark, data_dir, bins=30, num_points=1000, col="home_score"):
    return DI.approximate_distribution(_score_sample(spark, data_dir, col), col, bins, num_points)


def season_score_distributions(spark, data_dir, bins=30, num_points=1000):
    """Each season's final home scores as a density histogram and a kernel density."""
    seasons = GM.game_seasons(schedule_of(spark, data_dir))
    sample = fill_scores(spark, data_dir).join(seasons, "game_id")
    return DI.approximate_distribution(sample, "home_score", bins, num_points, by=["season"])


# Text and play views --------------------------------------------------------


def flag_paint_attempts(spark, data_dir, keywords=("layup", "dunk")):
    return PL.flag_paint_attempts(plays_of(spark, data_dir), keywords)


def search_plays(spark, data_dir, phrase="offensive rebound"):
    return PL.search_plays(plays_of(spark, data_dir), phrase)


def busiest_game(spark: SparkSession, data_dir: str) -> int:
    """The game with the most rows; the default game to inspect."""
    top = plays_of(spark, data_dir).groupBy("game_id").count().orderBy(F.desc("count"), "game_id").first()
    return int(top["game_id"])


def game_timeline(spark, data_dir, game_id=None, order="play_id"):
    gid = busiest_game(spark, data_dir) if game_id is None else game_id
    return OR.game_timeline(plays_of(spark, data_dir), gid, order)


def order_plays(spark, data_dir, by="date_clock"):
    return OR.order_plays(plays_of(spark, data_dir), by)


def preview_plays(spark, data_dir, n=5):
    return OR.preview_plays(plays_of(spark, data_dir), n)


def flag_rebounds(spark, data_dir):
    return PL.flag_rebounds(plays_of(spark, data_dir))


def extract_rebounders(spark, data_dir):
    return PL.extract_rebounders(plays_of(spark, data_dir))


def classify_play_type(spark, data_dir):
    return PL.classify_play_type(plays_of(spark, data_dir))


def play_details(spark, data_dir):
    return PL.play_details(plays_of(spark, data_dir))


def drop_secondary_events(spark, data_dir):
    return SG.drop_secondary_events(PL.play_details(plays_of(spark, data_dir)))


def sequence_by_clock(spark, data_dir):
    return SG.sequence_by_clock(plays_of(spark, data_dir))


def play_clock(spark, data_dir):
    return SG.play_clock(plays_of(spark, data_dir))


def keep_timed_plays(spark, data_dir):
    return SG.keep_timed_plays(plays_of(spark, data_dir))


def mark_possession_ends(spark, data_dir, team_col="action_team"):
    return SG.clock_possessions(plays_of(spark, data_dir), team_col)


def clock_possessions(spark, data_dir):
    return SG.clock_possessions(plays_of(spark, data_dir))


def number_feed_possessions(spark, data_dir):
    return SG.number_feed_possessions(plays_of(spark, data_dir))


def annotate_rebounds(spark, data_dir):
    return SG.annotate_rebounds(plays_of(spark, data_dir))


# Schedule, worklist and landed files -----------------------------------------


def scheduled_games(spark, data_dir, start=RF.SEASON_START, as_of=None):
    as_of = as_of or default_as_of(spark, data_dir)
    return RF.scheduled_games(schedule_of(spark, data_dir), start, as_of)


def opening_matchup(spark: SparkSession, data_dir: str, season: str) -> list[str]:
    """Both teams of the season's first listed game with two named teams."""
    first = (
        schedule_of(spark, data_dir)
        .filter((F.col("season") == season) & F.col("home").isNotNull() & F.col("away").isNotNull())
        .orderBy("date", "game_id")
        .first()
    )
    return [] if first is None else [first["home"], first["away"]]


def team_games(spark, data_dir, teams=None, season="2023-24"):
    teams = opening_matchup(spark, data_dir, season) if teams is None else teams
    return RF.team_games(schedule_of(spark, data_dir), teams, season)


def plan_backfill(spark, data_dir, start=RF.SEASON_START, as_of=None, directory=None):
    """The worklist, as read back from the dated CSV that this writes to ``directory``."""
    as_of = as_of or default_as_of(spark, data_dir)
    games = _worklist(spark, data_dir, start, as_of)
    return TB.read_worklist(spark, TB.write_worklist(games, directory or work_dir(spark, "worklists"), as_of=as_of))


def _worklist(spark, data_dir, start, as_of):
    as_of = as_of or default_as_of(spark, data_dir)
    return RF.plan_backfill(schedule_of(spark, data_dir), plays_of(spark, data_dir), start, as_of)


def unloaded_games(spark, data_dir, start=RF.SEASON_START, as_of=None):
    as_of = as_of or default_as_of(spark, data_dir)
    scheduled = RF.scheduled_games(schedule_of(spark, data_dir), start, as_of)
    return RF.unloaded_games(scheduled, completed_games(spark, data_dir))


def worklist_size(spark, data_dir, start=RF.SEASON_START, as_of=None):
    return GM.count_games(_worklist(spark, data_dir, start, as_of))


def backfill_reasons(spark, data_dir, start=RF.SEASON_START, as_of=None):
    as_of = as_of or default_as_of(spark, data_dir)
    return RF.backfill_reasons(schedule_of(spark, data_dir), plays_of(spark, data_dir), start, as_of)


def select_games(spark, data_dir, start=RF.SEASON_START, as_of=None):
    """Plays of the games on the backfill worklist."""
    return RF.select_games(plays_of(spark, data_dir), _worklist(spark, data_dir, start, as_of))


def list_game_files(spark, data_dir):
    return GF.list_game_files(landed_of(spark, data_dir))


def unfetched_games(spark, data_dir, start=RF.SEASON_START, as_of=None):
    as_of = as_of or default_as_of(spark, data_dir)
    scheduled = RF.scheduled_games(schedule_of(spark, data_dir), start, as_of)
    return RF.unfetched_games(scheduled, list_game_files(spark, data_dir))


def latest_game_files(spark, data_dir):
    return GF.latest_game_files(landed_of(spark, data_dir))


def quarantine_game_files(spark, data_dir):
    return GF.quarantine_game_files(landed_of(spark, data_dir))


def read_game_files(spark, data_dir, unusable_path=None):
    """Every play of the usable files; the others are reported at ``unusable_path``, by default in the shared folder."""
    return GF.read_game_files(landed_of(spark, data_dir), unusable_path or work_dir(spark, "unusable-files"))


def combine_games(spark, data_dir):
    return GF.combine_games(landed_of(spark, data_dir))


def read_play_table(spark, data_dir, date_from=None, date_to=None):
    path = f"{data_dir.rstrip('/')}/plays.parquet"
    return TB.read_play_table(spark, path, date_from, date_to)


def possession_outcomes(spark, data_dir):
    """How validated possessions end, and how long each kind takes."""
    return GM.possession_outcomes(possessions(spark, data_dir))


def outcomes_by_shot_kind(spark, data_dir):
    """How possessions end, by shot kind made or missed, turnover or timeout."""
    return GM.outcomes_by_shot_kind(PO.possession_endings(plays_of(spark, data_dir)))


def adjusted_efficiency(spark, data_dir, penalty=RA.PENALTY):
    """Team ratings per season, adjusted for the strength of the opponents."""
    return RA.adjusted_efficiency(possessions(spark, data_dir), schedule_of(spark, data_dir), penalty)


def player_box_scores(spark, data_dir):
    return GM.player_box_scores(plays_of(spark, data_dir))


def game_flow(spark, data_dir):
    return PO.game_flow(plays_of(spark, data_dir))


def rebound_rates(spark, data_dir):
    return GM.rebound_rates(possessions(spark, data_dir), plays_of(spark, data_dir))


def explain_rejections(spark, data_dir):
    """Where the possession points of rejected games part from their home scores."""
    return PO.explain_rejections(plays_of(spark, data_dir))


def load_changes(spark, data_dir):
    """What loading the newest landed files would change in the play table."""
    return RF.load_changes(landed_of(spark, data_dir), plays_of(spark, data_dir))


def pregame_features(spark, data_dir):
    """Both teams' season before every scheduled game, with its lines and result."""
    plays = plays_of(spark, data_dir)
    return MO.pregame_features(PO.possessions(plays), plays, schedule_of(spark, data_dir))


def win_probability(spark, data_dir):
    """The home side's chance to win at the end of every possession."""
    return MO.win_probability(possessions(spark, data_dir))


def forecast_games(spark, data_dir, as_of=FO.AS_OF):
    """Expected scores of the games listed from ``as_of`` on, from all possessions before it."""
    return FO.forecast_games(possessions(spark, data_dir), schedule_of(spark, data_dir), as_of)
