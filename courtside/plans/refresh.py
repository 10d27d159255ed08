"""The daily refresh: which games still need loading, and loading them.

A game is done when the validated possessions reach the final buzzer.
Scheduled games since the season start that are not done form the worklist;
the newest landed file of each listed game is loaded into the play table,
replacing that game's rows, so running the refresh again is harmless.
Nothing here reads the wall clock: ``as_of`` is always passed in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import possessions as PO
from courtside.schema import PLAY_COLUMNS, POSSESSION_COLUMNS
from courtside.session import WorkTables
from courtside.sources import game_files as GF
from courtside.sources import tables as TB

SEASON_START = "2023-10-01"


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start=SEASON_START, as_of=None) -> DataFrame:
    """Every date d with start <= d < as_of; no rows when as_of <= start."""
    begin, end = _date(start), _date(as_of)
    days = max((end - begin).days, 0)
    return spark.range(days).select(F.date_add(F.lit(begin), F.col("id").cast("int")).alias("date"))


def scheduled_games(schedule: DataFrame, start=SEASON_START, as_of=None) -> DataFrame:
    """Distinct game ids listed on some date in [start, as_of).

    A range predicate on the listed date, pushed to the scan; the same set as
    joining the date spine.
    """
    begin, end = _date(start), _date(as_of)
    in_range = (F.col("date") >= F.lit(begin)) & (F.col("date") < F.lit(end))
    return schedule.filter(in_range).select("game_id").distinct()


def team_games(schedule: DataFrame, teams: Sequence[str], season: str) -> DataFrame:
    """Distinct game ids of a season in which any of the teams plays at home or away."""
    names = list(teams)
    chosen = (F.col("season") == F.lit(season)) & (F.col("home").isin(names) | F.col("away").isin(names))
    return schedule.filter(chosen).select("game_id").distinct()


def select_games(plays: DataFrame, worklist: DataFrame) -> DataFrame:
    """Every play of the listed games; duplicate ids do not duplicate rows."""
    ids = worklist.select("game_id").filter(F.col("game_id").isNotNull()).distinct()
    return plays.join(ids, "game_id", "left_semi")


def unloaded_games(scheduled: DataFrame, completed: DataFrame) -> DataFrame:
    return scheduled.select("game_id").distinct().join(completed.select("game_id"), "game_id", "left_anti")


def unfetched_games(scheduled: DataFrame, listed: DataFrame) -> DataFrame:
    landed = listed.filter(F.col("game_id").isNotNull()).select("game_id").distinct()
    return scheduled.select("game_id").distinct().join(landed, "game_id", "left_anti")


def plan_backfill(schedule: DataFrame, plays: DataFrame, start=SEASON_START, as_of=None) -> DataFrame:
    """Scheduled games in [start, as_of) with no validated possession ending at clock 0."""
    done = PO.game_status(plays).filter(F.col("completed")).select("game_id")
    return unloaded_games(scheduled_games(schedule, start, as_of), done)


def backfill_reasons(schedule: DataFrame, plays: DataFrame, start=SEASON_START, as_of=None) -> DataFrame:
    """Why each worklist game is pending: 'not_loaded', 'rejected' or 'incomplete'.

    The possession pipeline runs once: its per-game status gives both the
    worklist and the rejections.
    """
    scheduled = scheduled_games(schedule, start, as_of)
    status = PO.game_status(plays)
    loaded = plays.select("game_id").distinct().withColumn("_loaded", F.lit(True))
    joined = scheduled.join(status, "game_id", "left").join(loaded, "game_id", "left")
    pending = joined.filter(~F.coalesce(F.col("completed"), F.lit(False)))
    reason = (
        F.when(F.col("_loaded").isNull(), F.lit("not_loaded"))
        .when(F.coalesce(F.col("rejected"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("incomplete"))
    )
    return pending.select("game_id", reason.alias("reason"))


def load_games(files: DataFrame, target: str, mode: str = "replace", quarantine_path: str | None = None) -> DataFrame:
    """Load the newest usable file of each game into the play table at target.

    replace: the stored rows of every game named by a chosen file are replaced
    by that file's rows, so loading the same folder again gives the same
    table. append: the chosen files' rows are added. Unusable files are
    written with their reason to ``quarantine_path`` when given; a game whose
    files are all unusable keeps its stored rows.
    """
    _load_newest(files, target, mode, quarantine_path)
    return TB.read_play_table(files.sparkSession, target)


def _load_newest(files: DataFrame, target: str, mode: str = "replace", quarantine_path: str | None = None) -> DataFrame:
    """Do the work of ``load_games`` and return the loaded games with their files.

    All files are opened once to learn their status, which is kept as a small
    table, and the chosen ones once more for their rows.
    """
    work = WorkTables(files.sparkSession, "load")
    status = work.save(GF.file_status(files))
    if quarantine_path:
        unusable = status.filter(F.col("reason").isNotNull()).select("path", "length", "reason")
        unusable.write.mode("overwrite").parquet(quarantine_path)
    chosen = work.save(GF.newest_usable(status))
    rows = work.save(GF.chosen_game_rows(files, chosen).select(*PLAY_COLUMNS))
    _load_rows(rows, chosen, target, mode)
    work.drop(status, rows)
    return chosen


def _load_rows(rows: DataFrame, chosen: DataFrame, target: str, mode: str = "replace") -> None:
    """Add the rows to the play table, in ``replace`` mode in place of those of the chosen games."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', got {mode!r}")
    if mode == "append":
        TB.append_plays(rows, target)
    else:
        TB.replace_games(rows, target, chosen.select("game_id"), PLAY_COLUMNS)


def load_changes(files: DataFrame, plays: DataFrame) -> DataFrame:
    """What loading each game's newest file would change in the play table, before it is loaded.

    Per game: its file, the rows in the table and in the file, how many play_ids
    the load would add, remove or change, and which columns it would leave
    without any value. Rows are compared in all columns, repeats aside.
    """
    work = WorkTables(files.sparkSession, "load-changes")
    chosen = work.save(GF.latest_game_files(files).select("game_id", "path"))
    named = chosen.select("path", F.col("game_id").alias("_game"))
    landed = GF.chosen_game_rows(files, chosen).join(named, "path").select("_game", *PLAY_COLUMNS, F.lit(1).alias("_new"))
    stored = plays.join(chosen.select("game_id"), "game_id", "left_semi")
    stored = stored.select(F.col("game_id").alias("_game"), *PLAY_COLUMNS, F.lit(0).alias("_new"))
    # Grouped by whole rows first, so a repeated game's copies are combined before the shuffle.
    rows = landed.unionByName(stored).groupBy("_game", *PLAY_COLUMNS)
    rows = rows.agg(F.sum("_new").alias("_file"), F.sum(1 - F.col("_new")).alias("_table"))
    in_file, in_table = F.col("_file") > 0, F.col("_table") > 0

    def held(side: F.Column) -> list[F.Column]:
        return [F.max(side & F.col(c).isNotNull()) for c in sorted(PLAY_COLUMNS)]

    by_play = rows.groupBy("_game", F.col("play_id").alias("_play")).agg(
        F.sum("_file").alias("_file"),
        F.sum("_table").alias("_table"),
        F.max(in_file != in_table).alias("_differs"),
        F.array(*held(in_file)).alias("_file_has"),
        F.array(*held(in_table)).alias("_table_has"),
    )
    any_of = lambda name: F.array(*(F.max(F.col(name)[i]) for i in range(len(PLAY_COLUMNS))))
    games = by_play.groupBy(F.col("_game").alias("game_id")).agg(
        F.sum("_table").alias("table_rows"),
        F.sum("_file").alias("file_rows"),
        F.count_if(~in_table).alias("plays_added"),
        F.count_if(~in_file).alias("plays_removed"),
        F.count_if(in_file & in_table & F.col("_differs")).alias("plays_changed"),
        any_of("_file_has").alias("_file_has"),
        any_of("_table_has").alias("_table_has"),
    )
    erased = F.array(*(F.when(F.col("_table_has")[i] & ~F.col("_file_has")[i], F.lit(c)) for i, c in enumerate(sorted(PLAY_COLUMNS))))
    counts = ["table_rows", "file_rows", "plays_added", "plays_removed", "plays_changed"]
    return chosen.join(games, "game_id", "left").select(
        "game_id",
        "path",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce(F.array_compact(erased), F.array().cast("array<string>")).alias("erased_columns"),
    )


REPEATED_PLAYS = "repeated_plays.csv"
STATUS_FOLDER = "status"


def compact_play_table(spark: SparkSession, target: str, worklist_dir: str) -> DataFrame:
    """Drop repeated rows from the play table at target, and list the games whose loads disagree.

    Loads that append add every play of a game once more, which doubles summed
    seconds and event counts. Rows that are equal in all columns are reduced to
    one. Where a play_id still occurs more than once, two loads of the game
    differ, and nothing tells which is newer: both stay, and the game goes on
    the worklist ``REPEATED_PLAYS`` to be fetched again.
    """
    clean = TB.drop_repeated_rows(spark, target)
    repeated = clean.groupBy("game_id", "play_id").count().filter("count > 1")
    TB.write_worklist(repeated, worklist_dir, fixed_name=REPEATED_PLAYS)
    return clean


def daily_refresh(
    schedule: DataFrame,
    files: DataFrame,
    target: str,
    as_of,
    worklist_dir: str,
    game_file_dir: str,
    start=SEASON_START,
) -> DataFrame:
    """One day's refresh: plan the worklist, stage the listed games' files, load them.

    The worklist is planned from the play table before the load and written
    as a CSV. The newest usable landed file of each listed game is copied to
    ``game_file_dir`` as one clean file per game; its folder ``status`` gets a row
    per such game with game_id, path, rows and error. Then those games' rows in
    the play table are replaced. A file without plays leaves its game without
    rows, and one whose rows name another game adds them there; both are to be
    seen in the status rows and keep no other game from loading. A failed step
    raises before anything is loaded.
    """
    spark = files.sparkSession
    plays = TB.read_play_table(spark, target)
    path = TB.write_worklist(plan_backfill(schedule, plays, start, as_of), worklist_dir, as_of=as_of)
    listed = TB.read_worklist(spark, path).filter(F.col("game_id").isNotNull()).distinct()
    feed = files.withColumn("_gid", GF._named_game_id()).join(listed.withColumnRenamed("game_id", "_gid"), "_gid", "left_semi").drop("_gid")
    work = WorkTables(spark, "refresh")
    chosen = work.save(GF.latest_game_files(feed))
    named = chosen.select("path", F.col("game_id").alias("named_id"))
    rows = work.save(GF.chosen_game_rows(feed, chosen).join(named, "path").select(*PLAY_COLUMNS, "named_id"))
    written = GF.write_game_files(rows, game_file_dir, named_by="named_id")
    status = chosen.select("game_id", "path").join(written, "game_id", "left")
    status = status.withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))
    status.write.mode("overwrite").parquet(f"{game_file_dir.rstrip('/')}/{STATUS_FOLDER}")
    failed = written.filter(F.col("error").isNotNull()).first()
    if failed:
        raise RuntimeError(f"writing game file for game {failed['game_id']} failed: {failed['error']}")
    _load_rows(rows.select(*PLAY_COLUMNS), chosen, target)
    work.drop(chosen, rows)
    return TB.read_play_table(spark, target)


def refresh_possession_table(files: DataFrame, plays_target: str, store: str) -> DataFrame:
    """Load new files, then recompute and replace the stored possessions of the games they name.

    Games that became invalid, or that have no possessions any more, lose
    their stored rows; other games and dates are not touched.
    """
    spark = files.sparkSession
    refresh_possessions(spark, _load_newest(files, plays_target), plays_target, store)
    return TB.read_possession_store(spark, store)


def refresh_possessions(spark: SparkSession, touched: DataFrame, plays_target: str, store: str) -> None:
    """Replace the stored possessions of the touched games by those of their stored plays."""
    work = WorkTables(spark, "possessions")
    # Saved, since the replacement reads them for their dates first.
    fresh = work.save(PO.possessions(TB.read_games(spark, plays_target, touched)))
    TB.replace_games(fresh, store, touched, POSSESSION_COLUMNS)
    work.drop(fresh)


def build_possession_store(plays: DataFrame, store: str) -> DataFrame:
    """Write possessions over plays as a date-partitioned store."""
    PO.possessions(plays).hint("rebalance", TB.PARTITION_COLUMN).write.mode("overwrite").partitionBy(TB.PARTITION_COLUMN).parquet(store)
    return TB.read_possession_store(plays.sparkSession, store)
