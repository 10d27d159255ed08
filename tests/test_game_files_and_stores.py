"""Game files, play and possession stores, worklists and the stream.

Landing folders are built in fresh temporary folders from small made-up games
written with PyArrow, including drifted, empty, truncated and stray files.
"""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.feather as feather
import pytest
from pyspark.sql import functions as F
from courtside.plans import refresh as RF
from courtside.session import is_local_master


def game_table(gid, n=6, home="H", away="A", date="2024-01-06", score_type=pa.int32(), drop=()):
    """A made-up game: alternating makes so that it validates."""
    hs, as_ = 0, 0
    recs = []
    for pid in range(1, n + 1):
        side = "home" if pid % 2 else "away"
        desc = "Pat Doe made Layup." if pid < n else "End of Game"
        if pid < n:
            if side == "home":
                hs += 2
            else:
                as_ += 2
        recs.append(
            dict(
                game_id=gid, date=dt.date.fromisoformat(date), home=home, away=away, play_id=pid, half=1,
                secs_remaining=2400 - pid * 10 if pid < n else 0, description=desc,
                action_team=side if pid < n else None, home_score=hs, away_score=as_, play_length=10,
            )
        )
    cols = {k: [r[k] for r in recs] for k in recs[0]}
    table = pa.table(cols)
    table = table.set_column(table.column_names.index("home_score"), "home_score", table.column("home_score").cast(score_type))
    table = table.set_column(table.column_names.index("away_score"), "away_score", table.column("away_score").cast(score_type))
    for c in drop:
        table = table.drop_columns([c])
    return table


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    day1, day2 = os.path.join(root, "c00", "2024-01-07"), os.path.join(root, "c00", "2024-01-08")
    os.makedirs(day1)
    os.makedirs(day2)
    feather.write_feather(game_table(1), os.path.join(day1, "pbp_1.arrow"))
    feather.write_feather(game_table(2, drop=("description",)), os.path.join(day1, "pbp_2.arrow"), compression="uncompressed")
    feather.write_feather(game_table(3, score_type=pa.float64()), os.path.join(day1, "pbp_3.arrow"), compression="lz4")
    feather.write_feather(game_table(4, n=4), os.path.join(day1, "pbp_4.arrow"))
    feather.write_feather(game_table(4, n=8), os.path.join(day2, "pbp_4.arrow"))
    open(os.path.join(day1, "pbp_5.arrow"), "wb").close()
    with open(os.path.join(day1, "pbp_6.arrow"), "wb") as fh:
        fh.write(b"ARROW1\x00\x00truncated")
    with open(os.path.join(day1, "fetch_log_1.txt"), "w") as fh:
        fh.write("made up log line\n")
    old = time.time() - 86400
    for name in os.listdir(day1):
        os.utime(os.path.join(day1, name), (old, old))
    return root


def files_table(spark, root):
    """The landing folder as a file table, zero-byte files included."""
    rows = []
    for dirpath, _, names in os.walk(root):
        for name in names:
            full = os.path.join(dirpath, name)
            with open(full, "rb") as fh:
                content = fh.read()
            stamp = dt.datetime.fromtimestamp(os.path.getmtime(full), dt.timezone.utc).replace(tzinfo=None)
            rows.append((f"file:{full}", stamp, len(content), bytearray(content)))
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_unusable_delivery_leaves_the_stored_game(spark):
    root = tempfile.mkdtemp(prefix="broken-")
    feather.write_feather(game_table(8), os.path.join(root, "pbp_8.arrow"))
    target = os.path.join(root, "store")
    assert RF.load_games(files_table(spark, root), target).count() == 6
    with open(os.path.join(root, "pbp_8.arrow"), "wb") as fh:
        fh.write(b"ARROW1 cut short")
    files = files_table(spark, root).filter(F.col("path").endswith("pbp_8.arrow"))
    assert RF.load_games(files, target, quarantine_path=os.path.join(root, "quarantine")).count() == 6
    assert [r.reason for r in spark.read.parquet(os.path.join(root, "quarantine")).collect()] == ["unreadable"]


def test_cluster_needs_a_shared_folder():
    assert is_local_master("local[4]") and is_local_master("local")
    assert not is_local_master("local-cluster[2,1,1024]") and not is_local_master("spark://host:7077")
