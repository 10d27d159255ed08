"""Shared helpers: building play frames from text and comparing results as bags."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from courtside.schema import PLAY_COLUMNS, PLAY_SCHEMA

INT_COLUMNS = {"play_id", "half", "secs_remaining", "secs_remaining_absolute", "home_score", "away_score", "play_length"}


def plays_from_csv(spark, text: str, date="2024-01-06", home="H", away="A"):
    """A plays frame from CSV text; an empty field is NULL, absent columns are NULL."""
    reader = csv.DictReader(io.StringIO(text.strip()))
    rows = []
    for rec in reader:
        row = {c: None for c in PLAY_COLUMNS}
        row.update({"date": dt.date.fromisoformat(date), "home": home, "away": away})
        for k, v in rec.items():
            if v == "":
                row[k] = None
            elif k == "game_id":
                row[k] = int(v)
            elif k in INT_COLUMNS:
                row[k] = int(v)
            elif k == "date":
                row[k] = dt.date.fromisoformat(v)
            else:
                row[k] = v
        rows.append(tuple(row[c] for c in PLAY_COLUMNS))
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(actual_rows, expected_rows):
    a, b = bag(actual_rows), bag(expected_rows)
    assert a == b, f"only actual: {list((a - b).items())[:5]}; only expected: {list((b - a).items())[:5]}"


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in ("plays", "schedule", "landed_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def duck_over(spark_df):
    """A DuckDB connection with the frame registered as the plays view."""
    import duckdb

    con = duckdb.connect()
    arrow = spark_df.toArrow()
    con.register("plays_arrow", arrow)
    con.execute("CREATE VIEW plays AS SELECT * FROM plays_arrow")
    return con


def col_values(df, col):
    return [r[0] for r in df.select(F.col(col)).collect()]
