"""Histograms and Gaussian kernel density estimates of a numeric column.

Each works on the whole sample or, with ``by``, on every group's own sample.
The range, count and spread of the samples are a table with one row per group
that is joined to the values, so no number of groups reaches the driver. Rows
with a NULL group key belong to no sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Past this many bandwidths a normal kernel underflows to exactly 0.0 in
# double precision (exp(-x*x/2) < 5e-324), so the band below drops nothing.
KERNEL_REACH = 39.0

_WHOLE = "_sample"


def _samples(df: DataFrame, col: str, by: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """The numbers in ``col`` as v, a row of facts per sample, and the columns that tell samples apart."""
    v = F.col(col).cast("double")
    keys = list(by) or [_WHOLE]
    marks = [F.col(k) for k in by] or [F.lit(0).alias(_WHOLE)]
    values = df.select(*marks, v.alias("v")).filter(v.isNotNull() & ~F.isnan(v))
    facts = values.groupBy(*keys).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd")
    )
    # Without groups that is a single row.
    return values, facts if by else F.broadcast(facts), keys


def histogram(df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bin counts between a sample's least and greatest value, empty bins included."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values, facts, keys = _samples(df, col, by)
    flat = F.when(F.col("lo") == F.col("hi"), F.lit(0.5)).otherwise(F.lit(0.0))
    ranges = facts.select(*keys, (F.col("lo") - flat).alias("lo"), (F.col("hi") + flat).alias("hi"))
    span = F.col("hi") - F.col("lo")

    def edge(i: Column) -> Column:
        # Multiplied before it is divided, so that an edge at a whole number is exactly that number.
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i.cast("double") * span / bins)

    raw = F.floor((F.col("v") - F.col("lo")) * bins / span).cast("int")
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct rounding at the edges so that bin i is exactly [lower_i, upper_i).
    fixed = (
        F.when((F.col("_b") > 0) & (F.col("v") < edge(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins - 1) & (F.col("v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = values.join(ranges, keys).withColumn("_b", guess).select(*keys, fixed.alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return spine.join(counts, [*keys, "bin"], "left").select(
        *by,
        "bin",
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_histogram(df: DataFrame, col: str, bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Histogram scaled to area one: count / (n * width)."""
    # A sample's histogram has `bins` rows, so a frame over all of them is small.
    n = F.sum("count").over(Window.partitionBy(*(by or [F.lit(0)])))
    h = histogram(df, col, bins, by)
    return h.withColumn("density", (F.col("count") / (n * (F.col("upper") - F.col("lower")))).cast("double"))


def gaussian_kde(df: DataFrame, col: str, num_points: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian KDE on an even inclusive grid with Scott's bandwidth sd * n^(-1/5).

    Values are counted by distinct value first, which is exact. Each distinct
    value then reaches only the grid points within KERNEL_REACH bandwidths,
    enumerated as a band, so no value is paired with the whole grid. A sample of
    fewer than two values, or of equal ones, has no rows.
    """
    last = max(num_points, 1) - 1
    values, facts, keys = _samples(df, col, by)
    usable = facts.filter((F.col("n") >= 2) & (F.col("sd") > 0) & F.lit(num_points >= 1))
    grids = usable.select(
        *keys,
        "lo",
        "hi",
        "n",
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        ((F.col("hi") - F.col("lo")) / max(last, 1)).alias("step"),
    )
    by_value = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("k")).join(grids, keys)
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first_point = F.greatest(F.ceil((F.col("v") - reach - F.col("lo")) / F.col("step")), F.lit(0))
    last_point = F.least(F.floor((F.col("v") + reach - F.col("lo")) / F.col("step")), F.lit(last))
    point = F.col("point")
    x = F.col("lo") + point.cast("double") * F.col("step")
    x = F.when(point == last, F.col("hi")).otherwise(x) if last else F.col("lo")
    z = (x - F.col("v")) / F.col("h")
    band = by_value.select("*", F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))).alias("point"))
    sums = band.groupBy(*keys, "point").agg(F.sum(F.col("k") * F.exp(-0.5 * z * z)).alias("_s"))
    grid = grids.select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("point"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return grid.join(sums, [*keys, "point"], "left").select(
        *by, "point", x.alias("x"), (F.coalesce(F.col("_s"), F.lit(0.0)) / norm).cast("double").alias("density")
    )


def approximate_distribution(
    df: DataFrame, col: str, bins: int = 30, num_points: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """The density histogram (at bin midpoints) beside the KDE of the same sample."""
    hist = density_histogram(df, col, bins, by).select(
        *by,
        F.lit("histogram").alias("series"),
        F.col("bin").alias("idx"),
        ((F.col("lower") + F.col("upper")) / 2).alias("x"),
        "density",
    )
    kde = gaussian_kde(df, col, num_points, by).select(
        *by, F.lit("kde").alias("series"), F.col("point").alias("idx"), "x", "density"
    )
    return hist.unionByName(kde)
