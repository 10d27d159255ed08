"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to
``max_repeats`` times. A document's virtual finish time is the number of words
its source has sent by then, divided by the source's target. Taking documents
in order of finish time until the budget is spent gives every source its
share at any point of the mix, not only at its end.

Running totals are built in two levels, over slices of the shuffled order and
within each slice, so that no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.ordering import with_position
from courtside.operators.ordering import with_position
from courtside.session import WorkTables, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLICE_BITS = 12
CELLS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, work: WorkTables, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source, source_size and the words the mix should take from it.

    ``sizes`` has source and size. Sources in order of code points, null last,
    get the ``weights`` in turn and share the words of all sources by weight.
    A target stops at ``max_repeats`` times its source's size, and what it
    leaves is shared among the others by weight until none is above.
    """
    sources = with_position(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    most = (F.lit(max_repeats) * F.col("source_size")).cast("double")
    sources = work.save(sources.select("source", "source_size", weight.cast("double").alias("weight"), most.alias("most")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    # A target is its weight times a level, which rises as sources reach their most and leave words to the others.
    level, full = 0.0, -1
    while True:
        stops = F.col("most") <= F.col("weight") * level
        sums = sources.agg(F.count_if(stops), F.sum(F.when(stops, F.col("most"))), F.sum(F.when(~stops, F.col("weight")))).first()
        if sums[0] == full or not sums[2]:
            break
        full, level = sums[0], (words - (sums[1] or 0)) / sums[2]
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _stop(copies: DataFrame, budget: int) -> float | None:
    """The finish time at which the mix is full: what finishes from then on is not taken. None if all fits.

    ``copies`` has finish and size. The stretch of time that holds the answer is
    cut into cells, and the cell that goes over the budget is cut again, until
    its rows finish at one time.
    """
    low, high = copies.agg(F.min("finish"), F.max("finish")).first()
    spent = 0
    while low is not None:
        width = (high - low) / CELLS
        cell = F.least(F.floor((F.col("finish") - low) / width), F.lit(CELLS - 1)) if width else F.lit(0)
        within = copies.filter(F.col("finish").between(low, high)).groupBy(cell.alias("cell"))
        cells = within.agg(F.sum("size").alias("words"), F.min("finish").alias("low"), F.max("finish").alias("high")).orderBy("cell").collect()
        for found in cells:
            if spent + found["words"] > budget:
                break
            spent += found["words"]
        else:
            return None
        if found["low"] == found["high"]:
            return found["low"]
        low, high = found["low"], found["high"]
    return None


def schedule_mix(sized: DataFrame, work: WorkTables, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add source_size, target and finishes to ``sized`` (source, size, draw, ...).

    ``draw`` is a row's place in the shuffle; rows that are equal in source and
    draw finish together. finishes lists the virtual finish times at which the
    mix takes the row: none, one or up to ``max_repeats``.
    """
    sliced = sized.withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("sent", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    targets = source_targets(sized, work, weights, max_repeats)
    offsets = slices.join(targets, slices["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = Window.partitionBy("source", "slice").orderBy("draw")
    placed = sliced.withColumn("inner", F.sum("size").over(within))
    same_slice = placed["source"].eqNullSafe(offsets["source"]) & (placed["slice"] == offsets["slice"])
    placed = placed.join(offsets, same_slice).drop(offsets["source"]).drop("slice")
    turns = F.array(*(F.lit(turn) for turn in range(max_repeats)))
    finish = F.transform(turns, lambda turn: (turn * F.col("source_size") + F.col("sent") + F.col("inner")) / F.col("target"))
    placed = work.save(placed.withColumn("finishes", F.when(F.col("size") > 0, finish).otherwise(F.array().cast("array<double>"))).drop("sent", "inner"))

    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    work.keep(placed)
    stop = _stop(placed.select(F.explode("finishes").alias("finish"), "size"), budget)
    if stop is None:
        return placed
    return placed.withColumn("finishes", F.filter("finishes", lambda f: f < F.lit(stop)))


def _sized(documents: DataFrame) -> DataFrame:
    """doc_id, source, size in words and a place in the shuffle that reruns agree on."""
    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id", text).alias("draw"),
    )


def mix_amounts(documents: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    ``documents`` has doc_id, text and source. Returns doc_id, size (words),
    source_size, target (of its source) and taken (words, repeats counted). A
    document without words is never taken; a null source is a source.
    """
    work = WorkTables(documents.sparkSession, "mix")
    scheduled = schedule_mix(work.save(_sized(documents)), work)
    taken = (F.size("finishes") * F.col("size")).cast("long")
    return scheduled.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row per time a document is taken, in mixing order."""
    work = WorkTables(documents.sparkSession, "mix")
    scheduled = schedule_mix(work.save(_sized(documents)), work)
    taken = scheduled.filter(F.size("finishes") > 0).groupBy("draw", "source").agg(F.first("finishes").alias("finishes"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(F.lit("mix"), "doc_id", F.col("text").cast("string")).alias("draw"))
    same = (rows["draw"] == taken["draw"]) & rows["row.source"].cast("string").eqNullSafe(taken["source"])
    ordered = rows.join(taken, same).select("row", F.explode("finishes").alias("finish"), rows["draw"])
    return ordered.repartitionByRange("finish", rows["draw"]).sortWithinPartitions("finish", "draw").select("row.*")


def document_mix(spark, data_dir: str) -> DataFrame:
    """Mixing amounts of the whole ``documents`` table."""
    return mix_amounts(table(spark, data_dir, "documents"))
