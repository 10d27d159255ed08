"""Near-duplicate documents by similarity sketches, banding and exact verification.

Two documents are linked when their sets of distinct word shingles have a
Jaccard similarity of at least ``similarity``. The steps:

1. Each text becomes a set of shingles and a sketch of ``BANDS * ROWS``
   coordinates. The sketch is filled in rounds: every shingle is hashed to one
   coordinate a round and leaves its hash there if no earlier round and no
   smaller hash did; after as many rounds as there are coordinates, each
   further round fills one given coordinate. So every coordinate is filled,
   short texts included, and two sketches agree in a share of coordinates
   close to the similarity of the sets.
2. Documents with equal sets are one class from here on, however many.
3. Classes that agree in a whole band of coordinates meet in a bucket. Per
   bucket the most central member, its *pivot*, is compared with the others on
   their full sets, which connects a group of many near copies at about one
   comparison per member and bucket.
4. Where a bucket still holds several components, its members are matched by
   their rarest shingles, which rules out nearly all pairs below the
   similarity and none above it; what is left is compared on the full sets.

With 40 bands of 5 coordinates a pair at similarity 0.75 meets in some bucket
with probability 1 - 2e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.components import connected_components
from courtside.llm.words import mix, shingle_sets, text_chunks, word_hashes
from courtside.session import WorkTables, ship_package, table

BANDS, ROWS = 40, 5
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` filled coordinates per non-empty set; an empty set's row stays unfilled."""
    out = np.full(len(sets) * size, _UNFILLED)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        rank = np.uint64(turn << 32) | (hashed & np.uint64(0xFFFFFFFF))
        place = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(out, owner * size + place, rank)
        open_sets = (out.reshape(-1, size) == _UNFILLED).any(axis=1)
        if not open_sets[owner].all():
            keep = open_sets[owner]
            values, owner = values[keep], owner[keep]
    return out.reshape(-1, size)


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch):
            sets = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            sizes = np.array([len(s) for s in sets], np.int64)
            coordinates = sketches(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
            keys = np.broadcast_to(salts, (len(sets), BANDS)).copy()
            for row in range(ROWS):
                keys = mix(keys + coordinates[:, :, row])
            prints = [[int(mix(s + np.uint64(seed)).sum()) for s in sets] for seed in (11, 23)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(sizes),
                    *(pa.array(np.array(p, np.uint64).view(np.int64)) for p in prints),
                    _list_column(keys[sizes > 0].ravel(), np.where(sizes > 0, BANDS, 0)),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch):
            sets = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    _list_column(np.concatenate(sets), np.array([len(s) for s in sets])),
                ],
                names=["doc_id", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(a, "a").join(b, "b").filter(100 * shared >= SIMILARITY_PERCENT * union).select("a", "b")


def _possible_links(members: DataFrame, sets: DataFrame, work: WorkTables) -> DataFrame:
    """Pairs (a, b) of different components that may be similar enough, judged by their rarest shingles.

    ``members`` has doc_id and component. Each set is sorted from its rarest
    shingle to its most common one, so a pair shares at most what is ``left``
    from its first common shingle on. Pairs for which that is too little never
    leave the join; no similar pair is lost. Shingles found in one component
    only can link nothing and are left out.
    """
    own = sets.join(members, "doc_id").select(
        "doc_id",
        "component",
        F.xxhash64("shingles").alias("set_id"),
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    holders = own.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    common_first = Window.partitionBy("doc_id", "set_id").orderBy(F.col("holders").desc(), "shingle")
    ranked = work.save(
        own.join(holders.filter("low < high").drop("low", "high"), "shingle")
        .withColumn("left", F.dense_rank().over(common_first).cast("long"))
        .filter(100 * F.col("left") >= SIMILARITY_PERCENT * F.col("size"))
        .select("shingle", "doc_id", "component", "size", "left")
    )
    smaller = ranked.filter((100 + SIMILARITY_PERCENT) * F.col("left") >= 2 * SIMILARITY_PERCENT * F.col("size")).alias("x")
    possible = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.struct("x.size", "x.doc_id") < F.struct("y.size", "y.doc_id"))
        & ((100 + SIMILARITY_PERCENT) * F.least("x.left", "y.left") >= SIMILARITY_PERCENT * (F.col("x.size") + F.col("y.size")))
    )
    pairs = smaller.join(ranked.alias("y"), possible)
    pairs = work.save(pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
    work.drop(ranked)
    return pairs


def _link_members(entries: DataFrame, sets: DataFrame, work: WorkTables) -> DataFrame:
    """Components (node, component) of the classes that meet in buckets.

    ``entries`` (bucket, doc_id, n_shingles, weight) has a row per class and
    bucket; the member of largest weight is its bucket's pivot.
    """
    pivot = F.min(F.struct((-F.col("weight")).alias("order"), "doc_id", "n_shingles")).alias("pivot")
    pivots = entries.groupBy("bucket").agg(pivot)
    smaller, larger = F.least("n_shingles", "pivot.n_shingles"), F.greatest("n_shingles", "pivot.n_shingles")
    pairs = (
        entries.join(pivots, "bucket")
        .filter((F.col("doc_id") != F.col("pivot.doc_id")) & (100 * smaller >= SIMILARITY_PERCENT * larger))
        .select(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b"))
        .distinct()
    )
    links = work.save(_confirmed(pairs, sets))
    components = work.save(connected_components(links, work))

    labelled = entries.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    labelled = work.save(labelled)
    unsettled = (
        labelled.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("members > 2 and low < high")
    )
    members = work.save(labelled.join(unsettled.select("bucket"), "bucket", "left_semi").select("doc_id", "component").distinct())
    found = work.save(_confirmed(_possible_links(members, sets, work), sets))
    work.drop(labelled, members)
    return components if found.isEmpty() else work.save(connected_components(links.unionByName(found), work))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents into components of near copies.

    ``documents`` has doc_id and text; other columns are ignored. Returns per
    document doc_id, n_shingles (the size of its set), component_id (the
    smallest doc_id that its links reach, its own included) and kept (whether
    it is that smallest one). A null, empty or blank text has no shingles and
    is linked with nothing. Rows that share a doc_id are told apart by their
    text only; rows without a doc_id are kept, each on its own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = work.save(
        documents.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")
    )
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = (
        sketched.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("leader"), F.first("bands").alias("bands"))
    )
    classes = work.save(classes)
    entries = classes.select(F.explode("bands").alias("bucket"), F.col("leader").alias("doc_id"), "n_shingles")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    entries = work.save(entries.join(shared, "bucket"))
    weights = entries.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    weighted = entries.drop("members").join(weights, "doc_id")
    sets = work.save(
        documents.join(weights.select("doc_id"), "doc_id", "left_semi").mapInArrow(_set_batches, "doc_id long, shingles array<long>")
    )
    components = _link_members(weighted, sets, work)
    work.drop(entries, sets)
    labelled = classes.join(components.withColumnRenamed("node", "leader"), "leader", "left").select(
        *same_set, F.coalesce("component", "leader").alias("class_component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id"))
    return (
        sketched.join(labelled, same_set, "left")
        .withColumn("component_id", F.coalesce(component, "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, all columns as they were, without near copies of a smaller doc_id.

    Documents without words are no copies of each other and stay.
    """
    groups = near_duplicates(documents)
    dropped = WorkTables(documents.sparkSession, "near-duplicates").save(groups.filter(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct())
    return documents.join(dropped, documents["doc_id"].cast("long") == dropped["copy"], "left_anti")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, data_dir, "documents"))
