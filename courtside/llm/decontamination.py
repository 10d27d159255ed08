"""Find benchmark passages in documents with a positional inverted index.

The index stores where each benchmark word occurs in the documents: a row per
occurrence, with the document and the position. Of every window of benchmark
words, the word that is rarest in the index is looked up first; each of its
postings, shifted by its offset in the item, lines the item up with a place in
a document. The postings of the next rarest word thin these alignments out,
and only along what is left are those of all other words intersected. Consecutive matches that fill a window are exact occurrences;
looser ones can be had as proximity matches.

Everything is DataFrame operations: words are exploded, joined and counted by
Spark, and no document meets another one in a task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.session import WorkTables, table

WINDOW_WORDS = 10
BROADCAST_WORDS = 200_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = ""


def benchmark_words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, NOT_WORD), lambda word: word != "")


def item_positions(items: DataFrame, work: WorkTables) -> DataFrame:
    """A row per word of every item: item, item_id, place, word and need, the words of its windows."""
    words = items.select("item_id", benchmark_words(F.col("text")).alias("words")).distinct()
    words = words.withColumn("need", F.least(F.size("words"), F.lit(WINDOW_WORDS))).withColumn("item", F.xxhash64("item_id", "words"))
    return work.save(words.select("item", "item_id", "need", F.posexplode("words").alias("place", "word")))


def build_index(documents: DataFrame, words: DataFrame, work: WorkTables) -> DataFrame:
    """The postings (doc_id, doc, position, term) of the given words (word, term).

    doc tells apart documents that share a doc_id. Every document also has a
    posting of the word ``END`` behind its last word, if that is among the
    words.
    """
    text = F.col("text").cast("string")
    tokens = documents.select(
        "doc_id", F.xxhash64("doc_id", text).alias("doc"), F.posexplode(F.concat(benchmark_words(text), F.array(F.lit(END)))).alias("position", "word")
    )
    if words.count() <= BROADCAST_WORDS:
        words = F.broadcast(words)
    return work.save(tokens.join(words, "word").select("doc_id", "doc", "position", "term"))


def _rarest_places(places: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest two words of every window: item, place, term, next_place and next_term, without repeats.

    Windows with a word that no document has are left out. Of a window of one
    word, that word is both.
    """
    counted = places.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, WINDOW_WORDS - 1)
    return (
        counted.withColumn("window", F.array_sort(F.collect_list(F.struct("count", "place", "term")).over(ahead)))
        .filter((F.size("window") == F.col("need")) & (F.col("window")[0]["count"] > 0))
        .withColumn("next", F.col("window")[F.least(F.size("window"), F.lit(2)) - 1])
        .select("item", F.col("window")[0]["place"].alias("place"), F.col("window")[0]["term"].alias("term"), F.col("next.place").alias("next_place"), F.col("next.term").alias("next_term"))
        .distinct()
    )


def matched_places(places: DataFrame, index: DataFrame, work: WorkTables) -> DataFrame:
    """Words of items and documents that agree along an alignment.

    An alignment is one on which the two rarest words of a window agree.
    Returns item, doc, shift (position less place) and place, without repeats.
    """
    index = index.select("doc", "position", "term")
    anchors = work.save(_rarest_places(places, index.groupBy("term").count()))
    shift = F.col("position") - F.col("place")
    aligned = index.join(anchors, "term").select(
        "item", "doc", shift.alias("shift"), F.col("place").alias("anchor"), (shift + F.col("next_place")).alias("position"), F.col("next_term").alias("term")
    )
    next_terms = work.save(anchors.select(F.col("next_term").alias("term")).distinct())
    aligned = aligned.join(index.join(next_terms, "term", "left_semi"), ["doc", "position", "term"], "left_semi")
    aligned = work.save(aligned.select("item", "doc", "shift", "anchor").distinct())

    candidates = work.save(aligned.select("doc").distinct())
    near = F.explode(F.sequence(F.col("anchor") - WINDOW_WORDS + 1, F.col("anchor") + WINDOW_WORDS - 1))
    around = aligned.select("item", "doc", "shift", near.alias("place")).distinct()
    wanted = around.join(places.select("item", "place", "term"), ["item", "place"]).withColumn("position", F.col("place") + F.col("shift"))
    postings = index.join(candidates, "doc", "left_semi")
    return work.save(wanted.join(postings, ["doc", "position", "term"], "left_semi").select("item", "doc", "shift", "place"))


def phrase_runs(matched: DataFrame) -> DataFrame:
    """Runs of consecutive matches: item, doc, shift, first place and length."""
    along = Window.partitionBy("item", "doc", "shift").orderBy("place")
    run = matched.withColumn("run", F.col("place") - F.row_number().over(along))
    return run.groupBy("item", "doc", "shift", "run").agg(F.min("place").alias("place"), F.count("*").alias("length"))


def proximity_matches(matched: DataFrame, words: int, span: int) -> DataFrame:
    """Places where at least ``words`` words of an item lie, in order, within ``span`` words of a document.

    Returns item, doc, position of the first word and matches, from the
    matches along one alignment.
    """
    ahead = Window.partitionBy("item", "doc", "shift").orderBy("place").rangeBetween(0, span - 1)
    near = matched.withColumn("matches", F.count("*").over(ahead)).filter(F.col("matches") >= words)
    return near.select("item", "doc", (F.col("place") + F.col("shift")).alias("position"), "matches")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. A window
    is ``WINDOW_WORDS`` consecutive words of an item, or a shorter item as a
    whole. Returns per document doc_id, n_words, n_hit (its words inside any
    occurrence of a window), n_items and items (the items with one, sorted as
    strings) and contaminated. A null text has no words; a null item_id can be
    hit but is not listed.
    """
    work = WorkTables(documents.sparkSession, "decontamination")
    words = item_positions(benchmark, work)
    known = words.select("word").distinct().unionByName(documents.sparkSession.createDataFrame([(END,)], "word string"))
    known = work.save(known.withColumn("term", F.xxhash64("word")))
    end = F.xxhash64(F.lit(END))
    places = words.withColumn("term", F.xxhash64("word")).drop("word")
    index = build_index(documents, known, work)
    matched = matched_places(places.drop("item_id"), index.filter(F.col("term") != end), work)

    items = places.select("item", "item_id", "need").distinct()
    runs = phrase_runs(matched).join(items, "item").filter(F.col("length") >= F.col("need"))
    runs = work.save(runs.select("doc", "item_id", (F.col("place") + F.col("shift")).alias("start"), "length"))
    covered = runs.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length").cast("int") - 1)).alias("position"))
    hits = covered.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    found = runs.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = work.save(hits.join(found, "doc"))
    none = F.array().cast("array<string>")
    return (
        index.filter(F.col("term") == end)
        .join(found, "doc", "left")
        .select(
            "doc_id",
            F.col("position").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", none).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they were, that hold no window of the benchmark."""
    found = contamination(documents, benchmark).filter("contaminated").select("doc_id").distinct()
    found = WorkTables(documents.sparkSession, "decontamination").save(found)
    return documents.join(found, documents["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table, with the item list as a digest."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
