"""Ranked lexical search with range maxima over posting lists.

A document's score for a query is the sum, over the query's terms, of the
term's weight times a saturating function of how often the document holds it.
All of it but the logarithm is integer arithmetic, so ranks don't depend on the
machine. The steps:

1. One pass over the texts keeps, per document, its length and how often it
   holds each query term; counts over all documents give the weights.
2. The documents are searched in shards of bounded size. A shard has a posting
   list per term, sorted by document, and a sparse table over it, which tells
   the largest impact in any range of the list at once.
3. A search starts with the interval of all documents. The sum of the terms'
   range maxima bounds every score in an interval. The intervals of highest
   bound are split at the document of largest impact, which is scored, until no
   bound reaches the lowest of the best documents found.
4. The best of all shards are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.words import text_chunks, word_hashes
from courtside.session import WorkTables, ship_package, table

BEST = 10
SHARD_POSTINGS = 1 << 21
BLOCK_TERMS = 1 << 20
WAVE = 64

# Letters, digits and everything beyond ASCII belong to terms; all else reads as a space.
_TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def _term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(_TERM_BYTES[data], offsets)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch):
            hashes, rows = _term_hashes(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").slice(first, last - first), _lists(hashes.view(np.int64), rows)], names=["item_id", "terms"]
            )


def _posting_batches(vocabulary):
    """Per document its number of terms, and the query terms (by place in the vocabulary) with their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch):
                hashes, rows = _term_hashes(data, offsets)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                owner = np.repeat(np.arange(last - first), np.diff(rows))
                hit = known[place] == hashes
                found, counts = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                ends = np.searchsorted(found, np.arange(last - first + 1) * len(known))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.diff(rows).astype(np.int64)),
                        _lists((found % len(known)).astype(np.int32), ends),
                        _lists(counts.astype(np.int64), ends),
                    ],
                    names=["doc_id", "n_terms", "terms", "counts"],
                )

    return find


class Shard:
    """Posting lists of some documents with a sparse table of range maxima."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        """A posting per entry; documents are numbered in the order that settles ties."""
        self.n_docs = max(n_docs, 1)
        keys = terms.astype(np.int64) * self.n_docs + docs
        order = np.argsort(keys)
        self.keys, self.docs, self.impacts = keys[order], docs[order], impacts[order]
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        # Row k has, for each place, the place of the largest impact among the 2**k from there on.
        best = np.tile(np.arange(len(keys), dtype=np.int32), (longest.bit_length(), 1))
        for k in range(1, len(best)):
            half = 1 << (k - 1)
            left, right = best[k - 1, :-half], best[k - 1, half:]
            best[k, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)
        self.best = best

    def _largest(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact of each range; the first of equal ones, 0 if the range is empty."""
        sizes = ends - starts
        level = np.frexp(np.maximum(sizes, 1).astype(float))[1] - 1
        left = self.best[level, np.where(sizes > 0, starts, 0)]
        right = self.best[level, np.where(sizes > 0, ends - (1 << level), 0)]
        place = np.where(self.impacts[right] > self.impacts[left], right, left)
        return place, np.where(sizes > 0, self.impacts[place], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of highest positive score, best first, ties to the smaller number, and their scores."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        first_keys = terms.astype(np.int64) * self.n_docs
        starts, ends = np.searchsorted(self.keys, first_keys), np.searchsorted(self.keys, first_keys + self.n_docs)
        held = ends > starts
        first_keys, weights, starts, ends = first_keys[held], weights[held], starts[held][None, :], ends[held][None, :]
        if not held.any():
            return found, scores
        lowest = np.zeros(1, np.int64)
        place, value = self._largest(starts, ends)
        value = value * weights
        bounds = value.sum(axis=1)
        while True:
            if len(found) == nearest:
                useful = (bounds > scores[-1]) | ((bounds == scores[-1]) & (lowest < found[-1]))
            else:
                useful = bounds > 0
            if not useful.all():
                starts, ends, lowest, place, value, bounds = (a[useful] for a in (starts, ends, lowest, place, value, bounds))
            if not len(bounds):
                return found, scores
            order = np.lexsort((lowest, -bounds)) if len(bounds) > WAVE else np.arange(len(bounds))
            now, later = order[:WAVE], order[WAVE:]
            split = self.docs[place[now, value[now].argmax(axis=1)]].astype(np.int64)
            cuts = np.searchsorted(self.keys, first_keys[None, :] + split[:, None])
            inside = cuts < ends[now]
            hits = inside & (self.docs[np.where(inside, cuts, 0)] == split[:, None])
            points = (np.where(hits, self.impacts[np.where(hits, cuts, 0)], 0) * weights).sum(axis=1)
            found, scores = np.concatenate((found, split)), np.concatenate((scores, points))
            best = np.lexsort((found, -scores))[:nearest]
            found, scores = found[best], scores[best]

            new_starts = np.concatenate((starts[now], cuts + hits))
            new_ends = np.concatenate((cuts, ends[now]))
            new_place, new_value = self._largest(new_starts, new_ends)
            new_value = new_value * weights
            starts, ends = np.concatenate((starts[later], new_starts)), np.concatenate((ends[later], new_ends))
            lowest = np.concatenate((lowest[later], lowest[now], split + 1))
            place, value = np.concatenate((place[later], new_place)), np.concatenate((value[later], new_value))
            bounds = np.concatenate((bounds[later], new_value.sum(axis=1)))


def _search_batches(queries, n_docs: int, n_terms: int, nearest: int):
    """Gather documents into shards of bounded size and search each for every query."""

    def search(shard: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(shard).combine_chunks().sort_by("doc_id")
        sizes = rows.column("n_terms").to_numpy()
        terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
        docs = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        lengths = 25 + 75 * sizes * n_docs // n_terms
        index = Shard(terms, docs, 1_000_000_000 * counts // (1000 * counts + 8 * lengths[docs]), len(rows))
        items, places, scores = [], [], []
        for item, (its_terms, weights) in enumerate(queries.value):
            found, points = index.search(its_terms, weights, nearest)
            items.append(np.full(len(found), item))
            places.append(found)
            scores.append(points)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(items), pa.int32()),
                rows.column("doc_id").combine_chunks().take(pa.array(np.concatenate(places))),
                pa.array(np.concatenate(scores)),
            ],
            names=["item", "doc_id", "score"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            size = len(batch.column("terms").flatten())
            if held and held + size > SHARD_POSTINGS:
                yield search(shard)
                shard, held = [], 0
            if size:
                shard.append(batch)
                held += size
        if held:
            yield search(shard)

    return run


def _ranked_block(documents: DataFrame, items: pa.Table, nearest: int, work: WorkTables) -> DataFrame:
    """The best documents of each item of one block of items."""
    spark = documents.sparkSession
    terms = items.column("terms").combine_chunks()
    hashes = terms.flatten().to_numpy().view(np.uint64)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = "doc_id long, n_terms long, terms array<int>, counts array<long>"
    postings = work.save(documents.mapInArrow(_posting_batches(shared), kind))
    n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    queries, cuts = [], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))[:-1]
    for own in np.split(places, cuts):
        distinct, repeats = np.unique(own, return_counts=True)
        wanted = (weights[distinct] > 0) & (holders[distinct] > 0)
        queries.append((distinct[wanted], (repeats * weights[distinct])[wanted]))
    asked = spark.sparkContext.broadcast(queries)
    found = work.save(postings.mapInArrow(_search_batches(asked, n_docs, n_terms, nearest), "item int, doc_id long, score long"))
    work.drop(postings)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    ranked = found.withColumn("rank", place).filter(F.col("rank") <= nearest)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(items)), pa.int32()), "item_id": items.column("item_id")}))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_matches(documents: DataFrame, items: DataFrame, nearest: int = BEST) -> DataFrame:
    """The ``nearest`` documents of highest score above 0 for every item.

    ``documents`` has doc_id and text, ``items`` item_id and text; other
    columns are ignored. Terms are runs of letters, digits and characters
    beyond ASCII, with A to Z read as a to z. Returns item_id, rank from 1,
    doc_id and score, equal scores by ascending doc_id (none last). Null, empty
    and other texts without terms match nothing and don't count as documents.
    Every document row counts, also if its doc_id repeats. Items that are equal
    in id and terms count once; different texts under one id are ranked apart.

    Items are read in blocks of about ``BLOCK_TERMS`` terms, and the documents
    once for every block.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "lexical-search")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    read = work.save(texts.mapInArrow(_item_batches, "item_id long, terms array<long>").filter(F.size("terms") > 0).distinct())
    blocks = math.ceil((read.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = read.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).toArrow()
        if len(own):
            ranked = ranked.unionByName(_ranked_block(documents, own, nearest, work))
    return ranked


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The best documents of the ``documents`` table for every text of ``benchmark``."""
    return best_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
