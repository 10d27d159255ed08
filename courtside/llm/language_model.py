"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts are quantised to powers of two. A pair of words seen c times is put
into the filter once for each level up to log2(c) + 1; scoring probes level
after level until one is missing, which gives back the quantised count. The
chance of a word after another is smoothed by the word's own:

    P(w | v) = (count(v, w) + S * P(w)) / (count(v) + S)

The filter is built in slices by a shuffle. A part of it of bounded size is
sent to the workers at a time; if the corpus needs more than one part, the
texts are scored against one after the other and the sums are added. A word's
pair belongs to exactly one slice, so every word is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import mix, text_chunks, word_hashes
from courtside.session import WorkTables, ship_package, table

SMOOTHING = 300.0
HELD_OUT_FOLDS = 5
BITS_A_COUNT = 10
PROBES = 4
PART_BYTES = 128 << 20
FLUSH_WORDS = 1 << 20
GROUP_BYTES = 4 << 20

_END = np.uint64(0x1D8E4E27C47D124F)
_KEY = np.uint64((1 << 48) - 1)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the word before each (an end before the first), and row offsets."""
    words, rows = word_hashes(data, offsets)
    tokens = np.insert(words, rows[1:], _END)
    rows = rows + np.arange(len(rows))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[:1] = _END
    return tokens, before, rows


def _pairs(tokens: np.ndarray, before: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of every pair of words, and its key within the slice."""
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    place = (tokens % np.uint64(groups)) * np.uint64(groups) + (pair >> np.uint64(48)) % np.uint64(groups)
    return place.astype(np.int64), pair & _KEY


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def _bits(keys: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """The places of a key's bits at one level in a slice of ``size`` bits."""
    first = mix(keys + np.uint64(level * 0xD6E8FEB86659FD93 % (1 << 64)))
    step = (first >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((first + np.uint64(probe) * step) & np.uint64(0xFFFFFFFF)) % size


def _count_batches(groups: int):
    """Counts of words (slice below zero) and of pairs, packed by slice."""

    def flush(tokens: list[np.ndarray], befores: list[np.ndarray]) -> pa.RecordBatch:
        token, before = np.concatenate(tokens), np.concatenate(befores)
        place, key = _pairs(token, before, groups)
        found = []
        pairs = np.sort((place.astype(np.uint64) << np.uint64(48)) | key) if groups**2 <= 1 << 16 else None
        if pairs is None:
            order = np.lexsort((key, place))
            place, key = place[order], key[order]
        else:
            place, key = (pairs >> np.uint64(48)).astype(np.int64), pairs & _KEY
        firsts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (place[1:] != place[:-1]))))
        found.append((place[firsts], key[firsts], np.diff(np.append(firsts, len(key)))))
        words, counts = np.unique(token, return_counts=True)
        group = (words % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        found.append((-1 - group[order], words[order], counts[order]))
        rows = []
        for places, keys, sums in found:
            cuts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1], [True])))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                low, high = keys[a:b].astype(np.uint32), (keys[a:b] >> np.uint64(32)).astype(np.uint16 if places[a] >= 0 else np.uint32)
                rows.append((int(places[a]), low.tobytes(), high.tobytes(), sums[a:b].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["slice", "low", "high", "counts"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, befores, held = [], [], 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch):
                token, before, _ = _tokens(data, offsets)
                tokens.append(token)
                befores.append(before)
                held += len(token)
                if held >= FLUSH_WORDS:
                    yield flush(tokens, befores)
                    tokens, befores, held = [], [], 0
        if held:
            yield flush(tokens, befores)

    return count


def _build_slice(rows: pa.Table) -> pa.Table:
    """Merge the packed counts of one slice: exact counts for words, filter bits for pairs."""
    place = rows.column("slice")[0].as_py()
    low, high, counts = (
        np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in rows.column(name)])
        for name, kind in (("low", np.uint32), ("high", np.uint16 if place >= 0 else np.uint32), ("counts", np.uint32))
    )
    keys, counts = _summed(low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32)), counts.astype(np.int64))
    if place < 0:
        content, words, total = [keys.tobytes(), counts.tobytes()], len(keys), int(counts.sum())
    else:
        levels = np.frexp(counts.astype(float))[1]
        size = 8 * -(-int(levels.sum()) * BITS_A_COUNT // 8)
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max()) + 1):
            for where in _bits(keys[levels >= level], level, size):
                bits[where] = True
        content, words, total = [np.packbits(bits, bitorder="little").tobytes(), b""], 0, 0
    return pa.table(
        {
            "slice": pa.array([place], pa.int64()),
            "content": pa.array(content[:1], pa.binary()),
            "counts": pa.array(content[1:], pa.binary()),
            "words": pa.array([words], pa.int64()),
            "total": pa.array([total], pa.int64()),
        }
    )


def _score_batches(model, groups: int, tokens_in_all: int, words_in_all: int, last_level: int):
    """Per text the sums over the words whose pairs lie in this part of the filter."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = model.value
        known, counts, filter_bytes = part["words"], part["counts"], part["filter"]
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch):
                tokens, before, rows = _tokens(data, offsets)
                owner = np.repeat(np.arange(last - first), np.diff(rows))
                place, key = _pairs(tokens, before, groups)
                if not part["whole"]:
                    here = part["held"][place]
                    tokens, owner, place, key = tokens[here], owner[here], place[here], key[here]
                distinct, back = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                count = np.where(known[at] == distinct, counts[at], 0)[back] if len(known) else np.zeros(len(tokens))
                single = (count + 0.5) / (tokens_in_all + 0.5 * (words_in_all + 1))

                pair_count, probing = np.zeros(len(tokens)), np.flatnonzero(part["sizes"][place] > 0)
                for level in range(1, last_level + 1):
                    start, size = part["starts"][place[probing]], part["sizes"][place[probing]]
                    hit = np.ones(len(probing), bool)
                    for where in _bits(key[probing], level, size):
                        hit &= (filter_bytes[start + (where >> np.uint64(3)).astype(np.int64)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    probing = probing[hit]
                    if not len(probing):
                        break
                    pair_count[probing] = 2.0 ** (level - 1)
                terms = np.log10(pair_count + SMOOTHING * single) - np.log10(count + SMOOTHING)
                total = lambda values: pa.array(np.bincount(owner, values, last - first).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), batch.column("doc").slice(first, last - first)]
                    + [total(values) for values in (np.ones(len(tokens)), count > 0, np.log10(single), terms)],
                    names=["doc_id", "doc", "n_tokens", "n_known", "base_score", "score"],
                )

    return score


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 1, F.lit(False))


def _parts(sizes: list[tuple[int, int]], groups: int, word_bytes: dict[int, int], part_bytes: int) -> list[list[int]]:
    """Cut the slices into runs that fit ``part_bytes`` with the words of their groups."""
    size_of, parts, held = dict(sizes), [[]], 0
    for place in range(groups * groups):
        group_start = not parts[-1] or place % groups == 0
        needed = size_of.get(place, 0) + (word_bytes.get(place // groups, 0) if group_start else 0)
        if parts[-1] and held + needed > part_bytes:
            parts.append([])
            held, needed = 0, size_of.get(place, 0) + word_bytes.get(place // groups, 0)
        parts[-1].append(place)
        held += needed
    return parts


def _load_part(slices: DataFrame, places: list[int], groups: int) -> dict:
    """The arrays of one part of the model, of bounded size."""
    low, high = places[0], places[-1]
    wanted = F.col("slice").between(low, high) | F.col("slice").between(-1 - high // groups, -1 - low // groups)
    rows = slices.filter(wanted).select("slice", "content", "counts").toArrow()
    starts, sizes = np.zeros(groups * groups, np.int64), np.zeros(groups * groups, np.uint64)
    held = np.zeros(groups * groups, bool)
    held[low : high + 1] = True
    words, counts, bits, end = [], [], [], 0
    for place, content, count in zip(*(rows.column(c) for c in ("slice", "content", "counts"))):
        place = place.as_py()
        if place < 0:
            words.append(np.frombuffer(content.as_buffer(), np.uint64))
            counts.append(np.frombuffer(count.as_buffer(), np.int64))
        else:
            bits.append(np.frombuffer(content.as_buffer(), np.uint8))
            starts[place], sizes[place] = end, 8 * len(bits[-1])
            end += len(bits[-1])
    known = np.concatenate([np.zeros(0, np.uint64), *words])
    order = np.argsort(known)
    return {
        "words": known[order],
        "counts": np.concatenate([np.zeros(0, np.int64), *counts])[order],
        "filter": np.concatenate([np.zeros(1, np.uint8)] + bits)[1:] if bits else np.zeros(1, np.uint8),
        "starts": starts,
        "sizes": sizes,
        "held": held,
        "whole": len(places) == groups * groups,
    }


def score_documents(documents: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probabilities of every whole text, learned from the documents that are not held out.

    ``documents`` has doc_id and text; other columns are ignored. A text's
    tokens are its words and one end, so a null or empty text has one token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (each word by its own smoothed frequency) and
    score (each word after the one before it).
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "language-model")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    training = texts.filter(~is_held_out("doc_id")).select("text")
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(2, math.ceil(math.sqrt(size / GROUP_BYTES)))
    counted = training.mapInArrow(_count_batches(groups), "slice long, low binary, high binary, counts binary")
    slices = work.save(counted.groupBy("slice").applyInArrow(_build_slice, "slice long, content binary, counts binary, words long, total long"))
    told = slices.select("slice", (F.length("content") + F.length("counts")).alias("size"), "words", "total").collect()
    train_tokens, train_words = sum(r["total"] for r in told), sum(r["words"] for r in told)
    last_level = max(1, train_tokens.bit_length())
    word_bytes = {-1 - r["slice"]: r["size"] for r in told if r["slice"] < 0}
    parts = _parts([(r["slice"], r["size"]) for r in told if r["slice"] >= 0], groups, word_bytes, part_bytes)

    keyed = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    kind = "doc_id long, doc long, n_tokens double, n_known double, base_score double, score double"
    sums = None
    for places in parts:
        model = spark.sparkContext.broadcast(_load_part(slices, places, groups))
        scored = work.save(keyed.mapInArrow(_score_batches(model, groups, train_tokens, train_words, last_level), kind))
        model.destroy()
        sums = scored if sums is None else sums.unionByName(scored)
    work.drop(slices)
    measures = ("n_tokens", "n_known", "base_score", "score")
    copies = F.count("*") / len(parts)
    rows = sums.groupBy("doc_id", "doc").agg(copies.cast("int").alias("copies"), *((F.sum(m) / copies).alias(m) for m in measures))
    return rows.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        *(F.round(m).cast("long").alias(m) for m in measures[:2]),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        *measures[2:],
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")


def document_scores(spark, data_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_documents(table(spark, data_dir, "documents"))
