"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a longest run of characters other than the ASCII white space
``\\x20`` and ``\\x09`` to ``\\x0D``, with A to Z read as a to z. Texts are
taken from Arrow's own buffers, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the next chunk."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``CHUNK_BYTES`` of text.

    Yields (first row, one past the last, bytes, offsets of the rows in the
    bytes). A longer text makes a run of its own; a null text is empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a chunk, and the offsets of its rows among the words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = space
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    edge[inner] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[-1] = True
    edge[inner] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words, but not none, has its whole sequence as its only
    shingle; a row without words has an empty set.
    """
    factors = [np.uint64(pow(_BASE, 2 * k + 1, 1 << 64)) for k in range(size)]
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k, factor in enumerate(factors):
        runs += hashes[k : k + len(runs)] * factor
    runs = mix(runs)
    sets = []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - start >= size:
            own = np.sort(runs[start : end - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > start:
            short = sum(int(h) * int(f) for h, f in zip(hashes[start:end], factors)) + (end - start)
            sets.append(mix(np.array([short % (1 << 64)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
