"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

Every separator used in this package is an ASCII byte, so words can be found and hashed on the
bytes without decoding. A word's hash is a polynomial over its bytes modulo 2**64: prefix sums
give the hashes of all words of a batch in a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory. One longer text is handled alone.
PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds at most ``limit`` bytes (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_class(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, cuts: np.ndarray | None = None):
    """Starts and ends of the maximal runs of ``in_word`` bytes, and each row's first word.

    Runs never cross a row. ``cuts`` marks further positions at which a run is split.
    """
    inside = in_word[data]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if cuts is not None:
        first |= cuts & inside
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    last[rows[1:] - 1] = inside[rows[1:] - 1]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(_INVERSE)


@cache
def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code per byte value; with ``lower``, A-Z share the codes of a-z."""
    codes = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes wherever they stand."""
    size = 1 << max(19, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(lower)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_runs(words: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive words inside a row, and the runs' first words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + words[j : j + n]
    inside = np.ones(len(words) + k, bool)
    for j in range(1, k):  # a run that starts up to k - 1 words before a row's end leaves the row
        inside[np.maximum(firsts[1:] - j, 0)] = False
    at = np.flatnonzero(inside[:n])
    return mix(total[at]), at


def shingles(words: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's shingles of ``k`` words and each row's first one.

    A row with fewer words, but not none, has one shingle: its whole sequence.
    """
    hashes, at = hash_runs(words, firsts, k)
    counts = np.diff(firsts)
    for m in range(1, k):
        short = firsts[:-1][counts == m]
        if len(short):
            total = np.full(len(short), m, np.uint64)
            for j in range(m):
                total = total * np.uint64(_BASE) + words[short + j]
            at, hashes = np.concatenate([at, short]), np.concatenate([hashes, mix(total)])
    order = np.argsort(at, kind="stable")
    return hashes[order], np.searchsorted(at[order], firsts)
