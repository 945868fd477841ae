"""Texts of Arrow batches as NumPy byte arrays, for operators that work on bytes or words.

Texts are handled in chunks of about ``CHUNK_BYTES``, so that the arrays
made from them stay in the processor's cache and memory does not depend on the size
of a batch. A text is never divided: a longer one is a chunk of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 15


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``first, last, data, starts``: rows ``first..last-1``, their bytes, and row limits in them.

    ``starts`` has one more entry than there are rows. NULL is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(limits, limits[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, len(column))
        yield first, last, data[limits[first]:limits[last]], limits[first:last + 1] - limits[first]
        first = last


def fold_letters(data: np.ndarray, starts: np.ndarray, digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case Latin letters, turn other ASCII characters to blanks and leave one blank of a run.

    Letters beyond ASCII keep their UTF-8 bytes; those of the Latin-1 range
    are lower-cased as well. Blanks at the beginning of a text are dropped.
    """
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    if digits:
        table[48:58] = np.arange(48, 58)
    out = table[data]
    if len(out) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][capital] += 0x20
    blank = out == 32
    keep = np.ones(len(out), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    heads = starts[:-1][starts[:-1] < starts[1:]]
    keep[heads] = ~blank[heads]
    before = np.concatenate(([0], np.cumsum(keep)))
    return out[keep], before[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
# A random number for every byte; A-Z have those of a-z.
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_VALUE[65:91] = _VALUE[97:123]


@functools.cache
def _all_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power 0, 1 ... n-1; usual lengths share one table."""
    return _all_powers(int(base), _PIECE)[:n] if n <= _PIECE else _all_powers.__wrapped__(int(base), n)


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all rows, and where each row's words begin in them.

    Words are runs of bytes that are not ASCII white space; A-Z count as a-z.
    """
    limit = np.zeros(len(data) + 1, bool)
    limit[starts] = True
    word = ~_BLANK[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~word[:-1]
    after[:-1] = ~word[1:]
    begins = np.flatnonzero(word & (before | limit[:-1]))
    ends = np.flatnonzero(word & (after | limit[1:])) + 1
    hashes = np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + _PIECE, "right")))
        a, b = begins[first], ends[last - 1]
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUE[data[a:b]] * _powers(_BASE, b - a), out=total[1:])
        head, tail = begins[first:last] - a, ends[first:last] - a
        hashes[first:last] = (total[tail] - total[head]) * _powers(_INVERSE, b - a)[head]
        first = last
    return mix(hashes + (ends - begins).astype(np.uint64)), np.searchsorted(begins, starts)
