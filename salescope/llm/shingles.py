"""Sets of word shingles: every run of five words of a text, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from salescope.llm.arrays import hash_words, mix, text_chunks

WORDS = 5


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in turn, in ascending order.

    Case of A-Z and white space don't matter. A text with one to four words
    is a single shingle; one without words, or NULL, has none.
    """
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for _, _, data, starts in text_chunks(texts):
        words, places = hash_words(data, starts)
        runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i:len(runs) + i] * factor
        runs = mix(runs)
        for first, last in zip(places[:-1].tolist(), places[1:].tolist()):
            n = last - first
            if n >= WORDS:
                found = np.sort(runs[first:last - WORDS + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif n:
                yield mix((words[first:last] * factors[:n]).sum(keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0])
