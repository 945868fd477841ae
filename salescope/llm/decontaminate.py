"""Find passages of a benchmark in documents, small changes included.

By the q-gram lemma, a copy of an item with ``k`` edits still shares all but ``k * q`` of
any choice of its character q-grams, and their positions lie within ``k`` diagonals. Of each item the q-grams that
fewest other items have are looked up in the texts, so a phrase that many items share leads nowhere. Shared
q-grams are counted in overlapping bands of diagonals; a band that holds
enough of them marks a region, and only there the item is aligned with the text.

An item too short to allow an edit is looked up as it is, as whole words.

A benchmark is read in blocks of bounded size, and each block meets every document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.sources.sinks import shared_dir

Q = 10
#: Edits allowed per hundred characters of an item.
EDIT_PERCENT = 5
#: Q-grams that a copy must share whatever was edited, if the item has that many.
SHARED = 24
#: Characters of the items that are matched, and broadcast, at once.
BLOCK_CHARS = 2 << 20
#: Characters of text that are looked at together.
CHUNK_CHARS = 1 << 18
_SLOTS = 1 << 22
_NO_WORD = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Words in lower case between single blanks, without punctuation, in whatever script."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return _NO_WORD.sub(" ", f" {text.lower()} ")


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _codes(data: np.ndarray) -> np.ndarray:
    """One number for every run of Q characters."""
    codes = np.zeros(max(len(data) - Q + 1, 0), np.uint64)
    for i in range(Q):
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes += data[i:i + len(codes)]
    return codes


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int) -> int:
    """Fewest edits that turn the item into some part of the text.

    Only the diagonals ``first`` to ``first + width`` are filled in: on diagonal d, character i of
    the item meets character i + d of the text.
    """
    window = np.zeros(len(item) + width + 1, np.uint32)  # 0 stands for no character
    low, high = max(first, 0), min(first + len(window), len(text))
    window[low - first:max(high, low) - first] = text[low:high]
    steps = np.arange(width + 1)
    costs = np.zeros(width + 1, np.int64)
    for i, character in enumerate(item):
        changed = costs + (window[i:i + width + 1] != character)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - steps) + steps
    return int(costs.min())


class Passages:
    """A block of folded benchmark items, indexed by their rarer q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        budgets = [len(t.strip()) * EDIT_PERCENT // 100 for t in texts]
        self.exact = ahocorasick.Automaton()
        for item, text, budget in zip(ids, texts, budgets):
            if not budget:
                self.exact.add_word(text, [*self.exact.get(text, []), item])
        self.exact.make_automaton()
        long = [i for i, budget in enumerate(budgets) if budget]
        self.ids = np.array([ids[i] for i in long], np.int64)
        self.texts = [texts[i].strip() for i in long]
        self.budget = np.array([budgets[i] for i in long], np.int64)
        grams = [_codes(_characters(t)) for t in self.texts]
        every = np.concatenate([np.zeros(0, np.uint64), *(np.unique(g) for g in grams)])
        different, held_by = np.unique(every, return_counts=True)
        places = []
        for own, budget in zip(grams, self.budget):
            rarest = np.argsort(held_by[np.searchsorted(different, own)], kind="stable")
            places.append(rarest[:budget * Q + SHARED])
        self.needed = np.array([len(p) for p in places], np.int64) - self.budget * Q
        self.place = np.concatenate([np.zeros(0, np.int64), *places])
        self.item = np.repeat(np.arange(len(long)), [len(p) for p in places])
        self.grams = np.concatenate([np.zeros(0, np.uint64), *(g[p] for g, p in zip(grams, places))])
        order = np.argsort(self.grams, kind="stable")
        self.grams, self.item, self.place = self.grams[order], self.item[order], self.place[order]
        self.known = np.zeros(_SLOTS, bool)
        self.known[_slot(self.grams)] = True

    def _full_bands(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``row, item, diagonal`` where a band of diagonals begins that holds enough q-grams."""
        codes = _codes(data)
        places = np.flatnonzero(self.known[_slot(codes)])
        row = np.searchsorted(starts, places, "right") - 1
        inside = places + Q <= starts[row + 1]
        places, row = places[inside], row[inside]
        first = np.searchsorted(self.grams, codes[places], "left")
        counts = np.searchsorted(self.grams, codes[places], "right") - first
        gram = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[gram]
        diagonal = np.repeat(places - starts[row], counts) - self.place[gram]
        hits = np.stack((np.repeat(row, counts), item, diagonal), axis=1)
        hits = hits[np.lexsort((diagonal, item, hits[:, 0]))]
        last = np.arange(len(hits)) + self.needed[hits[:, 1]] - 1
        hits, last = hits[last < len(hits)], hits[last[last < len(hits)]]
        near = last[:, 2] - hits[:, 2] <= self.budget[hits[:, 1]]
        return hits[near & (last[:, 0] == hits[:, 0]) & (last[:, 1] == hits[:, 1])]

    def _edits(self, item: int, text: str, diagonals: np.ndarray) -> int | None:
        """Edits of the item in the text if they are within its budget."""
        if self.texts[item] in text:
            return 0
        budget = int(self.budget[item])
        mine, theirs = _characters(self.texts[item]), _characters(text)
        # Bands that overlap are one region.
        for region in np.split(diagonals, np.flatnonzero(np.diff(diagonals) > budget) + 1):
            edits = align(mine, theirs, int(region[0]) - budget, int(region[-1] - region[0]) + 3 * budget)
            if edits <= budget:
                return edits
        return None

    def _find_in(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        if len(self.exact):
            for row, text in enumerate(texts):
                yield from {(row, item, 0) for _, items in self.exact.iter(text) for item in items}
        if len(self.ids):
            starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            bands = self._full_bands(_characters("".join(texts)), starts)
            new = np.flatnonzero((np.diff(bands[:, :2], axis=0) != 0).any(axis=1)) + 1
            for group in np.split(bands, new) if len(bands) else []:
                row, item = int(group[0, 0]), int(group[0, 1])
                cost = self._edits(item, texts[row], group[:, 2])
                if cost is not None:
                    yield row, int(self.ids[item]), cost

    def find(self, texts: pa.Array) -> tuple[list[int], list[int], list[int]]:
        """Row, item and edits of every item that a text holds, once per text."""
        found, held, size = [], [], 0
        for row, text in enumerate(texts):
            held.append(fold(text.as_py()))
            size += len(held[-1])
            if size > CHUNK_CHARS or row == len(texts) - 1:
                first = row + 1 - len(held)
                found += [(first + r, item, edits) for r, item, edits in self._find_in(held)]
                held, size = [], 0
        return tuple(map(list, zip(*found))) if found else ([], [], [])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The items in blocks of about BLOCK_CHARS, one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        text = fold(row["text"])
        if not text.strip():
            continue
        ids.append(row["item_id"])
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: every document that holds a benchmark item, with each such item once.

    Case, punctuation and white space don't matter, in any script; beyond that, an item may differ by ``edits``
    characters, 5 in a hundred at most. An item of less than 20 characters must be there as whole words, so a benchmark
    should not list single words that say nothing. Items that are NULL or have no letter or digit are passed over. Repeated documents are each reported; a NULL text holds nothing. Without documents
    or items the result is empty.
    """
    shared_dir(docs.sparkSession)
    schema = "doc_id bigint, item_id bigint, edits bigint"
    found = []
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(*shared.value)
            for batch in batches:
                rows, items, edits = passages.find(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(edits, pa.int64())], ["doc_id", "item_id", "edits"])

        found.append(docs.select("doc_id", "text").mapInArrow(match, schema).checkpoint())
        shared.unpersist()
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, by the rules of ``find_passages``."""
    shared_dir(docs.sparkSession)
    clean = None
    for block in _blocks(benchmark):
        source = docs if clean is None else clean.checkpoint()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def sift(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(*shared.value)
            for batch in batches:
                clean_rows = np.ones(batch.num_rows, bool)
                clean_rows[passages.find(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean_rows))

        clean = source.mapInArrow(sift, source.schema)
    return docs if clean is None else clean
