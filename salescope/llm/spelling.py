"""Group spelling variants: words one letter apart, led back to the frequent word they come from.

The pairs are those that a composition accepts: the vocabulary's minimised acceptor, a transducer that
makes exactly one edit, and the acceptor again. The whole acceptor is never built. One edit leaves either
the first or the last half of a word as it was, so the composition falls apart by the state that the untouched
half leads to: words that share it are one partition, with a small acceptor of what follows. Words are read forwards where they
share their beginning, and backwards where they share their end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.sources.sinks import stored

#: Letters of the shortest word that is looked at, and how often a word must occur.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word is a variant of another one that occurs this many times as often.
RATIO = 2
#: Different words that a task counts before it hands on what it has.
HELD_WORDS = 1 << 19

_RUN = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z in lower case.

    Words with fewer than ``min_letters`` are left out; a NULL text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes lower-case A-Z only.
                    held.update(_RUN.findall(text.as_py().encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest acyclic automaton of some words.

    State ``s`` has ``arcs[s]``: letter -> (next state, words before those that go on with this letter), and accepts
    ``size[s]`` words from there on. The numbers along a path add up to the word's place in the sorted list.
    """

    def __init__(self, words: list[str]):
        """``words`` are sorted and distinct."""
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        # States along the last word that may still grow: whether a word ends there, and their arcs.
        path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(known, *path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            common = 0
            while common < len(last) and common < len(word) and word[common] == last[common]:
                common += 1
            close(common)
            path.extend((False, []) for _ in range(len(word) - common))
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        self.start = self._state(known, *path[0])

    def _state(self, known: dict[tuple, int], final: bool, arcs: list[tuple[str, int]]) -> int:
        """The state that goes on in just this way; there is only one."""
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(self.arcs)
            places, size = {}, int(final)
            for letter, state in arcs:
                places[letter] = (state, size)
                size += self.size[state]
            self.arcs.append(places)
            self.final.append(final)
            self.size.append(size)
        return known[key]

    def _both(self, one: int, other: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Words that follow both states, as their places after each. They don't begin with ``but``."""
        stack = [(one, other, 0, 0)]
        while stack:
            a, b, i, j = stack.pop()
            if a == b and not but:
                yield from ((i + k, j + k) for k in range(self.size[a]))
                continue
            if self.final[a] and self.final[b]:
                yield i, j
            arcs = self.arcs[b]
            for letter, (state, before) in self.arcs[a].items():
                if letter in arcs and letter != but:
                    further, skipped = arcs[letter]
                    stack.append((state, further, i + before, j + skipped))
            but = ""

    def _edited(self, state: int) -> list[tuple[int, int]]:
        """Pairs of words after ``state`` whose one edit comes first."""
        arcs, found = list(self.arcs[state].items()), []
        for k, (letter, (a, i)) in enumerate(arcs):
            # Replaced by a later letter.
            for _, (b, j) in arcs[k + 1:]:
                found.extend((i + x, j + y) for x, y in self._both(a, b))
            # Left out. Of a run of equal letters, only the last counts as left out.
            found.extend((i + x, y) for x, y in self._both(a, state, letter))
        return found

    def one_edit_apart(self) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that differ by one letter, each pair once."""
        edited = [self._edited(s) for s in range(len(self.arcs))]
        leads = [bool(e) for e in edited]
        for s, arcs in enumerate(self.arcs):  # what a state leads to comes before it
            leads[s] = leads[s] or any(leads[t] for t, _ in arcs.values())
        stack = [(self.start, 0)]
        while stack:
            state, before = stack.pop()
            yield from ((before + i, before + j) for i, j in edited[state])
            stack.extend((s, before + n) for s, n in self.arcs[state].values() if leads[s])


def _halves(word: Column, min_letters: int) -> Column:
    """The partitions that a word belongs to: ``shorter``, the shorter word's length in a pair, and a ``half`` of it."""
    length = F.char_length(word)
    parts = []
    for shorter in (length, length - 1):
        first = F.floor(shorter / 2).cast("int")
        parts += [F.struct(shorter.alias("shorter"), F.lit(False).alias("backwards"),
                           F.substring(word, F.lit(1), first).alias("half")),
                  F.struct(shorter.alias("shorter"), F.lit(True).alias("backwards"),
                           F.substring(word, length - shorter + first + 1, length).alias("half"))]
    return F.filter(F.array(*parts), lambda p: p["shorter"] >= min_letters)


def _pairs_in(shorter: int, backwards: bool, half: str, counts: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Pairs of words in one partition; the shorter one has ``shorter`` letters."""
    if backwards:
        rest = {w[:len(w) - len(half)][::-1]: w for w in counts}
    else:
        rest = {w[len(half):]: w for w in counts}
    order = sorted(rest)
    for i, j in Acceptor(order).one_edit_apart():
        one, other = rest[order[i]], rest[order[j]]
        if min(len(one), len(other)) == shorter and not (backwards and one[:shorter // 2] == other[:shorter // 2]):
            yield one, other


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, near, near_n``: every word of ``word, n`` with each word that is one letter away.

    ``word`` must be distinct, and every word has at least ``min_letters`` letters. A partition holds only
    words that share a half and have about the same length.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list, list] = ([], [], [])
        current, counts = None, {}

        def close() -> None:
            if len(counts) > 1:
                for pair in _pairs_in(*current, counts):
                    for word, near in (pair, pair[::-1]):
                        for column, value in zip(found, (word, near, counts[near])):
                            column.append(value)

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())],
                ["word", "near", "near_n"])
            for column in found:
                column.clear()
            return batch

        for batch in batches:
            for *part, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    close()
                    current, counts = part, {}
                    if len(found[0]) > 50_000:
                        yield flush()
                counts[word] = n
        close()
        yield flush()

    parts = words.select("word", "n", F.inline(_halves(F.col("word"), min_letters)))
    key = ["shorter", "backwards", "half"]
    return parts.repartition(*key).sortWithinPartitions(*key).select(*key, "word", "n").mapInArrow(
        pairs, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of forms end. Each round doubles the steps taken, so few are needed."""
    ends = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("end"))
        further = stored(ends.join(onward, "root", "left").select("word", "root", "end"))
        if further.where("end is not null").isEmpty():
            return ends
        ends = further.select("word", F.coalesce("end", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every frequent enough word of all texts with the word it is a variant of.

    ``word, n`` and its number of one-letter neighbours ``n_near``; ``form`` is the most frequent of them (of equal ones the
    first in code point order) if it occurs ``ratio`` times as often, with its count ``form_n``; ``root`` is where the forms of
    forms end, or the word itself. Without words the result is empty. Only ``text`` is read.
    """
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count))
    nothing = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    near = near_words(words, min_letters).select("word", F.lit(None).cast("bigint").alias("n"), "near", "near_n")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    counted = nothing.unionByName(near).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    report = stored(counted.select(
        "word", "n", "n_near", F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")))
    roots = _roots(report.where("form is not null"))
    return report.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
