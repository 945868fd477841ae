"""Score documents by how much more they read like a target than like the background.

Two bigram models of words, one of the target texts and one of the background, share a
vocabulary: all words that the background holds often enough. The difference of their losses is
averaged over a document's words: the lower, the closer to the target. Both models are
matched: each leaves a document's own words out of its counts when it scores that document, so
that having been learnt from doesn't look like being close.

Every pair of words has its own exact count. Pairs of two very frequent words are counted in a
small square table. For all others each part of the corpus asks for the counts of the pairs it holds: pairs are dealt out
so that one task sees all there is of a pair, and the answers go back in the order of the questions. What is
moved is in proportion to the texts, and no task holds all pairs. The counts of single words are the only table that every
task holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm import bloom
from salescope.llm.arrays import hash_words, mix, text_chunks

#: Occurrences that a word of the vocabulary has at least; all others count as one unknown word.
MIN_COUNT = 5
#: Words whose pairs with each other are counted in the square table, the unknown word among them.
FREQUENT = 512
#: Words of text for each part of the corpus, and for each group of pairs. This bounds what a task holds of them at once.
GROUP_WORDS = 2 << 20
#: Occurrences that the background's distribution of single words weighs in the target's.
PRIOR = 8.0
#: Share of a word's chance that comes from the word before it.
PAIR_SHARE = 0.5
#: Different words that a task counts before it hands on what it has.
HELD_WORDS = 1 << 20

_SCORES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("near", pa.float64()), ("far", pa.float64())])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        counts = np.bincount(where, weights=np.concatenate([n for _, n in held]), minlength=len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array(words.astype(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

    for batch in batches:
        for _, _, data, starts in text_chunks(batch.column("text")):
            held.append(np.unique(hash_words(data, starts)[0], return_counts=True))
            size += len(held[-1][0])
            if size > HELD_WORDS:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


@dataclass
class Vocabulary:
    """Words by number. Number 0 stands for unknown words, and before a text's first word for its beginning."""

    hashes: np.ndarray  # of the words 1, 2 ..., ascending
    frequent: np.ndarray  # number -> place in the square table, or -1

    def pairs(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all words, the numbers of the words before them, and each row's first word."""
        hashes, places = hash_words(data, starts)
        # Looking up different hashes in ascending order is several times as fast.
        different, where = np.unique(hashes, return_inverse=True)
        numbers = np.zeros(len(different), np.int64)
        if len(self.hashes):
            found = np.minimum(np.searchsorted(self.hashes, different), len(self.hashes) - 1)
            numbers = np.where(self.hashes[found] == different, found + 1, 0)
        words = numbers[where]
        before = np.zeros_like(words)
        before[1:] = words[:-1]
        before[places[:-1][places[:-1] < len(words)]] = 0
        return words, before, places

    def cells(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Places of pairs in the square table, or -1."""
        first, second = self.frequent[before], self.frequent[words]
        return np.where((first >= 0) & (second >= 0), first * FREQUENT + second, -1)


def learn_vocabulary(texts: DataFrame, min_count: int = MIN_COUNT) -> Vocabulary:
    """All words that occur ``min_count`` times or more in all texts."""
    counts = texts.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count).toArrow()
    hashes, n = counts["word"].to_numpy().astype(np.uint64), counts["n"].to_numpy()
    order = np.argsort(hashes)
    frequent = np.full(len(hashes) + 1, -1, np.int64)
    top = np.lexsort((hashes[order], -n[order]))[:FREQUENT - 1] + 1
    frequent[0], frequent[top] = 0, np.arange(1, len(top) + 1)
    return Vocabulary(hashes[order], frequent)


def _own_counts(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key how often its row holds it."""
    _, where, counts = np.unique((rows << 32) + keys, return_inverse=True, return_counts=True)
    return counts[where]


@dataclass
class WordCounts:
    """Counts in the target, then in the background."""

    words: np.ndarray  # occurrences by word number
    firsts: np.ndarray  # occurrences as the first word of a pair
    cells: np.ndarray  # occurrences of pairs in the square table
    totals: np.ndarray  # all words

    def losses(self, words: np.ndarray, before: np.ndarray, pairs: np.ndarray, own: np.ndarray,
               chosen: np.ndarray) -> np.ndarray:
        """Bits of each word after the one before it, in both models.

        ``pairs`` has the occurrences of the pair in both. ``own`` has those of pair, word and first
        word in the document itself, which don't count; the target has them only if it was ``chosen``.
        """
        alone = (self.words[1, words] - own[1] + 1) / (self.totals[1] + self.words.shape[1])
        out = np.empty((2, len(words)))
        for i, learnt in ((1, 1), (0, chosen)):
            if i == 0:
                alone = (self.words[0, words] - own[1] * learnt + PRIOR * alone) / (self.totals[0] + PRIOR)
            met = self.firsts[i, before] - own[2] * learnt
            after = (pairs[i] - own[0] * learnt) / np.maximum(met, 1)
            out[i] = -np.log2(np.where(met > 0, PAIR_SHARE * after + (1 - PAIR_SHARE) * alone, alone))
        return out


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> WordCounts:
    """Counts in the rows with ``is_target`` and in all rows."""
    width = len(vocabulary.frequent)
    size = 2 * width + FREQUENT ** 2
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), np.int64)
        for batch in batches:
            chosen = batch.column("is_target").to_numpy(zero_copy_only=False)
            for first, last, data, starts in text_chunks(batch.column("text")):
                words, before, places = shared.value.pairs(data, starts)
                target = np.repeat(chosen[first:last], np.diff(places))
                cells = shared.value.cells(words, before)
                ends = places[1:][np.diff(places) > 0] - 1
                pairs = np.flatnonzero(cells >= 0)
                for keys, where in ((words, slice(None)), (words[ends] + width, ends), (cells[pairs] + 2 * width, pairs)):
                    np.add.at(totals[0], keys[target[where]], 1)
                    np.add.at(totals[1], keys, 1)
        found = np.flatnonzero(totals[1])
        for part in np.array_split(found, len(found) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(totals[0, part]), pa.array(totals[1, part])],
                ["place", "target", "background"])

    counts = docs.select("text", "is_target").mapInArrow(
        count, "place bigint, target bigint, background bigint").groupBy("place").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    totals = np.zeros((2, size), np.int64)
    for i, name in enumerate(("target", "background")):
        totals[i, counts["place"].to_numpy()] = counts[name].to_numpy()
    words, lasts, cells = np.split(totals, [width, 2 * width], axis=1)
    # Every word but a text's last is followed by one, and so is every text's beginning.
    firsts = words - lasts
    firsts[:, 0] += lasts.sum(axis=1)
    return WordCounts(words, firsts, cells, words.sum(axis=1))


def _pack(*columns: np.ndarray) -> bytes:
    packed = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [str(i) for i in range(len(columns))])
    with pa.ipc.new_stream(packed, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return packed.getvalue().to_pybytes()


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The packed columns of all rows, one row behind the other."""
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in column]
    return [np.concatenate([c.to_numpy() for c in columns]) for columns in zip(*(t.columns for t in tables))]


def _words_of(part: pa.Table, vocabulary: Vocabulary) -> Iterator[tuple]:
    """``ids, chosen, words, before, places`` for some documents at a time."""
    for batch in part.to_batches():
        chosen = batch.column("is_target").to_numpy(zero_copy_only=False)
        for first, last, data, starts in text_chunks(batch.column("text")):
            yield batch.column("doc_id")[first:last], chosen[first:last], *vocabulary.pairs(data, starts)


def _rare_pairs(texts: Iterable[tuple], vocabulary: Vocabulary) -> np.ndarray:
    """The pairs in some ``_words_of`` that the square table lacks: pair, count in the target, count in all rows."""
    found = []
    for _, chosen, words, before, places in texts:
        rare = vocabulary.cells(words, before) < 0
        pairs, where, n = np.unique(((before << 32) + words)[rare], return_inverse=True, return_counts=True)
        target = np.bincount(where, weights=np.repeat(chosen, np.diff(places))[rare], minlength=len(pairs))
        found.append(np.stack((pairs, target.astype(np.int64), n)))
    return _add_up(np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1))


def _add_up(counted: np.ndarray) -> np.ndarray:
    """Each pair once, in ascending order, with its counts added up."""
    pairs, where = np.unique(counted[0], return_inverse=True)
    return np.stack((pairs, *(np.bincount(where, weights=n, minlength=len(pairs)).astype(np.int64) for n in counted[1:])))


def score_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every document.

    The target are the rows of ``docs`` whose ``is_target`` is true, the background are all rows. Losses
    are bits per word and ``score`` is target minus background, so a low score is close to the
    target. A text without words, or NULL, has NULL losses and score. Repeated
    rows are each scored and each counted. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    counts = count_words(docs, vocabulary)
    groups = int(counts.totals[1]) // GROUP_WORDS + 1
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, counts))

    def group_of(pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.astype(np.uint64)) % np.uint64(groups)).astype(np.int32)

    def ask(part: pa.Table) -> pa.Table:
        counted = _rare_pairs(_words_of(part, shared.value[0]), shared.value[0])
        group = group_of(counted[0])
        found = np.unique(group)

        def pack(own: np.ndarray) -> bytes:
            """Pairs are in ascending order; the steps between them take less room."""
            return _pack(np.diff(own[0], prepend=0), *own[1:].astype(np.int32))

        return pa.table({"part": pa.array(np.full(len(found), part["part"][0].as_py()), pa.int32()), "group": pa.array(found),
                         "pairs": pa.array([pack(counted[:, group == i]) for i in found], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        """What each part asked for, in the same order."""
        asked = [np.stack(_unpack(group["pairs"][i:i + 1])) for i in range(len(group))]
        for steps in asked:
            np.cumsum(steps[0], out=steps[0])
        totals = _add_up(np.concatenate(asked, axis=1))
        return pa.table({"part": group["part"], "group": group["group"], "counts": pa.array(
            [_pack(*totals[1:, np.searchsorted(totals[0], a[0])]) for a in asked], pa.binary())})

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        vocabulary, counts = shared.value
        texts = list(_words_of(part, vocabulary))
        pairs, totals = np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
        if len(answers):
            pairs = _rare_pairs(texts, vocabulary)[0]
            totals = np.empty((2, len(pairs)), np.int64)
            totals[:, np.argsort(group_of(pairs), kind="stable")] = _unpack(answers.sort_by("group")["counts"])
        scored = []
        for ids, chosen, words, before, places in texts:
            rows = np.repeat(np.arange(len(ids)), np.diff(places))
            different, same = np.unique((before << 32) + words, return_inverse=True)
            found = np.searchsorted(pairs, different)
            _, once, n = np.unique((rows << 32) + same, return_index=True, return_counts=True)
            own = np.stack((n, _own_counts(rows, words)[once], _own_counts(rows, before)[once]))
            words, before, rows = words[once], before[once], rows[once]
            cells = vocabulary.cells(words, before)
            both = counts.cells[:, cells]
            rare = cells < 0
            both[:, rare] = totals[:, found[same[once[rare]]]]
            losses = n * counts.losses(words, before, both, own, chosen[rows])
            scored.append(pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(places)), *(pa.array(np.bincount(rows, weights=x, minlength=len(ids))) for x in losses)],
                schema=_SCORES))
        return pa.Table.from_batches(scored, _SCORES)

    parts = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    answers = parts.groupBy("part").applyInArrow(ask, "part int, group int, pairs binary").groupBy("group").applyInArrow(
        answer, "part int, group int, counts binary")
    scores = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, "doc_id bigint, n_words bigint, near double, far double")
    near, far = (F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")) for c in ("near", "far"))
    return scores.select("doc_id", "n_words", near.alias("target_loss"), far.alias("background_loss"), (near - far).alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents against those that are labelled as good.

    A Bloom filter of the labels picks the documents that are joined to them; the texts of all others stay where
    they are. The join is the same for any number of labels.
    """
    docs = docs.select("doc_id", "text")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct()
    key, words = F.xxhash64("doc_id"), bloom.words_for(good.count())
    listed = bloom.might_contain(bloom.build(good, key, words), key, words)
    marked = docs.where(listed).join(good.hint("merge"), "doc_id", "left").unionByName(
        docs.where(~listed).withColumn("is_target", F.lit(False)))
    return score_texts(marked, learn_vocabulary(docs))
