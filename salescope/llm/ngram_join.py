"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Candidates come from a pigeonhole argument. The universe of shingle hashes is cut into
ranges, so that every set falls into segments. Two sets that are similar enough differ
in few shingles; with more segments than that, some segments must be equal. Each band of
set sizes has its own cut, and each set is indexed in the bands where a
partner may lie.

A band's cut is chosen by cost. Large sets index every segment as it is, with some
to spare: of these a set leaves out those that most other sets share, such as those
within a well-known passage, and still meets every partner. Small sets, whose short
segments would often be empty, have half as many segments and index each of them
together with its one-deletion neighbourhood.

Sets that share an indexed segment form clusters. Within a cluster all sets are
compared exactly; a large cluster is compared block by block, so no task
holds more than two blocks. Only the links that hold a cluster together leave a task.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm import bloom
from salescope.llm.arrays import mix
from salescope.llm.columns import filled, whole_row
from salescope.llm.shingles import set_key, shingle_sets
from salescope.operators.clusters import connected_components
from salescope.sources.sinks import shared_dir

#: Sets and shingles of one block, on average.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
#: Unwanted partners that a set would meet by an empty segment, for the choice of a cut.
CROWD = 10_000


@dataclass(frozen=True)
class Cut:
    """How the sets of one size band are cut into segments."""

    smallest: int
    largest: int
    segments: int
    spare: int  # segments that a set may leave out
    deletions: bool  # index one-deletion neighbourhoods


def _differ(largest: int, percent: int) -> int:
    """Shingles by which two similar sets of at most ``largest`` may differ."""
    return 2 * largest * (100 - percent) // (100 + percent)


def _choose_cut(smallest: int, largest: int, percent: int) -> Cut:
    differ = _differ(largest, percent)
    if not differ:
        return Cut(smallest, largest, 1, 0, False)
    spare = max(1, differ // 4)
    plain = differ + 1 + spare
    if differ > 99:  # neither fault can happen, and deletions cost more
        return Cut(smallest, largest, plain, spare, False)
    empty = plain * (1 - 1 / plain) ** smallest
    crowded = 1 - sum(math.exp(-empty) * empty ** k / math.factorial(k) for k in range(spare + 1))
    halved = differ // 2 + 1
    part = 1 / halved
    short = halved * ((1 - part) ** smallest + smallest * part * (1 - part) ** (smallest - 1))
    if halved + largest + CROWD * short < plain + CROWD * crowded:
        return Cut(smallest, largest, halved, 0, True)
    return Cut(smallest, largest, plain, spare, False)


@functools.cache
def size_bands(percent: int) -> list[Cut]:
    """Bands of set sizes, each reaching a quarter above its smallest size."""
    bands, smallest = [], 1
    while smallest < 1 << 31:
        largest = smallest * 5 // 4
        bands.append(_choose_cut(smallest, largest, percent))
        smallest = largest + 1
    return bands


@functools.cache
def _limits(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(1, segments)], np.uint64)


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Indexed values of one set in each of its bands, with how many of them it may leave out."""
    bands, n = size_bands(percent), len(shingles)
    scrambled = mix(shingles)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scrambled)))
    for number, cut in enumerate(bands):
        if cut.largest < n:
            continue
        if cut.smallest * percent > n * 100:
            break
        ends = np.concatenate(([0], np.searchsorted(shingles, _limits(cut.segments)), [n]))
        sums = running[ends[1:]] - running[ends[:-1]]
        place = np.arange(1, cut.segments + 1, dtype=np.uint64) << np.uint64(8) | np.uint64(number)
        spare = cut.spare
        if cut.deletions:
            of = np.repeat(np.arange(cut.segments), np.diff(ends))
            sums = np.concatenate((sums, sums[of] - scrambled))
            place = np.concatenate((place, place[of]))
        elif spare:
            # Empty segments are the most common ones and are the first to be left out.
            empty = np.flatnonzero(ends[1:] == ends[:-1])[:spare]
            sums, place = np.delete(sums, empty), np.delete(place, empty)
            spare -= len(empty)
        yield mix(sums + mix(place)) & ~np.uint64(255) | np.uint64(number), spare


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_key(s)) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("copy"), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([key for _, key in sets], pa.int64())], ["doc_id", "copy", "n_shingles", "set_key"])


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Every non-empty set once per task."""
    seen = set()
    for batch in batches:
        for shingles in shingle_sets(batch.column("text")):
            key = set_key(shingles)
            if len(shingles) and key not in seen:
                seen.add(key)
                yield key, shingles


def _signature_rows(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            counts = [len(v) for v, _, _ in held]
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([v for v, _, _ in held]).astype(np.int64)),
                pa.array(np.repeat(np.array([k for _, k, _ in held], np.int64), counts)),
                pa.array(np.repeat(np.array([s for _, _, s in held], np.int32), counts))],
                ["signature", "set_key", "spare"])

        for key, shingles in _new_sets(batches):
            for values, spare in signatures(shingles, percent):
                held.append((values, key, spare))
                size += len(values)
            if size > 50_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()
    return rows


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, sets, size = [], [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    for key, shingles in _new_sets(batches):
        keys.append(key)
        sets.append(shingles.tobytes())
        size += len(shingles)
        if size > 1 << 18:
            yield flush()
            keys, sets, size = [], [], 0
    if keys:
        yield flush()


def link_matrix(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar, counted exactly."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(tokens := np.concatenate(sets), kind="stable")
    owner, ranked = np.repeat(np.arange(len(sets)), sizes)[order], tokens[order]
    number = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
    common = np.bincount(number) > 1
    owner, number = owner[common[number]], (np.cumsum(common) - 1)[number[common[number]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    step = 1 << 12
    for first in range(0, int(common.sum()), step):
        a, b = np.searchsorted(number, [first, first + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], number[a:b] - first] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each set the first one that links lead to."""
    roots = np.arange(len(linked))
    while True:
        least = np.where(linked, roots[None, :], len(linked)).min(axis=1)
        least = np.minimum(least, roots)
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        keys, first = np.unique(group.column("set_key").to_numpy(), return_index=True)
        packed = group.column("shingles")
        sets = [np.frombuffer(packed[i].as_py(), np.uint64) for i in first.tolist()]
        roots = _roots(link_matrix(sets, percent))
        found = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"src": pa.array(keys[found]), "dst": pa.array(keys[roots[found]])})
    return compare


def _copy() -> Column:
    return F.xxhash64(filled("text"))


def _candidate_edges(texts: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: sets that share a segment which neither leaves out, as a star per segment."""
    rows = texts.mapInArrow(_signature_rows(percent), "signature bigint, set_key bigint, spare int")
    bucket = Window.partitionBy("signature")
    shared = rows.select(
        "*", F.min("set_key").over(bucket).alias("first"), F.max("set_key").over(bucket).alias("last"),
        F.count(F.lit(1)).over(bucket).alias("shared_by")).where("first != last")
    shared = shared.groupBy("signature", "set_key").agg(
        *[F.first(c).alias(c) for c in ("spare", "first", "shared_by")])
    band = F.col("signature").bitwiseAND(F.lit(255))
    commonest = Window.partitionBy("set_key", band).orderBy(F.desc("shared_by"), "signature")
    kept = shared.withColumn("rank", F.row_number().over(commonest)).where("rank > spare")
    return kept.where("set_key != first").select(F.col("set_key").alias("src"), F.col("first").alias("dst")).distinct()


def _components(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, copy, n_shingles, set_key`` of every row, and ``set_key, label`` of every set with words.

    ``copy`` tells texts with the same id apart.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", _copy().alias("copy"))
    described = texts.mapInArrow(
        _describe, "doc_id bigint, copy bigint, n_shingles bigint, set_key bigint").checkpoint()
    edges = _candidate_edges(texts.select("text"), percent).checkpoint()
    touched = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    clusters = connected_components(touched, edges)

    sizes = described.groupBy("set_key").agg(F.first("n_shingles").alias("n"))
    clusters = clusters.withColumnRenamed("id", "set_key").join(sizes, "set_key")
    blocks = clusters.groupBy("label").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    clusters = clusters.select("set_key", "label").join(blocks, "label").checkpoint()
    words = bloom.words_for(clusters.count())
    key = F.xxhash64("set_key")
    members = texts.select("text").mapInArrow(_set_rows, "set_key bigint, shingles binary").where(
        bloom.might_contain(bloom.build(clusters, key, words), key, words)).join(clusters, "set_key")
    own = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = members.groupBy("label", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    links = pairs.applyInArrow(_compare(percent), "src bigint, dst bigint").checkpoint()

    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    labels = described.where("set_key != 0").select("set_key").distinct().join(
        linked.withColumnRenamed("id", "set_key"), "set_key", "left")
    return described, labels.select("set_key", F.coalesce("label", "set_key").alias("label"))


def link_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that links
    lead to. Equal texts always link; a text without words, or NULL, is linked with nothing. A NULL
    id is carried along and never names a component that has another id. Repeated rows are
    all returned. An empty table gives an empty result, and other columns are ignored.
    """
    described, labels = _components(docs, percent)
    ids = described.groupBy("set_key").agg(F.min("doc_id").alias("least_id")).join(labels, "set_key")
    least = ids.groupBy("label").agg(F.min("least_id").alias("component_id"))
    named = ids.join(least, "label").select("set_key", "component_id")
    return described.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest ``doc_id``.

    Groups are the components of ``link_similar``. A row without an id stays only if no other of its group
    has one. Texts without words are similar to nothing and stay; of rows that agree in id and text one stays.
    """
    described, labels = _components(docs, percent)
    choice = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "copy")
    best = described.groupBy("set_key").agg(F.min(choice).alias("best")).join(labels, "set_key")
    best = best.groupBy("label").agg(F.min("best").alias("best")).select("best.doc_id", "best.copy")
    best = best.unionByName(described.where("set_key = 0").select("doc_id", "copy")).distinct()
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("own_id"), _copy().alias("own_copy"))
    return rows.join(best, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_copy") == F.col("copy")), "left_semi"
                     ).dropDuplicates(["own_id", "own_copy"]).select("row.*")
