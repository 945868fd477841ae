"""Drop lines that many documents repeat, such as menus, notices and footers.

Every long line travels as a hash with its document and position. The hashes are
range-partitioned and sorted by document, newest first, so that a single pass
over each partition meets the first occurrence of a line before all others. A line
shared by very many documents may fill several partitions; a summary of each partition's
outermost lines, two rows at most, tells its neighbours what they
need to know. What comes back is a compressed bitmap per document that says which
lines to keep. Texts are never moved to compare them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.columns import BLANKS, filled, lower_ascii, whole_row
from salescope.sources.sinks import shared_dir

MIN_CHARS = 40
MIN_DOCS = 5

_LINE = ["line", "check", "doc", "copy", "place"]


def _text_key() -> Column:
    return F.xxhash64(filled("text"))


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of all long lines, sorted by line and then by document, largest id first."""
    lines = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), _text_key().alias("copy"),
        F.posexplode(F.split(filled("text"), "\n", -1)).alias("place", "text"))
    key = lower_ascii(F.btrim("text", F.lit(BLANKS)))
    lines = lines.select("doc", "copy", "place", key.alias("key")).where(F.char_length("key") >= min_chars)
    lines = lines.select(F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("check"), "doc", "copy", "place")
    order = ["line", "check", F.desc("doc")]
    return lines.repartitionByRange(*order).sortWithinPartitions(*order, "copy", "place")


@dataclass
class _Runs:
    """Consecutive rows of equal lines."""

    line: np.ndarray
    check: np.ndarray
    docs: np.ndarray  # different documents
    newest: np.ndarray  # largest document
    of: np.ndarray  # run of each row


def _runs(rows: np.ndarray) -> _Runs:
    line, check, doc = rows[:, 0], rows[:, 1], rows[:, 2]
    new = np.ones(len(rows), bool)
    new[1:] = (line[1:] != line[:-1]) | (check[1:] != check[:-1])
    other = new.copy()
    other[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(new)
    return _Runs(line[starts], check[starts], np.add.reduceat(other.astype(np.int64), starts), doc[starts],
                 np.cumsum(new) - 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy().astype(np.int64) for c in _LINE], axis=1)


def _outermost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last line of a partition, with their documents in it."""
    found: list[list[int]] = []
    last_doc = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _matrix(batch)
        runs = _runs(rows)
        for i in sorted({0, len(runs.line) - 1}):
            key, docs = [runs.line[i], runs.check[i]], runs.docs[i]
            if found and found[-1][:2] == key:
                found[-1][2] += docs - (i == 0 and runs.newest[0] == last_doc)
            else:
                found = found[:1] + [[*key, docs, runs.newest[i]]]
        last_doc = rows[-1, 2]
    part = TaskContext.get().partitionId()
    columns = np.array(found, np.int64).reshape(-1, 4)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), part)), *(pa.array(columns[:, i]) for i in range(4))],
        ["part", "line", "check", "docs", "newest"])


@dataclass
class _Judge:
    """Streams sorted rows and lets those pass that are to be dropped."""

    min_docs: int
    spanning: dict[tuple[int, int], tuple[int, int]]  # lines of several partitions: documents, largest one
    waiting: np.ndarray = field(default_factory=lambda: np.zeros((0, len(_LINE)), np.int64))
    settled: tuple[int, int, int] | None = None  # a repeated line that has not ended yet, and its largest document

    def judge(self, rows: np.ndarray, ended: bool) -> np.ndarray:
        rows = np.concatenate((self.waiting, rows))
        self.waiting = rows[:0]
        if not len(rows):
            return rows
        runs = _runs(rows)
        for i in sorted({0, len(runs.line) - 1}):
            known = self.spanning.get((int(runs.line[i]), int(runs.check[i])))
            if known:
                runs.docs[i], runs.newest[i] = known
        if self.settled and self.settled[:2] == (runs.line[0], runs.check[0]):
            runs.docs[0], runs.newest[0] = self.min_docs, self.settled[2]
        repeated = runs.docs >= self.min_docs
        drop = repeated[runs.of] & (rows[:, 2] != runs.newest[runs.of])
        self.settled = (runs.line[-1], runs.check[-1], runs.newest[-1]) if repeated[-1] else None
        if not repeated[-1] and not ended:  # rows of fewer than min_docs documents
            self.waiting = rows[runs.of == len(runs.line) - 1]
        return rows[drop]


def _keep_bitmap(places: list[int]) -> bytes:
    """One bit per line, 1 to keep it, in whole bytes up to the last dropped line. Later lines stay."""
    keep = np.ones((max(places) // 8 + 1) * 8, bool)
    keep[places] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc, copy, keep``: a bitmap for each document that loses lines."""
    shared_dir(docs.sparkSession)
    lines = _line_rows(docs, min_chars).checkpoint()
    edges = lines.mapInArrow(_outermost, "part bigint, line bigint, check bigint, docs bigint, newest bigint")
    spanning: dict[tuple[int, int], tuple[int, int]] = {}
    parts: dict[tuple[int, int], int] = {}
    for row in sorted(edges.collect()):  # two rows per partition at most
        key = (row["line"], row["check"])
        total, newest = spanning.get(key, (0, row["newest"]))
        spanning[key] = total + row["docs"], newest
        parts[key] = parts.get(key, 0) + 1
    spanning = {k: v for k, v in spanning.items() if parts[k] > 1}

    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(min_docs, spanning)
        out = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(rows[:, 2]), pa.array(rows[:, 3]), pa.array(rows[:, 4].astype(np.int32))], ["doc", "copy", "place"])
        for batch in batches:
            yield out(judge.judge(_matrix(batch), ended=False))
        yield out(judge.judge(np.zeros((0, len(_LINE)), np.int64), ended=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = [_keep_bitmap(places) for places in batch.column("places").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("copy"), pa.array(bitmaps, pa.binary())], ["doc", "copy", "keep"])

    places = lines.mapInArrow(dropped, "doc bigint, copy bigint, place int").groupBy("doc", "copy").agg(
        F.collect_set("place").alias("places"))
    return places.mapInArrow(pack, "doc bigint, copy bigint, keep binary")


def _apply(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its lines before, and how many went."""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without repeated lines, with ``n_lines`` before and ``n_dropped``.

    Lines are alike when they agree after stripping ASCII white space and lower-casing A-Z. One of at
    least ``min_chars`` characters that ``min_docs`` documents hold stays only in the
    document with the largest ``doc_id``, there as often as it occurs. Rows with the same id
    are one document; rows without an id are together one document that never wins. A NULL text is one empty
    line and becomes empty. Columns of the added names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    joined = docs.select(
        whole_row(docs, ["text", "n_lines", "n_dropped"]), "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
        _text_key().alias("copy")).join(bitmaps, ["doc", "copy"], "left").select("row", "text", "keep")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_apply(text or "", keep) for text, keep in zip(
                batch.column("text").to_pylist(), batch.column("keep").to_pylist())]
            texts, lines, gone = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
                ["row", "text", "n_lines", "n_dropped"])

    schema = T.StructType([joined.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(shorten, schema).select(
        *["text" if n == "text" else F.col("row")[n].alias(n) for n in names], "n_lines", "n_dropped")


def line_report(docs: DataFrame) -> DataFrame:
    """Lines of every document, how many it loses, and the SHA-256 of what stays."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
