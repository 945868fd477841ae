"""Pack texts into token sequences of one length, with as little room left over as possible.

Every partition packs its own pieces: the longest first, each into the fullest sequence that still has room for
it. That leaves nearly full sequences, which are done, and a few emptier ones. These are the items of
further rounds: neighbouring partitions put theirs together and pack them in the same way, and so on up
a tree.

At most one sequence of a partition is half empty, for two such would have been one. Every merge needs a half
empty one, so it is enough to hand on as many of the emptiest as there are partitions in a round. No task
of any round sees more than ``FAN * FAN`` sequences.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.columns import whole_row
from salescope.sources.sinks import stored

#: Tokens of a sequence, and the token that ends a text.
LENGTH, END = 1024, 2
#: Partitions, or groups of them, whose emptiest sequences are merged at a time.
FAN = 16
#: Pieces that a task packs at once. Sequences with room stay open for the next ones.
ROUND = 1 << 18
#: Tokens that are handed on at once.
BATCH_TOKENS = 1 << 20

#: How the vocabulary splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every text: its tokens and ``end``, cut only if longer than ``length``.

    ``vocabulary`` is a file of byte-pair ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names. Of a text that is cut, the first piece may be shorter. ``ids`` are little-endian 32-bit numbers;
    ``start`` counts the text's tokens before them. Names of special tokens are ordinary text. A NULL or empty text is ``end`` alone.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, rows, tokens = _encoding(ranks.value), [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u4")
                limits = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(limits, limits[1:]))]
                tokens += len(ids)
                if tokens > BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, tokens = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


class Sequences:
    """Open sequences by the room they have left."""

    def __init__(self, length: int):
        self.length = length
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.rooms = 0  # bit r is set if a sequence has room r
        self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Number and offset of the fullest sequence with room for ``size``, or of a new one."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, number = self.length, self.made
            self.made += 1
        if room > size:
            self.by_room[room - size].append(number)
            self.rooms |= 1 << (room - size)
        return number, self.length - room

    def emptiest(self, n: int) -> list[tuple[int, int]]:
        """Number and room of up to ``n`` sequences."""
        found = []
        for room in range(self.length, 0, -1):
            found += [(number, room) for number in self.by_room[room][:n - len(found)]]
            if len(found) == n:
                break
        return found


def _pack_partitions(pieces: DataFrame, length: int) -> DataFrame:
    """Every row with ``sequence, offset`` in its partition, and a row with ``room`` for each sequence that may be merged."""
    source = pieces.select(whole_row(pieces), F.col("length").cast("bigint").alias("length"))
    schema = T.StructType([T.StructField("row", source.schema["row"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("sequence", "offset", "room", "task"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        sequences, held, rows, kind = Sequences(length), [], 0, None

        def lay_out(row: pa.Array, sequence: list, offset: list | None, room: list | None) -> pa.RecordBatch:
            columns = [np.array(sequence, np.int64) + (task << 40), offset, room, [task] * len(row)]
            return pa.RecordBatch.from_arrays(
                [row, *(pa.nulls(len(row), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns)], schema.names)

        def flush() -> Iterator[pa.RecordBatch]:
            sizes = np.concatenate([b.column("length").to_numpy() for b in held])
            if len(sizes) and not 0 < sizes.min() <= sizes.max() <= length:
                raise ValueError(f"a piece must have 1 to {length} tokens")
            places = np.empty((len(sizes), 2), np.int64)
            for i in np.argsort(-sizes, kind="stable").tolist():
                places[i] = sequences.place(int(sizes[i]))
            first = 0
            for batch in held:
                part = places[first:first + len(batch)]
                yield lay_out(batch.column("row"), part[:, 0], part[:, 1], None)
                first += len(batch)

        for batch in batches:
            held.append(batch)
            rows, kind = rows + len(batch), batch.schema.field("row").type
            if rows >= ROUND:
                yield from flush()
                held, rows = [], 0
        if held:
            yield from flush()
        if kind is not None:
            open_ones = sequences.emptiest(FAN)
            yield lay_out(pa.nulls(len(open_ones), kind), [n for n, _ in open_ones], None, [r for _, r in open_ones])

    return source.mapInArrow(pack, schema)


def _merge(open_ones: DataFrame, length: int) -> DataFrame:
    """``part, sequence, shift``: sequences that are moved behind others, round by round up the tree.

    ``open_ones`` has ``task, sequence, room``. A merged sequence carries its parts along; there are at most ``length`` of them.
    """
    schema = "task bigint, room bigint, parts array<struct<part: bigint, shift: bigint>>, goes_on boolean"

    def merge(group: pa.Table) -> pa.Table:
        sequences = Sequences(length)
        merged: dict[int, list] = {}
        rows = sorted(group.to_pylist(), key=lambda r: (r["room"], r["parts"][0]["part"]))
        for row in rows:
            number, offset = sequences.place(length - row["room"])
            merged.setdefault(number, []).extend({"part": p["part"], "shift": p["shift"] + offset} for p in row["parts"])
        rooms = {n: room for room, numbers in enumerate(sequences.by_room) for n in numbers}
        further = {n for n, _ in sequences.emptiest(FAN)}
        return pa.Table.from_pylist(
            [{"task": rows[0]["task"] // FAN, "room": rooms.get(n, 0), "parts": parts, "goes_on": n in further}
             for n, parts in merged.items()],
            pa.schema([("task", pa.int64()), ("room", pa.int64()),
                       ("parts", pa.list_(pa.struct([("part", pa.int64()), ("shift", pa.int64())]))), ("goes_on", pa.bool_())]))

    level = open_ones.select("task", "room", F.array(F.struct(
        F.col("sequence").alias("part"), F.lit(0).cast("bigint").alias("shift"))).alias("parts"))
    groups, done = (open_ones.agg(F.max("task")).first()[0] or 0) + 1, []
    while True:
        level = stored(level.groupBy(F.floor(F.col("task") / FAN)).applyInArrow(merge, schema))
        groups = -(-groups // FAN)
        done.append(level if groups == 1 else level.where("not goes_on"))
        if groups == 1:
            break
        level = level.where("goes_on").drop("goes_on")
    moved = functools.reduce(DataFrame.unionByName, done).where(F.size("parts") > 1)
    return moved.select(F.col("parts")[0]["part"].alias("into"), F.inline("parts")).where("part != into")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row; ``length`` says how many tokens it has.

    The rows of a sequence lie one behind the other from offset 0 and have ``length`` tokens at most. Columns of the added
    names are replaced. A row that is longer, or has no token, fails the job.
    """
    pieces = pieces.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    packed = stored(_pack_partitions(pieces, length))
    moved = _merge(packed.where("room is not null"), length)
    rows = packed.where("room is null").join(moved.withColumnRenamed("part", "sequence"), "sequence", "left")
    return rows.select("row.*", F.coalesce("into", "sequence").alias("sequence_id"),
                       (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of every sequence, ready for training."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.reduce(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def packing_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every text lies, with a checksum of its tokens in their place."""
    pieces = token_pieces(docs, vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
