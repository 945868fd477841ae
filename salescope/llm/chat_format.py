"""Render conversations as training text with turn markers, so that it reads back exactly.

A turn is ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new
line. A deterministic parser reads every rendered turn again. If it doesn't
find exactly that turn, the text holds something that looks like markup, and what conflicts
is escaped until the parser gives back the source: a backslash goes between ``<`` and
``|``, and one more where there are some already.

Turns are rendered where they lie. The rows of a conversation, in
order, are its text, so a conversation of any length needs no more memory than one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """``role, text, start, end`` of every turn, or None if it isn't a run of turns.

    A turn mark inside a role or a text must be escaped; otherwise it isn't one either.
    ``start`` and ``end`` limit the text as it was rendered.
    """
    turns, place = [], 0
    while place < len(rendered):
        header = rendered.find("\n", place)
        end = rendered.find(END, header)
        if not rendered.startswith(START, place) or header < 0 or end < 0 or not rendered.startswith("\n", end + len(END)):
            return None
        if START in rendered[place + len(START):end] or END in rendered[place:header]:
            return None
        role = rendered[place + len(START):header].replace(LINE_BREAK, "\n")
        turns.append((unescape(role), unescape(rendered[header + 1:end]), header + 1, end))
        place = end + len(END) + 1
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn and the limits of its text in it."""
    for header, body in (
            (role, text), (role, escape(text)), (escape(role).replace("\n", LINE_BREAK), escape(text))):
        rendered = f"{START}{header}\n{body}{END}\n"
        turns = parse(rendered)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return rendered, turns[0][2], turns[0][3]
    raise ValueError("an escaped turn must read back")


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted, loss_start, loss_end`` to every turn.

    The loss mask covers characters ``loss_start`` up to ``loss_end`` of ``formatted``: the text
    of turns whose role is ``learn_from``, and nothing of others. A NULL text or role is
    empty. Columns of the added names are replaced.
    """
    added = [T.StructField("formatted", T.StringType()), T.StructField("loss_start", T.IntegerType()),
             T.StructField("loss_end", T.IntegerType())]
    names = [c for c in turns.columns if c not in [f.name for f in added]]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                rendered, start, end = render_turn(role or "", text or "")
                texts.append(rendered)
                starts.append(start)
                ends.append(end if role == learn_from else start)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())], [*names, *(f.name for f in added)])

    return turns.select(*names).mapInArrow(render, T.StructType([*(turns.schema[n] for n in names), *added]))


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.source, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.source.update(f"{role}\n{text}\n".encode())
        learnt = unescape(formatted[start:end])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conversation, "n_turns": self.turns, "turns_sha256": self.source.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its formatted text alone.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` the text under the loss
    mask. Turns are taken by ``turn``, NULL first; equal ones by their formatted text. Turns
    without a ``conv_id`` are one conversation. Sorted rows are streamed, so a conversation may have any number of turns.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint")
    arrow = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != row[0]:
                    if current:
                        done.append(current.row())
                    current = _Digest(row[0])
                current.add(*row[1:])
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=arrow)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").select(
        "conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
