"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or nothing at all. Turns
can be kept, given another role, deleted or inserted. All ways to do so are paths through a lattice whose
nodes say how many turns are dealt with and which role may come next. The cheapest path is searched from both ends at
once: two heaps meet in the middle, all crossings of equal cost are finished, and of these the one whose edits
come first in the alphabet is taken.

Rows are streamed. First come those of a conversation without their texts, a byte each, which settle the edits;
its texts follow and are passed on one by one.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.columns import BLANKS, filled

#: What each edit costs: delete, insert, keep, change the role. A turn that ends in mid-sentence costs one more unless it is deleted.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Turns that are searched at once. A longer conversation is searched part by part, for every state it may be in between.
PART = 256
#: Role after role: what may follow as it is, and what a changed or inserted turn becomes.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_MADE = (USER, USER, ASSISTANT, USER)
_ENDS = (START, ASSISTANT)
_NAMES = {USER: "user", ASSISTANT: "assistant"}

_FAULTS = ("", "truncated", "blank", "duplicate")
_BATCH = 10_000

TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()),
                         ("edit", pa.string()), ("new_role", pa.string()), ("text", pa.string())])


def _steps(codes: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """``cost, edit, row, state`` of every edit that is possible next."""
    yield COSTS["I"], "I", row, _MADE[state]
    if row < len(codes) // 2:
        initial, fault = codes[2 * row], int(codes[2 * row + 1])
        yield COSTS["D"], "D", row + 1, state
        if fault < 2:
            yield COSTS["R"] + fault, "R", row + 1, _MADE[state]
            if initial in _KEPT[state]:
                yield COSTS["K"] + fault, "K", row + 1, _KEPT[state][initial]


def _steps_back(codes: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """``cost, edit, row, state`` of every edit that leads here, with where it comes from."""
    made_from = [before for before in range(4) if _MADE[before] == state]
    yield from ((COSTS["I"], "I", row, before) for before in made_from)
    if row:
        initial, fault = codes[2 * row - 2], int(codes[2 * row - 1])
        yield COSTS["D"], "D", row - 1, state
        if fault < 2:
            yield from ((COSTS["R"] + fault, "R", row - 1, before) for before in made_from)
            yield from ((COSTS["K"] + fault, "K", row - 1, before) for before in range(4)
                        if _KEPT[before].get(initial) == state)


@functools.lru_cache(1 << 14)
def search(codes: str, start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost and edits from ``start`` to one of ``goals``, or None if there is no way.

    ``codes`` has two characters for each turn: the initial of its role and the number of its fault. Paths of equal cost to one node
    differ before either ends, so the lesser of them stays the lesser whatever follows.
    """
    n = len(codes) // 2
    labels = ({(0, start): (0, "")}, {(n, goal): (0, "") for goal in goals})
    settled: tuple[set, set] = (set(), set())
    # Equal costs are taken in the order of rows: an edit that costs nothing always moves on by one.
    heaps = ([(0, 0, start)], [(0, 0, goal) for goal in goals])
    best = None
    while True:
        tops = [heap[0][0] if heap else math.inf for heap in heaps]
        if min(tops) == math.inf or best and sum(tops) > best[0]:
            return best
        side = int(tops[1] < tops[0])
        mine, theirs = labels[side], labels[1 - side]
        _, passed, state = heapq.heappop(heaps[side])
        node = (n - passed if side else passed, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, edits = mine[node]
        crossings = [(cost, edits, node)] if node in settled[1 - side] else []
        for more, edit, *to in (_steps_back if side else _steps)(codes, *node):
            to, label = tuple(to), (cost + more, edit + edits if side else edits + edit)
            if to in settled[1 - side]:
                crossings.append((*label, to))
            if to not in mine or label < mine[to]:
                mine[to] = label
                heapq.heappush(heaps[side], (label[0], n - to[0] if side else to[0], to[1]))
        for cost, edits, at in crossings:
            further, rest = theirs[at]
            whole = (cost + further, rest + edits if side else edits + rest)
            best = min(best, whole) if best else whole


def cheapest_edits(codes: str) -> str:
    """One letter for each edit, in order; of equally cheap ways the first in the alphabet."""
    ways = {START: (0, "")}
    for first in range(0, len(codes) or 1, 2 * PART):
        part = codes[first:first + 2 * PART]
        ends = [_ENDS] if first + len(part) == len(codes) else [(state,) for state in range(4)]
        onward = {}
        for goals in ends:
            found = [(cost + way[0], edits + way[1]) for state, (cost, edits) in ways.items()
                     if (way := search(part, state, goals))]
            if found:
                onward[goals[0]] = min(found)
        ways = onward
    return ways[START][1]


def _classified(turns: DataFrame) -> DataFrame:
    """Every turn twice: without its text but with its fault, and with its text. The former come first."""
    turns = turns.select("conv_id", "turn", filled("role").alias("role"), filled("text").alias("text")).withColumn(
        "key", F.sha2("text", 256))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    seen = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    short = turns.select("conv_id", "turn", "role", "key", end.alias("end")).withColumn("copy", F.row_number().over(seen))
    fault = F.when(F.col("end") == "", 2).when(F.col("copy") > 1, 3).when(~F.col("end").isin(".", "!", "?"), 1).otherwise(0)
    none = F.lit(None)
    rows = short.select("conv_id", "turn", "role", "key", "copy", fault.alias("fault"), none.cast("string").alias("text")).unionByName(
        turns.select("conv_id", "turn", "role", "key", none.cast("int").alias("copy"), none.cast("int").alias("fault"), "text"))
    order = ["conv_id", F.col("text").isNotNull(), F.asc_nulls_first("turn"), "role", "key", "copy"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "fault", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn, and those to insert, in order, with ``fault``, ``edit`` and ``new_role``.

    Turns are taken by ``turn``, NULL first, and equal ones by role. The first fault of each counts: ``blank``, ``duplicate`` of an
    earlier turn with the same role and text, or ``truncated``, which doesn't end with a full stop, exclamation or question mark.
    Blank and duplicate turns are always deleted. ``edit`` is D, I, K or R as in ``COSTS``; the repaired conversation are the rows that
    aren't deleted, with ``new_role`` and ``text``. NULL as a role or text is empty; turns without ``conv_id`` are one
    conversation. Other columns are left out. Rows of one conversation lie together and in order in a partition.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, codes, edits, place, state = None, [], None, 0, START

        def insert() -> None:
            nonlocal place, state
            while edits and edits[place:place + 1] == "I":
                state = _MADE[state]
                rows.append((current, None, None, None, "I", _NAMES[state], ""))
                place += 1

        for batch in batches:
            for conversation, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    if edits is not None:
                        insert()
                        codes, edits, place, state = [], None, 0, START
                    current = conversation
                    codes.append(f"{role[:1] or ' '}{fault}")
                    continue
                if edits is None:
                    edits, done = cheapest_edits("".join(codes)), 0
                insert()
                edit, new_role = edits[place], None
                if edit == "K":
                    state, new_role = _KEPT[state][role[0]], role
                elif edit == "R":
                    state = _MADE[state]
                    new_role = _NAMES[state]
                rows.append((conversation, turn, role, _FAULTS[int(codes[done][1])] or None, edit, new_role, text))
                place, done = place + 1, done + 1
            if len(rows) > _BATCH:
                yield _batch(rows, TURN_SCHEMA)
                rows = []
        insert()
        yield _batch(rows, TURN_SCHEMA)

    return _classified(turns).mapInArrow(
        repair, "conv_id bigint, turn bigint, role string, fault string, edit string, new_role string, text string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Summary:
    """Counts over the turns of one conversation, as they pass."""

    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, conversation: int | None):
        self.conversation, self.faults = conversation, dict.fromkeys(_FAULTS[1:], 0)
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.repaired, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, fault: str | None, edit: str, new_role: str | None, text: str) -> None:
        self.cost += COSTS[edit] + (fault == "truncated" and edit != "D")
        self.audit.append(edit)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if edit != "D":
            self.repaired.update(f"{chr(10) * self.begun}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conversation, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.repaired.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired text for each ``conv_id`` of ``conversations``.

    ``gaps`` are missing turn numbers between the first and the last, ``illegal`` are neighbours whose roles may not follow each
    other, ``audit`` has the edits in order. The checksum covers ``role:text`` of the repaired turns, one a line. A conversation
    without turns has zeros and an empty audit.
    """
    types = [pa.int64()] * 7 + [pa.string()] * 2
    schema = pa.schema(list(zip(_Summary.names, types)))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != conversation:
                    if current:
                        done.append(current.row())
                    current = _Summary(conversation)
                current.add(*turn)
            yield _batch(done, schema)
            done = []
        if current:
            yield _batch([current.row()], schema)

    found = repair_turns(turns).mapInArrow(summarize, ", ".join(
        f"{name} {'bigint' if t == pa.int64() else 'string'}" for name, t in zip(_Summary.names, types)))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    empty = {**dict.fromkeys(_Summary.names[1:7], F.lit(0).cast("bigint")), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(name, value).alias(name) for name, value in empty.items()))
