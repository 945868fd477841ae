"""Conversation repair against every possible way to edit short conversations. All turns are made up."""

import hashlib
import random
import re

import pytest

from salescope.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def all_repairs(codes):
    """Cost and edits of all ways with few insertions."""
    found, turns = [], [(codes[i], int(codes[i + 1])) for i in range(0, len(codes), 2)]

    def go(place, roles, edits, cost, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted <= len(turns):
            for role in "ua":
                go(place, roles + role, edits + "I", cost + 2, inserted + 1)
        if place < len(turns):
            initial, fault = turns[place]
            go(place + 1, roles, edits + "D", cost + 3, inserted)
            if fault < 2:
                go(place + 1, roles + initial, edits + "K", cost + fault, inserted)
                for role in "ua":
                    go(place + 1, roles + role, edits + "R", cost + 2 + fault, inserted)

    go(0, "", "", 0, 0)
    return found


@pytest.mark.parametrize("part", [1, 2, 256])
def test_least_of_all_repairs(monkeypatch, part):
    monkeypatch.setattr(turn_repair, "PART", part)
    rng = random.Random(part)
    for _ in range(60):
        codes = "".join(rng.choice("suat") + rng.choice("00123") for _ in range(rng.randint(0, 4)))
        assert turn_repair.cheapest_edits(codes) == min(all_repairs(codes))[1], codes


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.sha256((t[2] or "").encode()).hexdigest()))
    codes, seen, counts = "", set(), dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        codes += (role or " ")[0] + str(["truncated", "blank", "duplicate"].index(fault) + 1 if fault else 0)
        if fault:
            counts[fault] += 1
    cost, edits = min(all_repairs(codes))
    repaired, rest = [], iter(turns)
    for edit in edits:
        _, role, text = next(rest) if edit != "I" else (None, None, "")
        if edit in "IR":
            role = "assistant" if repaired and repaired[-1].startswith("user") else "user"
        if edit != "D":
            repaired.append(f"{role}:{text}")
    numbers = {t[0] for t in turns} - {None}
    initials = [(t[1] or "")[:1] for t in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_reports_equal_plain_version(spark):
    rng = random.Random(9)
    conversations = {i: [(rng.choice((None, 1, 2, 3, 5, 9)), ROLES.get(rng.choice("suuaat")), rng.choice(
        ("Yes.", "No!", "And then", " \n", None, "Why? ", "é.", f"{rng.random()}."))) for _ in range(rng.randint(1, 4))]
        for i in range(80)}
    conversations[None] = [(1, None, "Who?"), (1, "user", "I."), (1, "user", "I.")]
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, edit string"
    turns = spark.createDataFrame(rows, schema).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 500]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns, ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: plain_report(turns) for i, turns in conversations.items()} | {500: empty}
    assert turn_repair.repair_turns(turns.limit(0)).collect() == []


def test_long_conversation_is_repaired_in_parts(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001) if i != 1500]
    turns = turn_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    kept = [r for r in turns.collect() if r.edit != "D"]
    assert [r.new_role for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert len(kept) >= 2999
