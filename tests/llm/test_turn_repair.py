"""Conversation repair against a search over all edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from tablecraft.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string, fault long"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the first cheapest repair, by searching all of them in order of cost, then alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        heapq.heappush(queue, (cost + 2, edits + "I", i, NEXT[state]))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, NEXT[state]))
                if role[:1] == NEXT[state] or (role[:1] == "s" and state == ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role[:1]))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, edits = cheapest([(role, fault) for (_, role, _), fault in zip(rows, faults)])
    left, state, i = [], "", 0
    for edit in edits:
        if edit == "I":
            state = NEXT[state]
            left.append(f"{NAMES[state]}:")
            continue
        _, role, text = rows[i]
        i += 1
        if edit != "D":
            state = role[:1] if edit == "K" else NEXT[state]
            left.append(f"{role if edit == 'K' else NAMES[state]}:{text}")
    numbers, initials = [t for t, _, _ in rows if t is not None], [r[:1] for _, r, _ in rows]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(40):
        for turn in range(draw.choice([1, 2, 5, 9, 60])):
            rows.append((conv or None, draw.choice([turn, turn, turn, None, turn + 3]),
                         draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         draw.choice([f"Made up {turn}.", f"Made up {turn}.", "Cut o", "Hi!", " \n", None, "é? \v"]), "x", "y", 7))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("least_block", [1, 7, 256])
def test_repairs_are_the_cheapest_whatever_the_block_length(chats, least_block):
    rows, df = chats
    by_id = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_id[conv].append((turn, role, text))
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(df, least_block).collect()}
    assert got == {conv: expected(turns) for conv, turns in by_id.items()}


def test_repaired_turns_alternate(chats):
    turns = defaultdict(list)
    for r in turn_repair.repair_conversations(chats[1]).orderBy("place", "step").collect():
        turns[r.conv_id].append(r.role)
    for roles in turns.values():
        roles = roles[1:] if roles[0][0] == "s" else roles
        assert roles and roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty).count() == turn_repair.repair_conversations(empty).count() == 0
