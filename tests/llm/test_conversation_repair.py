"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from deskflow.llm import conversation_repair as C

SPACE = "\x20\x09-\x0d"


def plain_repair(turns):
    """The cheapest edits by best-first search over (position, roles so far, edits so far)."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        shown = re.sub(f"[{SPACE}]", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            break
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        expected = "assistant" if fits == "a" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", at, expected[0], (*out, f"{expected}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, expected[0], (*out, f"{expected}:{text}")))
                if role[:1] and role[:1] in fits:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
    initials = [r[:1] for _, r, _ in turns]
    numbers = [t for t, _, _ in turns if t is not None]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repairs_equal_a_full_search(spark, batch):
    random.seed(batch)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "User"]
    texts = ["Fine.", "So?", "cut off", "", " \t\n", None, "Good! \n", "नमस्ते", "x. y"]
    conversations = {n: [(random.choice([None, *range(8)]), random.choice(roles), random.choice(texts) if random.random() < 0.5 else f"{random.random()}.") for _ in range(random.randint(1, 7))] for n in range(250)}
    conversations[None] = [(0, "user", "Hello."), (5, "assistant", "Hello.")]
    conversations[-1] = [(i, ("user", "assistant")[i % 2], f"{i}." * (i % 50)) for i in range(400)]
    rows = [(n, *turn) for n, turns in conversations.items() for turn in turns]
    random.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, plan string")
        ids = spark.createDataFrame([(n,) for n in [*conversations, 999]], "conv_id long")
        got = {r[0]: tuple(r)[1:] for r in C.repair_conversations(table, ids).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {n: plain_repair(turns) for n, turns in conversations.items()}


def test_endings_are_worked_out_once(monkeypatch):
    nodes, add_turn = [], C.add_turn
    monkeypatch.setattr(C, "add_turn", lambda *turn: nodes.append(turn) or add_turn(*turn))
    signatures = sorted(("".join(random.choices("ei", k=random.randint(0, 9))) for _ in range(300)), key=lambda s: s[::-1])
    assert all(len(plan) == 7 for plan in C.plans(signatures))
    assert len(nodes) == len({s[i:] for s in signatures for i in range(len(s))})


def test_no_conversations(spark):
    assert C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
