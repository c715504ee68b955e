"""Conversation repair against a plain search over all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rosterline.llm import conversations as C

ALLOWED = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain(rows):
    """(cost, audit, repaired turns) of rows (role, text, must go, truncated), keeping the best way to every state."""
    def put(best, state, way):
        if state not in best or way[:2] < best[state][:2]:
            best[state] = way
            for role in "ua":
                if (state, role) in ALLOWED:
                    put(best, ALLOWED[state, role], (way[0] + 3, way[1] + "I", (*way[2], (NAMES[role], ""))))

    best: dict = {}
    put(best, "", (0, "", ()))
    for role, text, gone, short in rows:
        new: dict = {}
        for state, (cost, audit, turns) in best.items():
            put(new, state, (cost + 4, audit + "D", turns))
            if gone:
                continue
            if (state, role[:1]) in ALLOWED:
                put(new, ALLOWED[state, role[:1]], (cost + 3 * short, audit + "K", (*turns, (role, text))))
            for other in "ua":
                if (state, other) in ALLOWED:
                    put(new, ALLOWED[state, other], (cost + 3 + 3 * short, audit + "R", (*turns, (NAMES[other], text))))
        best = new
    return min(best[s] for s in ("", "a") if s in best)


def expected(rows):
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1], hashlib.md5(f"{len(r[1])}:{r[1]}{r[2]}".encode()).hexdigest()))
    turns, seen, marked = [r[0] for r in rows if r[0] is not None], set(), []
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, repaired = plain(marked)
    initials = [r[1][:1] or " " for r in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *count.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()), repaired


@pytest.fixture(scope="module")
def chats():
    random.seed(11)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["Yes.", "No!", "Why?", "It is so", "é\n.\n", "", " \t", None]
    out = defaultdict(list)
    for conv_id in range(120):
        for turn in range(random.choice([1, 2, 4, 7, 15])):
            role = random.choice(roles) if random.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = random.choice(texts) if random.random() < 0.4 else f"Turn {turn}."
            out[conv_id].append((None if random.random() < 0.05 else turn + random.choice([0, 0, 0, 1]), role, text))
    out[None] = [(1, "user", "A row without a conversation."), (1, "user", "A row without a conversation.")]
    out[500] = [(n, ["user", "assistant"][n % 2], f"Long {n}.") for n in range(400)]
    return out


@pytest.mark.parametrize("block", [1024, 3])
def test_audit_and_repair_equal_a_plain_search(spark, chats, block):
    """Blocks of three rows cut most conversations, which must change nothing."""
    rows = [(c, *r, "extra") for c, turns in chats.items() for r in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    want = {c: expected(turns) for c, turns in chats.items()}
    got = {r.conv_id: tuple(r)[1:] for r in C.audit(df, block).collect()}
    assert got == {c: w[0] for c, w in want.items()}
    repaired = defaultdict(list)
    for r in sorted(C.repair(df, block).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {c: list(w[1]) for c, w in want.items() if w[1]}


def test_an_empty_table_has_no_audit(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.audit(none).count() == 0 and C.repair(none).count() == 0
