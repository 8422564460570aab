"""Conversation repair against trying every edit, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from contactflow.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}


@cache
def every_edit(turns):
    """The least (cost, letters, roles) over all ways to edit turns (initial, fault) with up to two insertions anywhere."""
    inserts = [""] + ["".join(x) for n in (1, 2) for x in itertools.product("ua", repeat=n)]
    best = None
    choices = []
    for initial, fault in turns:
        ways = [(2, "D", "")]
        if fault != repair.FORCED:
            extra = 5 if fault == repair.OPEN else 0
            ways += [(extra, "K", initial)] + [(extra + 1, "R", r) for r in "ua"]
        choices.append([(5 * len(i) + c, "I" * len(i) + k, i + r) for i in inserts for c, k, r in ways])
    choices.append([(5 * len(i), "I" * len(i), i) for i in inserts])
    for pick in itertools.product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in pick)):
            found = (sum(p[0] for p in pick), "".join(p[1] for p in pick))
            best = found if best is None else min(best, found)
    return best


def random_turns(rng, n):
    return tuple((rng.choice("uuaas"), rng.choice([0, 0, 0, 1, 2])) for _ in range(n))


def test_branch_and_bound_equals_every_edit():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 3, 3):
        for _ in range(12):
            turns = random_turns(rng, n)
            cost, letters = repair.cheapest(list(turns), repair.START, repair.CLOSING)
            assert (cost, letters.replace("L", "K")) == every_edit(turns), turns


def by_hand(rows):
    """The report of one conversation's rows (turn, role, text), in plain Python."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = [(r[1][:1], repair._KINDS[f]) for r, f in zip(rows, faults)]
    cost, letters = repair.cheapest(turns, repair.START, repair.CLOSING)
    lines, at = [], 0
    for letter in letters:
        expected = "user" if len([x for x in lines if not x.startswith("system")]) % 2 == 0 else "assistant"
        if letter == "I":
            lines.append(f"{expected}:")
        elif letter in "KL":
            lines.append(f"{rows[at][1]}:{rows[at][2]}")
        elif letter == "R":
            lines.append(f"{expected}:{rows[at][2]}")
        at += letter != "I"
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in repair.LEGAL for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters.replace("L", "K"),
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


# Made-up chat turns, broken in every way that the repair knows.
TEXTS = ["Hi.", "Hi.", "And you?", "cut off", "", " \n", None, "Fine!  ", "Ends oddly. ", " "]


def made_up(seed, conversations, turns):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, turns)):
            role = rng.choice(["system", "tool", None]) if rng.random() < 0.1 else ("user", "assistant")[turn % 2]
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Sentence {rng.random()}."
            rows += [(conv, rng.choice([turn, turn, turn, None, turn + 2]) if rng.random() < 0.2 else turn, role, text)] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece", [3, 128])
def test_report_equals_plain_python(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rows = made_up(piece, 40, 9) + [(99, t, "user", f"Turn {t}." if t % 7 else "Again.") for t in range(300)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(df.selectExpr("*", "1 AS cost", "2 AS at")).collect()}
    # Turns with one number have no order of their own; take the one that the numbering gave them.
    order = {}
    for r in repair.in_order(df).orderBy("at").collect():
        order.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert got == {conv: by_hand(turns) for conv, turns in order.items()}


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, 1, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    assert repair.repair_report(df).count() == 0
