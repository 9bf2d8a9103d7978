"""Repairing conversations, held against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from skyframe.llm import repair
from skyframe.llm.repair import Repair, repair_plans, repair_report, repaired_turns, steps

SCHEMA = "conv_id long, turn long, role string, text string, first int, kind string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, repaired turns) by trying edits in order of cost; at most two turns are put in, anywhere."""
    waiting = [(0, "", 0, ())]
    while waiting:
        cost, audit, at, kept = heapq.heappop(waiting)
        if at == len(rows) and SOUND.fullmatch("".join(role[:1] for role, _ in kept)):
            return cost, audit, kept
        if audit.count("I") < 2:
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 1, audit + "R", at + 1, (*kept, (other, text))))


def expected(rows):
    """The report of one conversation's (turn, role, text), in order."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, kept = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    said = "\n".join(f"{r}:{x}" for r, x in kept)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(said.encode()).hexdigest()), kept


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why?  ", "and then", " \t", "", None, "One. Two", "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User"]
    return [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("block", [64, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(4)
    made = {conv: made_up(rng, rng.randint(1, 7)) for conv in range(150)}
    made[None] = made_up(rng, 4)
    rows = [(conv, *turn, 1, "x") for conv, turns in made.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(3,), (500,), (500,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, more).collect()}
    assert got.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    wanted = {conv: expected(t) for conv, t in made.items()}
    assert got == {conv: report for conv, (report, _) in wanted.items()}
    repaired = {conv: [] for conv in made}
    for r in sorted(repaired_turns(turns, repair_plans(turns)).collect(), key=lambda r: r.place):
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: list(kept) for conv, (_, kept) in wanted.items()}


def test_long_conversations_keep_short_integers():
    plan = Repair()
    for k in range(10_001):
        plan.take(steps("ua"[k % 2], ""))
    assert max(plan.weights.values()).bit_length() < 1000
    assert plan.end() == (2, "K" * 10_000 + "D")


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
