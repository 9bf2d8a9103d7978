"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns
can be put in between. Blank and repeated turns must go; a turn that breaks off costs
extra if it stays. Of equally cheap repairs the one whose list of edits comes first in
ASCII order is taken.

One integer per state carries both. Its high digits are the cost so far. Below them each
turn has a slot of fixed width for the letters of its edits, filled up with zeros, which
sort before any letter. The smaller integer is the better repair, so plain minima over a
graph with four states decide everything. After ``BLOCK`` turns the slots are put aside,
and a digit keeps the order in which the states' letters stood. Integers therefore stay short.

Turns are sorted within hash partitions of the conversation id and streamed: a task holds
the edits of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each role leads from the states: nothing yet, after the system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)

#: Costs of edits, and of a turn that breaks off and stays.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5

#: Digits of the edits Delete, Insert, Keep and Rerole: octal, in ASCII order; 0 is the end.
LETTERS = "0DIKR"

#: Bits of a turn's slot (two inserted turns at most, then its own edit) and of the order digit.
SLOT, ORDER = 9, 2

#: Turns after which the letters are put aside.
BLOCK = 64

SPACES = " \t\n\x0b\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
TURNS = "conv_id long, place long, role string, text string"


def _due(state: int) -> str:
    """The role, other than system, that may follow."""
    return "a" if state == 2 else "u"


@lru_cache(maxsize=None)
def steps(initial: str | None, fault: str) -> tuple[tuple[int, int, int, int], ...]:
    """(state before, state after, cost, slot) of a turn's best edits; with no ``initial``, of the end."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for source in range(len(NEXT)):
        state, cost, letters = source, 0, ""
        for _ in range(3):
            options = [(state, DELETE, "D")] if initial is not None else [(state, 0, "")]
            if initial is not None and fault not in ("blank", "duplicate"):
                extra = BROKEN if fault == "truncated" else 0
                options.append((NEXT[state][_due(state)], REROLE + extra, "R"))
                if initial in NEXT[state]:
                    options.append((NEXT[state][initial], extra, "K"))
            for target, more, letter in options:
                slot = int("".join(str(LETTERS.index(c)) for c in letters + letter).ljust(SLOT // 3, "0"), 8)
                best[source, target] = min(best.get((source, target), (1 << 30, 0)), (cost + more, slot))
            state, cost, letters = NEXT[state][_due(state)], cost + INSERT, letters + "I"
    return tuple((*pair, *value) for pair, value in best.items())


class Repair:
    """The cheapest repair of the turns so far, for each state in which it can end."""

    def __init__(self) -> None:
        self.weights: dict[int, int] = {0: 0}
        self.past: dict[int, tuple | None] = {0: None}
        self.turns = 0

    def take(self, edges: tuple[tuple[int, int, int, int], ...]) -> None:
        self.turns += 1
        unit = 1 << (SLOT * self.turns + ORDER)
        found = [
            ((self.weights[source] << SLOT) + cost * unit + slot, target, source)
            for source, target, cost, slot in edges if source in self.weights
        ]
        best: dict[int, tuple[int, int]] = {}
        for weight, target, source in found:
            best[target] = min(best.get(target, (weight, source)), (weight, source))
        self.weights = {state: weight for state, (weight, _) in best.items()}
        self.past = {state: self.past[source] for state, (_, source) in best.items()}
        if self.turns == BLOCK:
            self.put_aside()

    def put_aside(self) -> None:
        letters, order = 1 << SLOT * self.turns, 1 << (SLOT * self.turns + ORDER)
        by_letters = sorted(self.weights, key=lambda state: self.weights[state] % order)
        self.past = {state: (self.past[state], self.weights[state] % letters) for state in by_letters}
        self.weights = {state: (self.weights[state] // order << ORDER) + k for k, state in enumerate(by_letters)}
        self.turns = 0

    def end(self) -> tuple[int, str]:
        """Cost and edits of the whole conversation."""
        self.take(steps(None, ""))
        state = min((s for s in ENDS if s in self.weights), key=self.weights.__getitem__)
        cost = self.weights[state] >> (SLOT * self.turns + ORDER)
        self.put_aside()
        past, blocks = self.past[state], []
        while past:
            past, letters = past
            blocks.append(format(letters, "o").replace("0", ""))
        return cost, "".join(reversed(blocks)).translate({ord(str(k)): c for k, c in enumerate(LETTERS)})


def _plain(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(" ")).alias(name)


def _in_order(rows: DataFrame, *first: Column | str) -> DataFrame:
    order = ["conv_id", *first, "turn", "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair: one row per conv_id.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns go by ``turn`` (null
    first), ties by role and text. A null role or text is one space. Only the first letter of a role
    counts; an empty role fits nowhere. ``conversations`` may name further conv_ids, which then have no turns.

    Returns gaps (missing turn numbers), blank, duplicate (role and text seen earlier) and truncated
    (no end mark) turns, each counted under its first fault, illegal (neighbours that cannot follow each other),
    cost and audit (the first letters of Delete, Insert, Keep and Rerole). A null conv_id is a
    conversation like others.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), _plain("role"), _plain("text"))
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = rows.withColumn("said", F.md5(said.cast("binary")))
    first = F.min(F.coalesce("turn", F.lit(-(1 << 63))))
    repeated = (
        rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left").select(
        "conv_id", "turn", "role", "text", "said", F.lit(True).alias("is_turn"), last.alias("last"),
        F.coalesce(F.col("turn") > F.col("first"), F.lit(False)).alias("later"),
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).distinct().withColumn("is_turn", F.lit(False))
        rows = rows.unionByName(named, allowMissingColumns=True)
    slim = _in_order(rows).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "said", "is_turn", "last", "later")
    types = [pa.int64()] * 7 + [pa.string()]
    names = ["conv_id", *COUNTS, "audit"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            cost, audit = repair.end()
            gaps = high - low + 1 - numbers if numbers else 0
            values = [conv, gaps, *(faults[c] for c in COUNTS[1:4]), illegal, cost, audit]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

        conv, repair = None, None
        for batch in batches:
            for number, initial, said, is_turn, ending, later, at in zip(
                *(batch[c].to_pylist() for c in ("turn", "initial", "said", "is_turn", "last", "later", "conv_id"))
            ):
                if repair is None or at != conv:
                    if repair is not None:
                        yield row()
                    conv, repair, before, seen = at, Repair(), None, None
                    faults, illegal, numbers, low, high = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), 0, 0, 0, None
                if not is_turn:
                    continue
                if number is not None and number != high:
                    low, high, numbers = number if numbers == 0 else low, number, numbers + 1
                fault = (
                    "blank" if not ending else "duplicate" if later or (number, said) == seen else "" if ending in ".!?" else "truncated"
                )
                faults[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                repair.take(steps(initial if initial in ("s", "u", "a") else "", fault))
                before, seen = initial, (number, said)
        if repair is not None:
            yield row()

    return slim.mapInArrow(plan, PLAN)


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each plan followed by its conversation's turns."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), _plain("role"), _plain("text"), F.lit(1).alias("kind"))
    return _in_order(rows.unionByName(plans.withColumn("kind", F.lit(0)), allowMissingColumns=True), "kind")


def _follow(rows: Iterator[dict]) -> Iterator[tuple[dict, str | None, str | None]]:
    """(plan, role, text) of each turn that a repaired conversation has; (plan, None, None) when it starts."""

    def inserted() -> Iterator[tuple[dict, str, str]]:
        nonlocal at, state
        while plan is not None and plan["audit"][at:at + 1] == "I":
            role = _due(state)
            at, state = at + 1, NEXT[state][role]
            yield plan, "user" if role == "u" else "assistant", ""

    plan, at, state = None, 0, 0
    for row in rows:
        if row["kind"] == 0:
            yield from inserted()
            plan, at, state = row, 0, 0
            yield plan, None, None
            continue
        yield from inserted()
        edit, at = plan["audit"][at], at + 1
        if edit != "D":
            initial = row["role"][0] if edit == "K" else _due(state)
            state = NEXT[state][initial]
            yield plan, row["role"] if edit == "K" else "user" if initial == "u" else "assistant", row["text"]
    yield from inserted()


def _dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from batch.slice(at, 1024).to_pylist()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs in ``plans``, numbered by ``place`` from 0 within each conv_id."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, place = [], 0
        for plan, role, text in _follow(_dicts(batches)):
            if role is None:
                place = 0
                continue
            found.append({"conv_id": plan["conv_id"], "place": place, "role": role, "text": text})
            place += 1
            if len(found) == 1024:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return _edited(turns, plans).mapInArrow(apply, TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with repaired_sha256, the digest of each repaired conversation: ``role:text`` of its turns, joined by line feeds."""
    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [*(current[c] for c in names[:-1]), said.hexdigest()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

        current, said, glue = None, None, ""
        for plan, role, text in _follow(_dicts(batches)):
            if role is None:
                if current is not None:
                    yield row()
                current, said, glue = plan, hashlib.sha256(), ""
            else:
                said.update(f"{glue}{role}:{text}".encode())
                glue = "\n"
        if current is not None:
            yield row()

    return _edited(turns, repair_plans(turns, conversations)).mapInArrow(digest, f"{PLAN}, repaired_sha256 string")
