"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by what stands around each cut, never by its offset:
deterministic coin tossing turns a sequence without equal neighbours into one
over a few symbols, each depending on a handful of symbols before it, and
phrases end at its local peaks. Phrases are named by their content and parsed again, level by
level, until few are left. Equal substrings thus get equal names inside,
wherever they stand; only names at their edges differ.

A fingerprint keeps, for each of several hash ranges, one byte of the smallest
phrase name in it. The share of equal bytes estimates how many phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import in_slices
from .wordhash import mix

#: Bytes of a fingerprint: one hash range each.
BINS = 128

#: Rounds of coin tossing; they take 64-bit names to fewer than eight symbols.
TOSSES = 4

#: First level whose phrases count (about nine characters long each).
FIRST_LEVEL = 2

_ONE = np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def _lowest_difference(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit place in which a symbol differs from the one before it, plus its own bit there."""
    differ = symbols ^ before
    lowest = differ & (~differ + differ.dtype.type(1))
    return (np.log2(lowest.astype(np.float64)).astype(np.uint8) << 1) + ((symbols & lowest) != 0)


#: The same for all pairs of symbols below 128, by 128 * before + symbol; equal pairs do not occur.
_PAIRS = np.arange(1 << 14, dtype=np.uint64)
_NEXT = np.zeros(1 << 14, dtype=np.uint8)
_UNEQUAL = (_PAIRS >> np.uint64(7)) != (_PAIRS & np.uint64(127))
_NEXT[_UNEQUAL] = _lowest_difference(_PAIRS[_UNEQUAL] & np.uint64(127), _PAIRS[_UNEQUAL] >> np.uint64(7))


def _grouped(names: np.ndarray, cuts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups start, and the texts' first groups; ``cuts`` marks group starts, texts always start one."""
    cuts[firsts] = True
    starts = np.flatnonzero(cuts)
    return starts, np.searchsorted(starts, firsts)


def phrases(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, for several texts in one array that start at ``firsts``."""
    fresh = np.ones(len(names), dtype=bool)
    np.not_equal(names[1:], names[:-1], out=fresh[1:])
    starts, firsts = _grouped(names, fresh, firsts)
    if len(starts) < len(names):  # each run of equal names becomes one name, so that neighbours differ
        lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
        names = np.where(lengths > 1, mix(names[starts] + lengths * _PLACE), names[starts])
        # Two runs may meet in equal names only by a hash collision.
    before = np.roll(names, 1)
    before[firsts] = ~names[firsts]
    symbols = _lowest_difference(names, np.where(before == names, ~names, before))
    for _ in range(TOSSES - 1):
        before = np.roll(symbols, 1)
        before[firsts] = symbols[firsts] ^ 1
        symbols = _NEXT[(before.astype(np.uint16) << 7) + symbols]
    cuts = np.zeros(len(names), dtype=bool)
    cuts[2:] = (symbols[1:-1] > symbols[:-2]) & (symbols[1:-1] >= symbols[2:])
    # Peaks that lean on a neighbouring text do not count.
    edges = np.concatenate([firsts, firsts + 1])
    cuts[edges[edges < len(cuts)]] = False
    starts, firsts = _grouped(names, cuts, firsts)
    place = np.arange(len(names), dtype=np.uint64) - np.repeat(starts, np.diff(np.append(starts, len(names)))).astype(np.uint64)
    return mix(np.add.reduceat(mix(names + place * _PLACE), starts)), firsts


def _smallest(names: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """One byte of the smallest name in each hash range, per text; an empty range borrows from the next filled one."""
    bins = owners * BINS + (names >> np.uint64(57)).astype(np.int64)
    order = np.lexsort((names, bins))
    filled, first = np.unique(bins[order], return_index=True)
    values = np.zeros(texts * BINS, dtype=np.uint64)
    values[filled] = names[order][first]
    place = np.full(2 * texts * BINS, 1 << 40).reshape(texts, 2 * BINS)
    full = np.zeros(texts * BINS, dtype=bool)
    full[filled] = True
    twice = np.tile(full.reshape(texts, BINS), 2)
    place[twice] = np.broadcast_to(np.arange(2 * BINS), place.shape)[twice]
    lender = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    lent = np.take_along_axis(values.reshape(texts, BINS), lender % BINS, axis=1)
    distance = (lender - np.arange(BINS)).astype(np.uint64)
    return (mix(lent + distance * _PLACE) & np.uint64(255)).astype(np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """Hexadecimal fingerprints of whole texts, parsed side by side; an empty text gives zeros."""
    out = ["00" * BINS] * len(texts)
    held = [i for i, text in enumerate(texts) if text]
    if not held:
        return out
    raw = np.frombuffer("".join(texts[i] for i in held).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    firsts = np.concatenate(([0], np.cumsum([len(texts[i]) for i in held])[:-1])).astype(np.int64)
    names, level, kept, owners = mix(raw.astype(np.uint64)), 0, [], []
    while level < FIRST_LEVEL or len(names) > len(held):
        names, firsts = phrases(names, firsts)
        level += 1
        if level >= FIRST_LEVEL:
            # A text that is one phrase already has no further levels.
            sizes = np.diff(np.append(firsts, len(names)))
            new = np.repeat((sizes > 1) | (level == FIRST_LEVEL), sizes)
            kept.append(names[new])
            owners.append(np.repeat(np.arange(len(held)), sizes)[new])
    for i, row in zip(held, _smallest(np.concatenate(kept), np.concatenate(owners), len(held))):
        out[i] = row.tobytes().hex()
    return out


def in_bounded_groups(texts: list[str], chars: int = 1 << 18):
    """Consecutive texts of about ``chars`` characters together; a longer one stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases, 0 to 1."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (one, other))
    return float(max(0.0, (np.mean(a == b) - 1 / 256) / (1 - 1 / 256)))


def with_fingerprints(rows: DataFrame, texts: Mapping[str, str], near: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with fingerprints of text columns and likenesses between them, without the texts.

    ``texts`` names the fingerprint of each text column, ``near`` names the
    likeness of each pair of fingerprints. A null text counts as empty; equal texts have
    equal fingerprints and likeness 1. Other columns pass through.
    """
    kept = [c for c in rows.columns if c not in texts]

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = {column: [text or "" for text in batch[column].to_pylist()] for column in texts}
        distinct = list(dict.fromkeys(text for column in values.values() for text in column))
        done = dict(zip(distinct, (f for group in in_bounded_groups(distinct) for f in fingerprints(group))))
        columns = {name: [done[text] for text in values[column]] for column, name in texts.items()}
        likely = [[likeness(a, b) for a, b in zip(columns[x], columns[y])] for x, y in near.values()]
        return pa.RecordBatch.from_arrays(
            [*[batch[c] for c in kept], *[pa.array(c, pa.string()) for c in columns.values()], *[pa.array(c, pa.float64()) for c in likely]],
            names=[*kept, *columns, *near],
        )

    schema = ", ".join(
        [*[f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept],
         *[f"`{c}` string" for c in texts.values()], *[f"`{c}` double" for c in near]]
    )
    return rows.select(*kept, *texts).mapInArrow(in_slices(add), schema)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, fingerprint) of every document, one row per input row."""
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    return with_fingerprints(rows, {"text": "fingerprint"}, {})
