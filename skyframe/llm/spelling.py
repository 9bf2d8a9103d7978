"""Grouping spelling variants: words that differ from a much more common word by one letter.

All words form a trie, kept as a table of edges: a node is the start of a word, and an edge
adds a letter to it. A walk through the trie is a row (word, node, rest, edited). Level by
level the rows are joined with the edges that leave their nodes. A walk follows its own word
and may, once, take another letter instead of the next one or put one in between. Walks that end at
a word after one edit have found a neighbour. Left-out letters are the same pairs seen from the longer word.

Near the root everything branches, so no edits are made there. Each word is walked twice, from its start and
from its end, and may be edited in the second half of each walk only. An edge also knows which letters
can follow it, and walks that cannot go on are dropped at once. Nothing else is: there is no limit on neighbours.

Words of more than ``LONG`` letters, for which a trie would have too many levels, meet on
what is left of them after leaving out each letter in turn.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import in_slices, longs
from .wordhash import mix
from .workspace import Workspace

#: Letters of words. Only A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"

#: Letters of the longest words in the trie.
LONG = 40

#: Distinct words that a task counts before it passes them on.
COUNTED = 1 << 18

#: How many times as common as a word its form must be.
RATIO = 5

_BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, letters: int = 6) -> DataFrame:
    """(word, n) of all words of at least so many letters in ``text``; null has none."""
    word = re.compile(f"[{LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                text = (text.as_py() or "").encode().lower().decode()
                if len(text) < COUNTED:
                    counts.update(word.findall(text))
                else:
                    counts.update(m[0] for m in word.finditer(text))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _edges(walks: DataFrame, depth: int) -> DataFrame:
    """(depth, node, letter, then, end_n): letters that can follow the edge, and the count of the word that ends with it."""
    places = F.explode(F.sequence(F.lit(depth), F.length("text") - 1)).alias("depth")
    return (
        walks.select("side", "text", "n", places)
        .select(
            "depth", F.concat("side", F.expr("left(text, depth)")).alias("node"), F.expr("substr(text, depth + 1, 1)").alias("letter"),
            F.expr("substr(text, depth + 2, 1)").alias("next"), "n",
        )
        .groupBy("depth", "node", "letter")
        .agg(F.array_join(F.collect_set("next"), "").alias("then"), F.max(F.when(F.col("next") == "", F.col("n"))).alias("end_n"))
    )


def _trie_neighbours(words: DataFrame, ws: Workspace) -> DataFrame:
    """(word, n, near, near_n, longer) of words in the trie; ``longer`` neighbours have one letter more."""
    half = F.floor(F.length("word") / 2)
    sides = F.array(
        F.struct(F.lit(">").alias("side"), F.col("word").alias("text"), half.alias("start")),
        F.struct(F.lit("<").alias("side"), F.reverse("word").alias("text"), (F.length("word") - half).alias("start")),
    )
    walks = ws.table(words.select("word", "n", F.inline(sides)), "walks")
    first, last = walks.agg(F.min("start"), F.max(F.length("text"))).first()
    if first is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"), F.lit(True).alias("longer")).where("false")
    edges = ws.table(_edges(walks, first), "edges", "depth")
    frontier, found = None, []
    for depth in range(first, last + 1):
        states = walks.where((F.col("start") <= depth) & (F.length("text") >= depth)).select(
            "word", "n", F.concat("side", F.left("text", F.lit(depth))).alias("node"), F.substring("text", depth + 1, LONG).alias("rest"),
            F.lit(False).alias("edited"), F.lit(False).alias("longer"),
        )
        if frontier is not None:
            states = states.unionByName(frontier)
        goes_on = F.col("letter") == F.left("rest", F.lit(1))
        moves = F.array(
            F.when((F.col("edited") == goes_on) & (F.col("rest") != ""), F.struct(F.expr("substr(rest, 2)").alias("rest"), F.col("longer").alias("longer"))),
            F.when(~F.col("edited"), F.struct(F.col("rest").alias("rest"), F.lit(True).alias("longer"))),
        )
        ends = (F.col("rest") == "") & F.col("near_n").isNotNull()
        level = (
            states.join(edges.where(F.col("depth") == depth).drop("depth"), "node")
            .where(~F.col("edited") | goes_on)
            .select("word", "n", F.concat("node", "letter").alias("node"), "then", F.col("end_n").alias("near_n"), F.explode(moves).alias("move"))
            .where("move is not null")
            .select("word", "n", "node", "then", "near_n", "move.*")
            .where(ends | (F.col("rest") != "") & F.contains("then", F.left("rest", F.lit(1))))
            .drop("then")
        )
        level = ws.table(level, f"level_{depth}")
        found.append(level.where("rest = ''"))
        frontier = level.where("rest <> ''").select("word", "n", "node", "rest", F.lit(True).alias("edited"), "longer")
    near = F.expr("substr(node, 2)")
    near = F.when(F.col("node").startswith("<"), F.reverse(near)).otherwise(near)
    return reduce(DataFrame.unionByName, found).select("word", "n", near.alias("near"), "near_n", "longer")


def without_each(word: str) -> tuple[np.ndarray, int]:
    """Hashes of what is left of a word without its first, second ... letter, and that of the whole word."""
    letters = mix(np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
    powers = np.full(len(letters), _BASE, dtype=np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(letters * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    return mix(sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))), int(mix(sums[-1:])[0].astype(np.int64))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for long words."""

    def shorten(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [without_each(word) for word in batch["word"].to_pylist()]
        return pa.record_batch([batch["word"], batch["n"], longs([k for k, _ in keys]), pa.array([k for _, k in keys], pa.int64())],
                               ["word", "n", "keys", "whole"])

    words = words.mapInArrow(in_slices(shorten), "word string, n long, keys array<long>, whole long")
    places = words.select("word", "n", F.posexplode("keys").alias("place", "key"))
    other = places.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "place", "key")
    replaced = places.join(other, ["place", "key"]).withColumn("longer", F.lit(False))
    added = words.select("word", "n", F.col("whole").alias("key")).join(other, "key").withColumn("longer", F.lit(True))
    columns = ["word", "n", "near", "near_n", "longer"]
    return replaced.select(columns).unionByName(added.select(columns)).where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame, ws: Workspace) -> DataFrame:
    """(word, root): where the forms of each word lead. Each turn doubles the steps taken."""
    roots, turn = ws.table(forms.select("word", F.col("form").alias("root")), "roots"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = ws.table(roots.join(further, "root", "left"), f"roots_{turn}")
        roots, turn = joined.select("word", F.coalesce("further", "root").alias("root")), turn + 1
        if joined.where("further is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of each word: one row per row of ``counts`` (word, n), whose words are distinct.

    Words are near when one letter more, less or other makes them equal. A word's form is its most common near
    word (ties: the smallest) if that is at least ``ratio`` times as common. Returns word, form, root (where
    forms lead in the end; the word itself without a form), n, n_near (number of near words) and form_n.
    Null and empty words are near to none.
    """
    with Workspace(counts.sparkSession) as ws:
        words = ws.table(counts.select("word", F.col("n").cast("long").alias("n")), "words")
        near = _trie_neighbours(words.where((F.length("word") > 0) & (F.length("word") <= LONG)), ws)
        # A word in the trie can have a neighbour just beyond its end.
        near = ws.table(near.unionByName(_long_neighbours(words.where(F.length("word") >= LONG))), "near")
        turned = near.where("longer").select(
            F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"), "longer"
        )
        usual = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
        found = (
            near.unionByName(turned).groupBy("word", "n", "near", "near_n").agg(F.lit(1))
            .groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("usual"))
        )
        is_form = -F.col("usual.less") >= ratio * F.col("n")
        found = ws.table(found.select(
            "word", "n_near", F.when(is_form, F.col("usual.near")).alias("form"), F.when(is_form, -F.col("usual.less")).alias("form_n")
        ), "found")
        roots = _roots(found.where("form is not null"), ws)
        return ws.result(
            words.join(found, "word", "left").join(roots, "word", "left").select(
                "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
            )
        )


def document_spellings(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``spelling_variants`` of the words with at least so many letters and occurrences in all of ``docs`` (text)."""
    return spelling_variants(word_counts(docs, letters).where(F.col("n") >= least))
