r"""Finding and removing passages of benchmark items in training documents.

Texts are compared as words: A-Z lower-cased, and a word is a run of characters
other than ASCII ones that are neither letters nor digits. Each run of
``window`` consecutive words of an item is a window (a shorter item is one
window), and every occurrence of a window in a document counts.

Scanning every window of every document would cost one row per word. A
window of k words always covers a whole aligned chunk of ``(k + 1) // 2`` words,
wherever it starts. So documents are cut into such chunks, one row each, and
probed against the set of the items' own n-grams of that length, which is small
and broadcast after a check of its size. Only the places around a match are
compared with the windows themselves, word by word. Everything is built from
column functions and joins; texts are never shuffled unless very many documents
match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load
from .workspace import Workspace, small_side

#: ASCII characters that end a word, in a regular expression's brackets; upper case is a letter here.
BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BREAKS}]+")), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words as an array, A-Z lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"([^{BREAKS}]+)"))


def _runs(words: Column, length: Column) -> Column:
    """Every run of ``length`` consecutive words, as text with single spaces."""
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.array_join(F.slice(words, i, length), " ")
    )


def _chunks(text: Column, length: int) -> Column:
    """The text cut into chunks of ``length`` words from its start; a shorter rest is left out.

    Lower-casing all letters, not only A-Z, is cheaper and can only add matches, which are checked later. It comes after
    the breaks are gone: how a Greek capital sigma is lowered depends on what follows the word.
    """
    spaced = F.lower(F.regexp_replace(text, f"[{BREAKS}]+", " "))
    return F.regexp_extract_all(spaced, F.lit(f"([^ ]++(?: [^ ]++){{{length - 1}}})"))


def row_key() -> Column:
    """What a document is known by: its doc_id, or its text when it has none. Never null."""
    no_id = F.col("doc_id").isNull()
    return F.struct(F.col("doc_id").alias("id"), F.when(no_id, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int, ws: Workspace) -> DataFrame:
    """(doc_id, start, length, item_id): each occurrence of an item's window, in word positions from 0; doc_id is a ``row_key``."""
    docs = docs.select(row_key().alias("doc_id"), "text")
    items = ws.table(
        benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(window))),
        "items",
    )
    windows = ws.table(
        items.select("item_id", "length", F.explode(_runs(F.col("words"), F.col("length"))).alias("words")).distinct(), "windows"
    )
    lengths = [row.length for row in items.select("length").distinct().collect()]  # at most ``window`` numbers
    found = None
    for length in lengths:
        chunk = (length + 1) // 2
        anchors = (
            items.where(F.col("length") == length)
            .select(F.explode(_runs(F.col("words"), F.lit(chunk))).alias("chunk"))
            .select(F.xxhash64(F.lower("chunk")).alias("hash"))
            .distinct()
        )
        places = (
            docs.select("doc_id", F.posexplode(_chunks(F.col("text"), chunk)).alias("place", "chunk"))
            .select("doc_id", "place", F.xxhash64("chunk").alias("hash"))
            .join(small_side(anchors), "hash")
            .select(
                "doc_id",
                F.lit(length).alias("length"),
                F.explode(F.sequence(F.col("place") * chunk - (length - chunk), F.col("place") * chunk)).alias("start"),
            )
            .where("start >= 0")
        )
        found = places if found is None else found.unionByName(places)
    if found is None:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("item_id")).where("false")
    starts = ws.table(
        found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("starts")), "starts"
    )
    return (
        docs.join(small_side(starts), "doc_id")
        .select("doc_id", words_of(F.col("text")).alias("words"), "starts")
        .select("doc_id", "words", F.explode("starts").alias("at"))
        .select(
            "doc_id", "at.start", "at.length",
            F.array_join(F.slice("words", F.col("at.start") + 1, F.col("at.length")), " ").alias("words"),
        )
        .join(small_side(windows), ["words", "length"])
        .select("doc_id", "start", "length", "item_id")
        .distinct()
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is benchmark text: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns doc_id, n_words, n_hit (words
    inside any occurrence of a window), n_items (items with occurring windows),
    items_sha256 (of those item_ids, sorted as strings and comma-joined) and
    contaminated (n_hit > 0). A null or wordless text has no words and no hits;
    a null or wordless item has no windows; an item without an item_id makes hits
    but is not named. Repeated items count once; rows that repeat a doc_id are
    reported together, rows without a doc_id each for themselves. Without items every document is clean.
    """
    with Workspace(docs.sparkSession) as ws:
        spans = ws.table(benchmark_spans(docs, benchmark, window, ws), "spans")
        before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        hit = (
            spans.groupBy("doc_id", "start").agg((F.col("start") + F.max("length")).alias("end"))
            .withColumn("fresh", F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
            .groupBy("doc_id").agg(F.sum(F.greatest("fresh", F.lit(0))).alias("n_hit"))
        )
        named = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        found = ws.result(hit.join(named, "doc_id").withColumnRenamed("doc_id", "_row"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return docs.select("doc_id", row_key().alias("_row"), word_count(F.col("text")).alias("n_words")).join(found, "_row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    with Workspace(docs.sparkSession) as ws:
        hit = ws.result(benchmark_spans(docs, benchmark, window, ws).select(F.col("doc_id").alias("_row")).distinct())
    return docs.withColumn("_row", row_key()).join(small_side(hit), "_row", "left_anti").select(docs.columns)


def without_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All documents, with the words of occurring windows cut out of ``text`` (and what follows each word up to the next)."""
    with Workspace(docs.sparkSession) as ws:
        covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))
        hit = ws.result(benchmark_spans(docs, benchmark, window, ws).groupBy(F.col("doc_id").alias("_row")).agg(covered.alias("_covered")))
    lead = F.regexp_extract("text", f"^([{BREAKS}]*)", 1)
    pieces = F.regexp_extract_all("text", F.lit(f"([^{BREAKS}]+[{BREAKS}]*)"))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains("_covered", i))
    return docs.withColumn("_row", row_key()).join(small_side(hit), "_row", "left").select(
        *[F.when(F.col("_covered").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, ""))).alias("text")
          if c == "text" else F.col(c) for c in docs.columns]
    )


def run_contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in all ``documents``."""
    return contamination_report(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
