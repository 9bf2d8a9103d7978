"""Finding personal data in documents: known forms, and further identifiers by their context.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.
Other identifiers (customer numbers, handles with digits) do not, but they stand
in the same contexts. The known entities are the seeds: the words before them
are patterns, and patterns and the strings they introduce form a graph that is
scored in turns. A pattern is as sure as the mean score of its instances, with a
prior against rare ones; an instance is as sure as its best pattern. Strings with digits that a
sure pattern introduces are reported as ``context``.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .arrow import in_slices
from .workspace import Workspace, small_side

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: A string that could identify somebody: at least four digits, perhaps with letters and inner signs.
CANDIDATE = re.compile(r"(?<![^\s(\[\"'=:])(?=(?:[^\s0-9]*[0-9]){4})[A-Za-z0-9][A-Za-z0-9_/-]*[A-Za-z0-9]")
CONTEXT = re.compile(r"(\S+)[\s(\[\"']*$")

#: Turns of scoring, prior weight against rare patterns, and the score from which a pattern is sure.
TURNS = 3
PRIOR = 2.0
SURE = 0.6


def _emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    return found


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def known_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) of personal data in known forms, by kind."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    found["email"] = _emails(text)
    if DIGIT.search(text):
        found["ip"] = [m.span() for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
        found["card"] = [m.span() for m in CARD.finditer(text) if _is_card(m[0])]
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _pattern(text: str, start: int) -> str | None:
    before = CONTEXT.search(text, max(0, start - 60), start)
    return before[1].lower() if before else None


def _mentions(text: str, known: dict[str, list[tuple[int, int]]]) -> list[dict]:
    spans = [span for kind in KINDS for span in known[kind]]
    mentions = [(a, b, True) for a, b in spans]
    if DIGIT.search(text):
        mentions += [
            (*m.span(), False) for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, b in spans)
        ]
    return [
        {"start": a, "end": b, "seed": seed, "instance": text[a:b], "pattern": pattern}
        for a, b, seed in mentions
        if (pattern := _pattern(text, a))
    ]


MENTIONS = "array<struct<start:long,end:long,seed:boolean,instance:string,pattern:string>>"


def _scan(docs: DataFrame) -> DataFrame:
    mention = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_()), ("instance", pa.string()), ("pattern", pa.string())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch["text"].to_pylist()]
        known = [known_spans(text) for text in texts]
        counts = [pa.array([len(k[kind]) for k in known], pa.int64()) for kind in KINDS]
        listed = [",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in k[kind]) for k in known]
        keys = [int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True) for text in texts]
        return pa.record_batch(
            [batch["doc_id"], pa.array(keys, pa.int64()), *counts, pa.array(listed, pa.string()),
             pa.array([_mentions(t, k) for t, k in zip(texts, known)], pa.list_(mention))],
            ["doc_id", "text_key", *[f"n_{kind}" for kind in KINDS], "base", "mentions"],
        )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        in_slices(scan), f"doc_id long, text_key long, {counts}, base string, mentions {MENTIONS}"
    )


def sure_patterns(mentions: DataFrame, ws: Workspace) -> DataFrame:
    """Patterns (words before an entity) that introduce personal data nearly always.

    ``mentions`` has pattern, instance and seed; each pair of pattern and instance counts once.
    """
    edges = ws.table(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "edges")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(TURNS):
        patterns = ws.table(
            scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + PRIOR)).alias("sure")), f"patterns_{turn}"
        )
        best = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("sure").alias("best"))
        scored = edges.join(best, "instance").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("best")))
    return patterns.where(F.col("sure") >= SURE).select("pattern")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every document: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans in known
    forms), spans (all, as kind:start:end in code points) and n_context. A null
    text counts as empty. Without seeds no pattern is sure, and only known forms count.
    """
    with Workspace(docs.sparkSession) as ws:
        scanned = ws.result(_scan(docs), "scanned")
        mentions = ws.table(scanned.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*"), "mentions")
        patterns = small_side(ws.table(sure_patterns(mentions, ws), "sure"))
        span = F.format_string("context:%d:%d", "start", "end")
        found = (
            mentions.where("not seed").join(patterns, "pattern")
            .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
            .agg(F.array_sort(F.collect_set(F.struct("start", span.alias("span")))).alias("more"))
        )
        found = ws.result(found, "found")
    more = F.coalesce(F.col("more.span"), F.array().cast("array<string>"))
    same = scanned.doc_id.eqNullSafe(found._doc) & (scanned.text_key == found._key)
    return scanned.join(found, same, "left").select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), more).alias("spans"), F.size(more).cast("long").alias("n_context"),
    )


def run_personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_spans(load(spark, tables_dir, "documents"))
