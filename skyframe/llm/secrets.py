"""Finding secrets in documents: known forms, and random strings by their token efficiency.

A byte-pair vocabulary spends few tokens on words and many on random characters.
Long runs of letters, digits and key signs that mix letters with digits, or small letters with
capitals, and get fewer characters per token than text does are reported as ``random``, unless they are
known digests (hexadecimal of a digest's length), identifiers of the usual
dashed form or in one letter case (capitalised words too), or lie in a span that a known form has found.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .arrow import in_slices

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = ("passw", "secret", "token", "api")
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
DIGEST_SIZES = {32, 40, 56, 64, 96, 128}
IDENTIFIER = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|([A-Z]?[a-z]+([_/-][A-Z]?[a-z]+)*|[A-Z]+([_/-][A-Z]+)*)[_/-]?[0-9]*")

#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters per token below which a string is random.
RANDOM_BELOW = 2.0


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of secrets in known forms."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    for run in RUN.finditer(text):
        for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return found


def random_spans(text: str, taken: list[tuple[int, str, int]], encoding: tiktoken.Encoding) -> list[tuple[int, str, int]]:
    """(start, kind, end) of further strings on which the vocabulary is inefficient."""
    found = []
    for run in RUN.finditer(text):
        value, start, end = run[0], run.start(), run.end()
        if value.upper() == value.lower() or not any(c.isdigit() for c in value) and value in (value.upper(), value.lower()):
            continue
        if DIGEST.fullmatch(value) and len(value) in DIGEST_SIZES or IDENTIFIER.fullmatch(value):
            continue
        if any(a < end and start < b for a, _, b in taken):
            continue
        if len(value) / len(encoding.encode_ordinary(value)) < RANDOM_BELOW:
            found.append((start, "random", end))
    return found


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))))


def secret_spans(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every document: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is a file of base64 tokens and ranks; by default the 50k byte
    vocabulary in the folder that TOKENIZER_DIR names. The driver reads it once and sends it
    along (under 1 MB). Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans in
    known forms), spans (all, as kind:start:end in code points) and n_random. A
    null text counts as empty; repeated rows are scanned each for themselves.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, rows = _encoding(ranks.value), []
        for text in batch["text"].to_pylist():
            base = known_spans(text or "")
            more = random_spans(text or "", base, encoding)
            counts = [sum(kind == k for _, kind, _ in base) for k in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more), len(more)))
        columns = zip(*rows) if rows else [[]] * 6
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        return pa.record_batch(
            [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types)]],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        in_slices(scan),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long",
    )


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return secret_spans(load(spark, tables_dir, "documents"))
