r"""Encoding and decoding texts with a byte-level BPE vocabulary: speculate, verify, and merge only where need be.

Byte-pair encoding applies merges in the order of their ranks, which is slow to do
for every word. Most words come out right by a guess:

1. The longest token that fits next is taken, again and again.
2. A row of tokens is the true encoding exactly when no merge would join pieces
   across a border between two of them. For a pair of tokens this is found by undoing
   their merges from the latest on, and asking at each step whether the pieces at
   the border would have merged first. All pairs of a batch are tested at once, as arrays.
3. Only words with a failing pair are merged step by step.

Words repeat, so each worker remembers those it has encoded, up to a limit.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ..sources.tables import load

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: The same for texts of Latin characters below U+0100, in a form that the quicker library can do.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\x09-\x0D\x20\x85\xA0"
SPLIT_LATIN = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
LATIN = re.compile("[\0-ÿ]*")

#: Scripts whose letters and digits are the same in all versions of Unicode in use: Latin, Greek, Cyrillic, general signs.
SETTLED = re.compile("[\0-ԯ‐-⁯₠-₿←-⋿]*")

#: A single space between other characters; a piece always starts there.
BORDER = re.compile(r"(?<=\S) (?=\S)")

#: Characters that are split at a time, and words that a worker remembers.
BLOCK = 1 << 20
REMEMBERED = 1 << 20

#: Bytes of words in which the next merge is found by looking at all pairs.
SHORT = 64

NEVER = 1 << 40
NO_MERGE = (NEVER, -1)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable bytes for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens by id and by bytes, and the merge that makes each token."""

    def __init__(self, config: str):
        config = json.loads(config)
        model, added = config["model"], config["added_tokens"]
        plain = not any(token[flag] for token in added for flag in ("lstrip", "rstrip", "single_word", "normalized"))
        if model["type"] != "BPE" or config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel" or not plain:
            raise ValueError("Only byte-level BPE vocabularies without a normalizer are supported")
        letters = byte_letters()
        names = model["vocab"]
        size = max([*names.values(), *(token["id"] for token in added)]) + 1
        self.added = {token["content"]: token["id"] for token in added}
        self.bytes = [b""] * size
        for name, i in names.items():
            self.bytes[i] = bytes(letters[c] for c in name)
        for content, i in self.added.items():
            self.bytes[i] = content.encode()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, made = (np.array([names[name(pair)] for pair in pairs], dtype=np.int64)
                             for name in (lambda p: p[0], lambda p: p[1], "".join))
        if len(np.unique(made)) < len(made):
            raise ValueError("Two merges make the same token")
        self.rank, self.left, self.right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        self.size, keys = size, left * size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NEVER * size), np.append(order, NEVER)
        self.merges = {(a, b): (r, c) for r, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.byte_ids = [names[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # A token can be proposed when its own bytes encode to it.
        whole = np.ones(size, dtype=bool)
        whole[made] = ~self.joined(left, right, 2 * np.arange(len(made)))
        for a, b, c in zip(left.tolist(), right.tolist(), made.tolist()):
            whole[c] &= whole[a] & whole[b]
        self.ids = {self.bytes[i]: i for i in names.values() if whole[i]}
        # Size of the longest token by its first two bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))

    def joined(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of two neighbouring tokens joins pieces across their border.

        ``until`` is twice the rank at which a piece at the border is gone; for one on the right side
        it is one more, since of equal merges the leftmost comes first.
        """
        found, rows = np.zeros(len(left), dtype=bool), np.arange(len(left))
        until = np.full(len(left), 2 * NEVER) if until is None else until
        while len(rows):
            keys = left * self.size + right
            at = np.searchsorted(self.pair_keys, keys)
            merged = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            found[rows] = 2 * merged < until
            left_rank, right_rank = self.rank[left], self.rank[right]
            going = ~found[rows] & ((left_rank >= 0) | (right_rank >= 0))
            undo_left = left_rank > right_rank
            until = np.where(undo_left, 2 * left_rank, 2 * right_rank + 1)[going]
            left, right = np.where(undo_left, self.right[left], left)[going], np.where(undo_left, right, self.left[right])[going]
            rows = rows[going]
        return found

    def proposed(self, word: bytes) -> list[int]:
        """The longest token that fits next, up to the end."""
        out, at, ids, longest = [], 0, self.ids, self.longest
        while at < len(word):
            end = at + longest.get(word[at:at + 2], 1)
            while (piece := word[at:end]) not in ids:
                end -= 1
            out.append(ids[piece])
            at += len(piece)
        return out

    def merged(self, word: bytes) -> list[int]:
        """The word's tokens by merging, lowest rank first, leftmost first among equal ones."""
        if len(word) > SHORT:
            return self.merged_long(word)
        ids, merges = [self.byte_ids[b] for b in word], self.merges
        found = [merges.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NO_MERGE:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merges.get((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(found):
                found[i] = merges.get((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def merged_long(self, word: bytes) -> list[int]:
        """The same for words of any length: open merges wait in a heap."""
        ids: list[int | None] = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        open_pairs = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(open_pairs)
        while open_pairs:
            _, token, i, pair = heapq.heappop(open_pairs)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:  # one of the two has merged meanwhile
                continue
            ids[i], ids[j], after[i] = token, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(open_pairs, (*self.merges[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i is not None]

    def encoded(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word."""
        out = [self.proposed(word) for word in words]
        tokens = np.fromiter((t for row in out for t in row), dtype=np.int64)
        owner = np.repeat(np.arange(len(out)), [len(row) for row in out])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        wrong = self.joined(pairs // self.size, pairs % self.size)[which]
        for i in np.unique(owner[inner[wrong]]).tolist():
            out[i] = self.merged(words[i])
        return out


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.places = {special: k for k, special in enumerate(self.vocabulary.added)}
        self.flat = np.array(list(self.vocabulary.added.values()), dtype=np.int32)
        self.starts, self.sizes = np.arange(len(self.flat)), np.ones(len(self.flat), dtype=np.int64)

    def learn(self, words: set[str]) -> None:
        words = list(words - self.places.keys())
        found = self.vocabulary.encoded([word.encode() for word in words])
        sizes = np.array([len(row) for row in found], dtype=np.int64)
        self.places.update(zip(words, range(len(self.starts), len(self.starts) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter((t for row in found for t in row), dtype=np.int32)])

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text that are merged by themselves, some at a time; special tokens are pieces too."""
        parts = self.specials.split(text) if self.vocabulary.added else [text]
        for k, part in enumerate(parts):
            if k % 2:
                yield [part]
                continue
            at = 0
            while at < len(part):
                border = BORDER.search(part, at + BLOCK)
                end = border.start() if border else len(part)
                block = part[at:end]
                if LATIN.fullmatch(block):
                    yield SPLIT_LATIN.findall(block)
                elif SETTLED.fullmatch(block):
                    yield SPLIT.findall(block)
                else:
                    yield [block[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(block)]
                at = end

    def encode(self, texts: Iterable[str]) -> pa.Array:
        """A list of token ids for each text."""
        rows: list[list[np.ndarray]] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def settle() -> None:
            if len(self.places) > REMEMBERED:
                self.forget()
            self.learn(set().union(*(pieces for _, pieces in waiting)))
            for row, pieces in waiting:
                at = np.fromiter(map(self.places.__getitem__, pieces), dtype=np.int64, count=len(pieces))
                rows[row].append(gathered(self.flat, self.starts[at], self.sizes[at]))
            waiting.clear()

        for row, text in enumerate(texts):
            rows.append([])
            for pieces in self.pieces(text):
                waiting.append((row, pieces))
                size += len(pieces)
                if size > BLOCK // 4:
                    settle()
                    size = 0
        settle()
        offsets = np.cumsum([0, *(sum(map(len, parts)) for parts in rows)], dtype=np.int32)
        ids = np.concatenate([np.empty(0, dtype=np.int32), *(part for parts in rows for part in parts)])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


@lru_cache(maxsize=1)
def _encoder(config: str) -> Encoder:
    return Encoder(Vocabulary(config))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _shared_config(spark: SparkSession, vocabulary: str | None):
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def with_token_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` with ``text`` replaced by ``ids``, its tokens.

    ``vocabulary`` is a tokenizer file in JSON; by default the 50k byte vocabulary in the folder that
    TOKENIZER_DIR names. The driver reads it once and sends it along (under 2 MB). Texts
    are encoded whole, without tokens around them; the name of a special token inside a text becomes
    that token. A null text counts as empty and has no tokens. Rows are encoded each for themselves.
    """
    config = _shared_config(docs.sparkSession, vocabulary)
    others = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(config.value)
        for part in _slices(batches):
            ids = encoder.encode(text or "" for text in part["text"].to_pylist())
            yield pa.record_batch([*part.select(others).columns, ids], [*others, "ids"])

    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.array().cast("array<int>").alias("ids")).schema
    return docs.mapInArrow(encode, schema)


def with_decoded_text(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``tokens`` with ``ids`` replaced by ``text``, what they say.

    Special tokens are written out, and bytes that are no UTF-8 become replacement characters. Null ids give an empty text.
    """
    config = _shared_config(tokens.sparkSession, vocabulary)
    others = [c for c in tokens.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(config.value).vocabulary.bytes
        flat, sizes = np.frombuffer(b"".join(known), dtype=np.uint8), np.array([len(b) for b in known])
        starts = np.cumsum(sizes) - sizes
        for part in _slices(batches):
            texts = []
            for ids in part["ids"]:
                ids = np.asarray(ids.values) if ids.is_valid else np.empty(0, dtype=np.int32)
                pieces = (ids[at:at + BLOCK] for at in range(0, len(ids), BLOCK))
                texts.append(b"".join(gathered(flat, starts[p], sizes[p]).tobytes() for p in pieces).decode("utf-8", "replace"))
            yield pa.record_batch([*part.select(others).columns, pa.array(texts, pa.string())], [*others, "text"])

    schema = tokens.select(*[F.col(f"`{c}`") for c in others], F.lit("").alias("text")).schema
    return tokens.mapInArrow(decode, schema)


def token_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Sizes and digests of each document's tokens and of what they decode to: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_tokens,
    ids_sha256 (of the ids as decimals, comma-joined) and decoded_sha256 (of the text in UTF-8).
    """
    tokens = with_token_ids(docs.select(F.col("doc_id").cast("long"), "text"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"), "ids",
    )
    return with_decoded_text(tokens, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def run_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` encoded and decoded."""
    return token_report(load(spark, tables_dir, "documents"))
