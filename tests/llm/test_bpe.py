"""Encoding and decoding with a byte-pair vocabulary, held against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from skyframe.llm.bpe import Encoder, Vocabulary, token_report, with_decoded_text, with_token_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = [
    "", "é" * 5000, "a" * 3001, " " * 700 + "x", "\n\n a\t\t b  \n", "<|endoftext|>hi<|endoftext|><|endoftext|> x", "日本語 テスト ٣٤ हिन्दी",
    "I'll don't 'S 'twas", "  x \x85y\xa0 z", "😀👍🏽 x", "\x1c\x1d a\x1fb", "aaaaaaaaab" * 50, "՘ ֋", "x" * 70 + " the" * 400,
]


def random_texts(n):
    rng = random.Random(1)
    wide = [lambda: rng.randrange(32, 127), lambda: rng.randrange(0xA0, 0x600), lambda: rng.randrange(0x1E00, 0x3100), lambda: rng.choice([32, 10])]
    return ["".join(chr(rng.choice(wide)()) for _ in range(200)) for _ in range(n)] + [
        "".join(rng.choice("abaner the ing 's") for _ in range(300)) for _ in range(n)]


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY, encoding="utf-8") as file:
        return Encoder(Vocabulary(file.read()))


def test_ids_equal_those_of_the_library(encoder, monkeypatch):
    texts = ODD + random_texts(200)
    expected = [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts).to_pylist() == expected
    # Long texts are split in blocks, and words are forgotten in between.
    monkeypatch.setattr("skyframe.llm.bpe.BLOCK", 50)
    monkeypatch.setattr("skyframe.llm.bpe.REMEMBERED", 20)
    assert encoder.encode(texts).to_pylist() == expected


def test_words_are_proposed_only_when_merging_agrees(encoder):
    vocabulary = encoder.vocabulary
    words = [w.encode() for t in random_texts(50) for w in t.split(" ")]
    assert vocabulary.encoded(words) == [vocabulary.merged_long(w) for w in words] == [vocabulary.merged(w) for w in words]


def test_documents_round_trip(spark):
    rows = [(i, t, 1) for i, t in enumerate(ODD)] + [(None, "no id", 2), (3, None, 3), (3, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = Tokenizer.from_file(VOCABULARY)
    got = sorted(map(tuple, token_report(docs).collect()), key=str)
    expected = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        said = library.decode(ids, skip_special_tokens=False)
        assert said == (text or "")
        expected.append((i, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), said))))
    assert got == sorted(expected, key=str)
    assert token_report(docs.limit(0)).count() == 0


def test_cut_tokens_decode_like_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    ids = library.encode("日本語 é😀", add_special_tokens=False).ids
    rows = [(k, ids[k:]) for k in range(len(ids))] + [(100, None), (101, [50256, 5])]
    got = with_decoded_text(spark.createDataFrame(rows, "k long, ids array<int>")).collect()
    assert {r.k: r.text for r in got} == {k: library.decode(row or [], skip_special_tokens=False) for k, row in rows}


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("a b", 1.5, [1])], "text string, size double, other array<int>")
    assert with_token_ids(docs).columns == ["size", "other", "ids"]
    assert with_decoded_text(with_token_ids(docs)).select("text").first().text == "a b"
