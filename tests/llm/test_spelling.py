"""Spelling variants, held against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import random
import re

from skyframe.llm.spelling import document_spellings, spelling_variants


def is_near(a: str, b: str) -> bool:
    """Whether one letter more, less or other makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < 5 * n:
            form = None
        rows[word] = [form, None, n, len(near), form and counts[form]]
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word][1] = root
    return {word: tuple(row) for word, row in rows.items()}


def edited(rng, word):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abcé")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcé") for _ in range(n)) for n in (1, 2, 3, 6, 6, 6, 7, 8, 9, 12, 39, 39, 40, 40, 41, 41, 90, 300) for _ in range(3)}
    for _ in range(3):
        words |= {edited(rng, word) for word in words for _ in range(3)} - {""}
    words = rng.sample(sorted(words), 900) + ["a" * n for n in range(1, 60)]
    counts = {word: 5 ** rng.randint(0, 6) + rng.randint(0, 1) for word in words}
    got = spelling_variants(spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")).collect()
    assert len(got) == len(counts) + 1
    assert {r.word: tuple(r)[1:] for r in got if r.word} == expected(counts)
    assert [tuple(r) for r in got if r.word is None] == [(None, None, None, 7, 0, None)]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents_are_counted(spark):
    texts = ["Letters LETTERS, lettters; Étude×x Étudexx"] * 5 + ["letters " * 60, None, "", "short lettersx", "一letters一"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    found = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").replace("L", "l").replace("ETTERS", "etters")))
    counts = {word: n for word, n in found.items() if n >= 5 and len(word) >= 6}
    assert {r.word: tuple(r)[1:] for r in document_spellings(docs).collect()} == expected(counts)
