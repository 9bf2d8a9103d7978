"""Text corpus operators on small made-up rows, against brute force, round trips and exact expectations."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from skyframe.llm import jaccard_join, quality
from skyframe.llm.chat import INSTRUCTIONS, format_conversations, read_back
from skyframe.llm.decontamination import contamination_report, without_contaminated, without_spans
from skyframe.llm.fingerprints import document_fingerprints, fingerprints, likeness
from skyframe.llm.jaccard_join import near_duplicate_groups, one_per_group
from skyframe.llm.mixing import leaf_budgets, mixture, take_mixture
from skyframe.llm.personal_data import personal_spans
from skyframe.llm.quality import quality_scores
from skyframe.llm.secrets import secret_spans
from skyframe.llm.sharding import even_tree, grow, shard_manifest, with_shards
from skyframe.llm.workspace import Workspace, small_side

# Extra columns whose names clash with those that operators use inside.
DOCS = "doc_id long, text string, key long, start long, size long, component string, node long"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, 3, "x", 4) for i, t in rows], DOCS)


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "one two three"), (5, "é" * 5000)]


@pytest.mark.parametrize("words,percent,block", [(3, 90, 256), (5, 80, 256), (5, 80, 3), (3, 50, 256), (2, 30, 3)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(3)
    rows = list(ODD)
    for family in range(6):
        base = made_up_words(rng, rng.choice([8, 30, 120, 400]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // (40 if percent >= 80 else 8)))):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.random())
            rows.append((100 + len(rows), " ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy)))
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    got = near_duplicate_groups(docs(spark, rows), words, percent).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), label[i]) for i, s in sets.items()
    }
    kept = one_per_group(docs(spark, rows), words, percent)
    assert kept.columns == docs(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))


def test_members_of_a_crowd_are_sent_once_per_key(spark, monkeypatch):
    """Made-up copies with one edit each: those edited at the same place link, the others fall just short."""
    base = made_up_words(random.Random(5), 100)
    rows = [(i, " ".join([*base[: 10 + i % 16 * 5], f"edited{i}", *base[11 + i % 16 * 5 :]])) for i in range(600)]
    crowds, table = [], Workspace.table

    def watched(self, df, name, *rest):
        out = table(self, df, name, *rest)
        if name == "still_open":
            crowds.extend(out.groupBy("key", "blocks").count().collect())
        return out

    monkeypatch.setattr(Workspace, "table", watched)
    got = near_duplicate_groups(docs(spark, rows), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 16 for i in range(600)}
    assert max(c["count"] for c in crowds) > 256 and {c["blocks"] for c in crowds} == {1}


def test_all_texts_of_a_repeated_doc_id_share_their_links(spark):
    rng = random.Random(5)
    first, second, third = ([made_up_words(rng, 60) for _ in range(3)])
    near = [*second[:-1], "edited"]
    rows = [(7, first), (7, second), (8, near), (3, first), (9, third), (4, third), (9, first), (6, made_up_words(rng, 60))]
    got = near_duplicate_groups(docs(spark, [(i, " ".join(t)) for i, t in rows]), 3, 80).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (4, 3), (6, 6), (7, 3), (7, 3), (8, 3), (9, 3), (9, 3)]


def test_quality_learns_from_preferences(spark):
    rng = random.Random(5)
    good = [(i, " ".join(made_up_words(rng, 60)) + ".") for i in range(150)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in made_up_words(rng, 60))) for i in range(50)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(7, None)], "doc_id long, quality int")
    got = quality_scores(docs(spark, good + bad + ODD), labels).collect()
    assert len(got) == 200 + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and (r.doc_id >= 1000 or r.doc_id > 5)]
    assert len(held) > 20 and all(r.predicted == int(r.doc_id < 1000) for r in held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    assert {r.score for r in quality_scores(docs(spark, ODD), labels.limit(0)).collect()} == {0.5}


def test_every_labelled_document_is_compared(spark, monkeypatch):
    monkeypatch.setattr(quality, "PAIRS", 100)
    monkeypatch.setattr(quality, "DEALT", 50)
    rated = spark.range(1000).selectExpr("id AS doc_id", "id % 5 > 0 AS good", "array(1.0D) AS features")
    pairs = [(r.better_id, r.worse_id) for r in quality.preferences(rated, 800, 200).collect()]
    assert {i for pair in pairs for i in pair} == set(range(1000))
    assert all(a % 5 and b % 5 == 0 for a, b in pairs) and len(pairs) == len(set(pairs)) < 10 * 1000


def test_conversations_round_trip(spark):
    # Made-up turns; some texts imitate the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [", "<<<SYS>>", None, "", "plain"]
    rows = [(c, t, role, texts[(c + t) % 6], "x") for c in range(6) for t, role in enumerate(["user", "assistant", "user", "assistant"])]
    rows += [(10, 0, "assistant", "first", "x"), (11, None, None, "odd", "x"), (11, 1, "user", "again", "x"), (11, 1, "user", "again", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segment string")
    segments = format_conversations(turns)
    assert all(not any(c in r.text for c in INSTRUCTIONS.controls) for r in segments.where("is_text").collect())
    got = {r.conv_id: r for r in read_back(segments).collect()}
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in group)
        learned = "".join(r[3] or "" for r in group if r[2] == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(group), len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].in_order == (conv < 10)
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_secrets(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    token = "zX9qLw3Vt8Rk2Pf6Yh1Bn5Jd"
    rows = [(10, f'Password: "hunter2hunter" {key} {"0af9" * 8} x={token} api_key=short'), (11, "a_long_identifier_name_12 " + "0a" * 20)]
    got = {r.doc_id: r for r in secret_spans(docs(spark, rows + ODD)).collect()}
    text = rows[0][1]
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in got[10].spans.split(","))] == [
        'Password: "hunter2hunter', key, "0af9" * 8, token]
    assert (got[10].n_assign, got[10].n_access, got[10].n_hex, got[10].n_random) == (1, 1, 1, 1)
    assert got[11].spans == "hex:26:66"
    assert got[1].spans == "" and got[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_strings_without_the_usual_mix(spark):
    # Made-up credentials: one ends in its only digits, one has none.
    tokens = ["qZxVbKwLpTjRmXcW42", "qZxVbKwLpTjRmXcWgHnD"]
    names = ["getElementsByClassName", "AbstractSingletonProxyFactory2", "src/main/java/resources", "MAXIMUM_CONNECTIONS_10", "Einstschkeitieein"]
    got = secret_spans(docs(spark, [(1, " ".join(tokens + names))])).collect()
    assert got[0].spans == "random:0:18,random:19:39"


def test_personal_data(spark):
    # Made-up persons and numbers.
    rows = [(100 + i, f"mail me at user{i}@mail.example.com or call phone: +1 (555) 010-{1000 + i} now") for i in range(30)]
    rows += [(200, "phone: 555-0199-77 and 1.2.3.4, 999.1.2.3, card 4111 1111 1111 1111, order 12345678")]
    got = {r.doc_id: r for r in personal_spans(docs(spark, rows + ODD)).collect()}
    assert all((got[100 + i].n_email, got[100 + i].n_phone) == (1, 1) for i in range(30))
    assert (got[200].n_email, got[200].n_ip, got[200].n_card, got[200].n_phone) == (0, 1, 1, 0)
    assert got[200].spans.split(",")[-1] == "context:7:18" and got[200].n_context == 1
    assert got[1].spans == ""


def _budgets(tree, weights, total):
    """Fill a tree of capacities by repeated sharing."""
    if not isinstance(tree, dict):
        return {(): min(total, tree)}

    def size(node):
        return sum(map(size, node.values())) if isinstance(node, dict) else node

    given = dict.fromkeys(tree, 0.0)
    while total > 1e-9 and (room := [k for k in tree if size(tree[k]) - given[k] > 1e-9]):
        share = total / sum(weights.get(k, 1.0) for k in room)
        for k in room:
            step = min(share * weights.get(k, 1.0), size(tree[k]) - given[k])
            given[k] += step
            total -= step
    return {(k, *path): v for k in tree for path, v in _budgets(tree[k], weights, given[k]).items()}


def test_budgets_go_to_siblings_first(spark):
    tree = {"a": {"b": {"c": 10.0, "d": 500.0}, "e": {"f": 40.0}}, "g": {"h": {"i": 2000.0, "j": 5.0}}}
    weights = {"a": 3.0, "e": 2.0, "d": 4.0}
    rows = [(x, y, z, v) for x, t in tree.items() for y, u in t.items() for z, v in u.items()]
    paths = {"a": 3.0, "a/e": 2.0, "a/b/d": 4.0}
    got = leaf_budgets(spark.createDataFrame(rows, "x string, y string, z string, capacity double"), ["x", "y", "z"], F.lit(900.0), paths)
    expected = _budgets(tree, weights, 900.0)
    assert {tuple(r.leaf.split("/")): r.budget for r in got.collect()} == {k: int(v + 1e-6) for k, v in expected.items()}


def test_mixture_fills_budgets_with_seeded_epochs(spark):
    rows = [(i, "x" * (40 + i % 7)) for i in range(400)]
    source = {"source": F.when(F.col("doc_id") % 10 == 0, "small").otherwise("large")}
    got = mixture(docs(spark, rows), source, {}, budget_share=0.5, max_epochs=4).collect()
    used = collections.Counter()
    for r in got:
        used[r.leaf] += r.tokens
    total = sum(-(-len(t) // 4) for _, t in rows)
    assert all(0 <= total / 4 - used[leaf] <= 12 for leaf in ("small", "large"))
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    assert {r.epoch for r in got if r.leaf == "small"} == {0, 1, 2}
    once = take_mixture(docs(spark, rows), source, {}, budget_share=1.0)
    assert once.count() == 400
    assert mixture(docs(spark, []), source, {}, 1.0).count() == 0
    assert take_mixture(docs(spark, ODD), {"source": F.lit(None).cast("string")}, {}, 1.0).count() == len(ODD) - 1


def test_shards(spark):
    tree = even_tree(24)
    rows = docs(spark, [(i, "t" * i) for i in range(3000)] + ODD)
    got = shard_manifest(rows, tree, grow(tree, 24)).collect()
    assert len(got) == 3000 + len(ODD)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.6 * min(map(len, slots.values()))
    # A heavier shard draws rows only into its own region.
    heavier = even_tree(24)
    heavier["region-1"]["rack-0"][1] = 3.0
    both = with_shards(with_shards(rows, tree), heavier, "then").where("shard <> then")
    assert both.count() > 0 and {r.then % 4 for r in both.select("then").collect()} == {1}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice(["the", "of", "Cat", "dog", "é1"]) for _ in range(n))) for i, n in enumerate([1, 4, 7, 9, 10, 25, 40])]
    items[0] = (0, "unique")
    rows = [(100 + i, ", ".join(made_up_words(rng, rng.randint(0, 9))) + " -- " + items[i % 7][1].upper().replace("É", "é") + "! " +
             " ".join(rng.choice(["the", "of", "cat"]) for _ in range(12))) for i in range(40)]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = collections.defaultdict(set)
    for i, text in items:
        w = word.findall(text.translate(lower))
        for k in range(len(w) - min(10, len(w)) + 1):
            windows[tuple(w[k:k + min(10, len(w))])].add(str(i))
    benchmark = spark.createDataFrame(items + [(50, None), (51, "..."), items[5]], "item_id long, text string")
    got = {r.doc_id: r for r in contamination_report(docs(spark, rows + ODD), benchmark).collect()}
    for i, text in rows:
        w, hit, named = word.findall(text.translate(lower)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= ids
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (len(w), len(hit), len(named), digest)
    assert got[1].n_words == 0 and not got[1].contaminated
    clean = without_contaminated(docs(spark, rows + ODD), benchmark)
    assert clean.count() == len(ODD) + sum(not got[i].contaminated for i, _ in rows)
    cut = without_spans(docs(spark, rows + ODD), benchmark)
    assert cut.count() == len(rows + ODD)
    assert contamination_report(docs(spark, rows), benchmark.limit(0)).where("contaminated").count() == 0


def test_contamination_without_doc_id(spark):
    benchmark = spark.createDataFrame([(1, "the cat sat on the mat")], "item_id long, text string")
    rows = docs(spark, [(None, "so the cat sat on the mat"), (None, "another text"), (None, None), (7, "the cat sat on the mat")])
    got = contamination_report(rows, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == [(0, 0, 0), (0, 2, 0), (0, 7, 6), (7, 6, 6)]
    assert {r.text for r in without_contaminated(rows, benchmark).collect()} == {"another text", None}
    assert {r.text for r in without_spans(rows, benchmark).collect()} == {"so ", "another text", None, ""}


def covered_words(found, doc_id):
    return {w for r in found if r.doc_id == doc_id and r.removed for w in range(r.first_word, r.first_word + r.n_words)}


def test_tables_with_long_lists_are_not_broadcast(spark):
    lists = spark.range(3).selectExpr("id", "sequence(1, 10) AS places", "CAST(NULL AS array<int>) AS none").localCheckpoint()

    def is_broadcast(rows):
        side = small_side(lists, rows, ["places", "none"])
        return "ResolvedHint" in side._jdf.queryExecution().analyzed().toString()

    assert is_broadcast(33) and not is_broadcast(32)


def test_fingerprints(spark):
    rng = random.Random(1)
    texts = [" ".join(made_up_words(rng, 400)) for _ in range(20)]
    prints = fingerprints(texts)
    assert prints == [fingerprints([t])[0] for t in texts]
    moved = fingerprints(["something in front, " + t for t in texts])
    assert all(likeness(a, b) > 0.9 for a, b in zip(prints, moved))
    assert all(likeness(a, b) < 0.1 for a, b in zip(prints, prints[1:]))
    got = document_fingerprints(docs(spark, ODD)).collect()
    assert len(got) == len(ODD) and len({r.fingerprint for r in got if r.doc_id in (1, 2)}) == 1
    assert document_fingerprints(docs(spark, [])).count() == 0


def test_contamination_in_greek_capitals(spark):
    """A capital sigma has two small forms, chosen by what follows it; made-up words that end in one."""
    words = [w + "ΣΑΣ" for w in "ΑΒΓΔΕΖΗΘΙΚΛ"]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = docs(spark, [(n, sep.join(["x", *words, "y"])) for n, sep in enumerate([" ", ".", "'", ": ", "^"])])
    assert [(r.n_words, r.n_hit) for r in contamination_report(rows, benchmark).collect()] == [(13, 11)] * 5
