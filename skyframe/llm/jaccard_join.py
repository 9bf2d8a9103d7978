"""Similarity join of documents on word n-gram sets, with parity sketches.

A document is the set of its distinct word n-grams. Two documents link when the
Jaccard similarity of their sets reaches a threshold. No link is missed:

1. Every n-gram flips one bit of a parity sketch, so the Hamming distance of two
   sketches is at most the number of elements in which the sets differ. The sketch
   has a bit for every hash value; each of its parts is kept as the XOR of the
   positions that are set, which is all that comparing parts needs.
2. At a given threshold, sets in one size band differ in at most k elements. The
   sketch of a band has more than k parts, so linked documents agree on
   at least one whole part. A document takes part in its own size band and in every
   band below in which a linked document could be.
3. A part says little when very many documents share it because it holds only
   n-grams of a common passage. Linked documents agree on more parts than either
   can spare, so each leaves out as many parts as it can spare, the most common
   ones first. The rarest part they share is never among those.
4. Documents that share a part are compared exactly. Equal sets are one node from
   the start. Each document is first compared with one member of its groups, which
   joins most near copies. Groups that still hold several components are compared
   within themselves, in blocks of bounded size that return only the links that
   join components; no pairs are emitted. A pair is compared under one of its keys
   only, and a text is sent only to the groups in which it is compared.

Hashes of n-grams have 64 bits; see ``wordhash``.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..sources.tables import load
from .arrow import in_slices, longs
from .wordhash import mix, shingle_set
from .workspace import Workspace, small_side

#: Most documents per block when a group is compared within itself, and about how many characters they have together.
#: Each member is sent once per block of its group, so blocks are as large as a task can hold.
BLOCK = 2048
BLOCK_CHARS = 1 << 24


def largest_difference(total: int, percent: int) -> int:
    """Most elements in which two linked sets of ``total`` elements together can differ."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=8)
def size_bands(percent: int) -> tuple[list[int], list[int]]:
    """Lower size of each band, and the sketch parts each band needs."""
    lower = [1]
    while lower[-1] < 1 << 40:
        lower.append(max(lower[-1] + 1, lower[-1] * 3 // 2))
    parts = []
    for above in lower[1:]:
        small = above - 1
        needed = largest_difference(small + small * 100 // percent, percent) + 1
        parts.append(needed + -(-needed // 8))
    return lower, parts


def sketch_keys(elements: np.ndarray, band: int, parts: int, differing: int) -> tuple[np.ndarray, int]:
    """One key per sketch part, and how many more parts the set can do without.

    A part is the XOR of the elements that fall into it. ``differing``
    parts at most can differ from a partner's; empty parts are left out when enough others remain.
    """
    edges = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
    starts = np.searchsorted(elements, edges)
    ends = np.append(starts[1:], len(elements))
    parity = np.bitwise_xor.reduceat(mix(elements), np.minimum(starts, len(elements) - 1))
    parity[starts == ends] = 0
    place = np.arange(parts, dtype=np.uint64) + (np.uint64(band) << np.uint64(40))
    keys, filled = mix(parity + mix(place)), parity != 0
    spare = int(np.count_nonzero(filled)) - differing - 1
    return (keys[filled], spare) if spare >= 0 else (keys, -1)


def document_keys(elements: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Sketch keys of a set in every size band in which it can have a partner, and the parts it can spare."""
    n = len(elements)
    if n == 0:
        return elements, -1
    lower, parts = size_bands(percent)
    band = bisect_right(lower, n) - 1
    differing = largest_difference(n + n * 100 // percent, percent)
    found = [sketch_keys(elements, band, parts[band], differing)]
    while band and -(-n * percent // 100) < lower[band]:
        band -= 1
        found.append(sketch_keys(elements, band, parts[band], largest_difference(n + lower[band + 1] - 1, percent)))
    return np.concatenate([keys for keys, _ in found]), min(spare for _, spare in found)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        keys = [document_keys(s, percent) for s in sets]
        return pa.record_batch(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
             longs([k for k, _ in keys]), pa.array([spare for _, spare in keys], pa.int64())],
            ["doc_id", "n_shingles", "digest", "keys", "spare"],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        in_slices(profile), "doc_id long, n_shingles long, digest binary, keys array<long>, spare long"
    )


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, compared exactly."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep, last, left = [], None, None
        for text_a, text_b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
            if text_b != last:  # rows of one b mostly follow each other
                last, left = text_b, shingle_set(text_b, words)
            right = shingle_set(text_a, words)
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(left) + len(right) - both))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(in_slices(compare), "a long, b long")
    )


def _in_common(lists: list[np.ndarray]):
    """A function that counts, for the list at a position, the elements it has in common with every list."""
    place = np.unique(np.concatenate(lists), return_inverse=True)[1]
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])[np.argsort(place, kind="stable")]
    holders = np.split(owners, np.cumsum(np.bincount(place))[:-1])
    places = np.split(place, cuts)
    return lambda i: np.bincount(np.concatenate([owners[:0], *(holders[p] for p in places[i])]), minlength=len(lists))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as arrays."""
    lists = column.combine_chunks()
    return np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])


def _agreeing(lists: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """For each two lists, how many elements they share."""
    n, place = len(lists), np.unique(np.concatenate(lists), return_inverse=True)[1]
    owner = np.repeat(np.arange(n), [len(x) for x in lists])
    shared = np.bincount(place)[place] > 1
    place, owner = np.unique(place[shared], return_inverse=True)[1], owner[shared]
    total = np.zeros((n, n), dtype=np.float32)
    places = int(place.max(initial=-1)) + 1
    width = min(width, max(places, 1))
    for start in range(0, places, width):
        here = (place >= start) & (place < start + width)
        held = np.bincount(owner[here] * width + place[here] - start, minlength=n * width).reshape(n, width).astype(np.float32)
        total += held @ held.T
    return total


def _due(block: pa.Table) -> np.ndarray:
    """For each two documents of a block, whether they are to be compared here.

    Pairs that also meet under a smaller key are compared there, and pairs from one
    part of a group in the block that holds that part alone. Pairs of one component need no comparison.
    """
    alone = block["row"][0] == block["column"][0]
    groups, own = block["component"].to_numpy(), block["own"].to_numpy()
    due = np.array([(groups != group) & (alone | (own != part)) for group, part in zip(groups, own)])
    return due & (_agreeing(_lists(block["meets"])) == 0)


def _with_possible_partner(block: pa.Table) -> pa.Table:
    """The documents of a block that are to be compared with at least one other."""
    return block.select(["key", "row", "column", "doc_id", "component", "own"]).filter(pa.array(_due(block).any(axis=1)))


def _links_in_block(words: int, percent: int):
    """Compare the documents of a block; emits links that join different components, as few as do."""

    def compare(block: pa.Table) -> pa.Table:
        due, found = _due(block), []
        ids, groups = block["doc_id"].to_pylist(), np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        sets = [shingle_set(text, words) for text in block["text"].to_pylist()]
        sizes, common = np.array([len(s) for s in sets]), _in_common(sets)
        for i in range(len(ids)):
            open_pairs = due[i] & (groups != groups[i])
            open_pairs[:i] = False
            if not open_pairs.any():
                continue
            both = common(i)
            for j in np.flatnonzero(open_pairs & (both > 0) & (100 * both >= percent * (sizes + sizes[i] - both))):
                if groups[j] != groups[i]:
                    groups[groups == groups[j]] = groups[i]
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def linked_components(
    members: DataFrame, texts: DataFrame, words: int, percent: int, ws: Workspace,
    known: DataFrame | None = None,
) -> DataFrame:
    """(node, component) of linked texts, but for each component's smallest node.

    ``members`` holds (key, doc_id): texts that share a key are compared, all with all where
    need be. ``texts`` holds (doc_id, text). ``known`` may hold links (a, b) that need no comparison.
    """
    first = members.groupBy("key").agg(F.min("doc_id").alias("b"))
    pairs = members.join(first, "key").where("doc_id <> b").groupBy(F.col("doc_id").alias("a")).agg(F.min("b").alias("b"))
    links = _linked(pairs, texts, words, percent)
    links = ws.table(links if known is None else links.unionByName(known), "first_links")
    labels = ws.table(component_labels(links), "first_labels")
    placed = members.join(labels, members.doc_id == labels.node, "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    # Many keys have the very same members; one of them is enough. Texts that share a key are of similar length.
    crowd = F.struct(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"), F.max("doc_id"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")))
    open_keys = (
        placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), crowd.alias("crowd"))
        .where("low <> high")
        .groupBy("crowd").agg(F.min("key").alias("key"))
        .select("key", "crowd.size", F.col("crowd.first").alias("doc_id"))
        .join(texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("chars")), "doc_id")
        .select("key", F.ceil(F.col("size") / F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.lit(BLOCK_CHARS) / F.col("chars")))).cast("int").alias("blocks"))
    )
    open_keys = ws.table(open_keys, "open_keys")
    still_open = ws.table(placed.join(small_side(open_keys), "key"), "still_open")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = (
        still_open
        .select("key", "doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "doc_id", "component", "own")
    )
    in_block = ["key", "row", "column"]
    about = ws.table(still_open.groupBy("doc_id").agg(F.collect_set("key").alias("meets")), "about")
    smaller_keys = F.filter("meets", lambda key: key < F.col("key"))
    due = blocks.join(about, "doc_id").withColumn("meets", smaller_keys).groupBy(in_block).applyInArrow(_with_possible_partner, blocks.schema)
    more = (
        ws.table(due, "due").join(about, "doc_id").withColumn("meets", smaller_keys).join(texts, "doc_id")
        .groupBy(in_block)
        .applyInArrow(_links_in_block(words, percent), "a long, b long")
    )
    return ws.table(component_labels(links.unionByName(ws.table(more, "more_links"))), "labels")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word n-gram sets.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A-Z are lower-cased and words end at white space. A text with fewer than
    ``words`` words counts as one n-gram; a null or wordless text has an empty
    set and no links. Documents link when ``100 * |A and B| >= percent * |A or B|``.

    Returns one row per input row: doc_id, n_shingles (size of the set) and
    component_id (smallest doc_id reachable over links, its own included). Rows
    that repeat a doc_id stay, and share the links of all its texts. A null doc_id takes part in
    no group and gets a null component. An empty table gives an empty table.
    """
    with Workspace(docs.sparkSession) as ws:
        profiles = ws.table(_profiles(docs, words, percent), "profiles")
        nodes = ws.table(
            profiles.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node")),
            "nodes",
        )
        placed = ws.table(
            profiles.where("doc_id is not null").select("doc_id", "digest").join(small_side(nodes), "digest").where("doc_id <> node"),
            "placed",
        )
        # Only a doc_id with several texts has a text of its own and a copy, or copies of different texts.
        of_id = placed.select("doc_id", "node").unionByName(nodes.select(F.col("node").alias("doc_id"), "node"))
        several = of_id.groupBy("doc_id").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
        known = of_id.join(several, "doc_id").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
        copies = placed.select("doc_id", "digest").distinct()
        own_texts = profiles.where("doc_id is not null").join(small_side(ws.table(copies, "copies")), ["doc_id", "digest"], "left_anti")
        keys = own_texts.select("doc_id", "spare", F.explode("keys").alias("key"))
        shared = ws.table(
            keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"),
            "shared",
        )
        sharing = ws.table(keys.join(small_side(shared), "key").select("key", "doc_id", "spare", "size"), "sharing")
        of_doc = Window.partitionBy("doc_id")
        ranked = sharing.select(
            "key", "doc_id", F.row_number().over(of_doc.orderBy("size", "key")).alias("rank"),
            (F.count(F.lit(1)).over(of_doc) - F.greatest(F.min("spare").over(of_doc), F.lit(0))).alias("needed"),
        )
        members = ws.table(ranked.where("rank <= needed").select("key", "doc_id"), "members")
        sizes = ws.table(profiles.select("doc_id", "n_shingles", "digest"), "sizes")
        for read in ("profiles", "copies", "shared", "sharing"):  # the keys of all documents take much space
            ws.drop(read)
        candidates = ws.table(members.select("doc_id").distinct(), "candidates")
        texts = ws.table(
            docs.select(F.col("doc_id").cast("long"), "text").join(small_side(candidates), "doc_id", "left_semi"), "texts"
        )
        labels = linked_components(members, texts, words, percent, ws, known)
        grouped = nodes.join(labels, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
        return ws.result(
            sizes.join(grouped, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        )


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    groups = near_duplicate_groups(docs, words, percent)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def run_near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among ``documents``: sets of three-word shingles at 90 % similarity."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"), words=3, percent=90)
