"""Placing documents in shards by descending a weighted tree of regions, racks and shards.

At each level a row draws one hashed number per child and takes the child with
the smallest ``-ln(u) / weight``. A child is thus drawn in proportion to its
weight, and a row's draw for one child does not depend on the others: when a
child's weight rises, rows only move into it; when it falls, rows only leave it.
All other subtrees keep their rows.

Weights of racks and regions are the sums of their shards. New capacity that
must not disturb placed rows is added as a region of its own (``grow``): rows
then move only into the new region.

Everything is a column expression; no row leaves its task until slots are
numbered, and those shuffle ids and sizes, never texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import add_sequential_id
from ..sources.tables import load

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Hash ranges per shard in which slots are numbered side by side.
SLOT_RANGES = 4096

#: Bytes each row takes besides its text.
ROW_OVERHEAD = 8


def even_tree(shards: int, regions: int = 4, racks: int = 2) -> dict:
    """``shards`` shards of weight 1, dealt in turn over regions and racks."""
    tree: dict = {}
    for shard in range(shards):
        region, rack = shard % regions, shard // regions % racks
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def grow(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _total(node) -> float:
    return sum(map(_total, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, path: str, weight: float) -> Column:
    """The row's draw for the child at ``path``; the smallest wins."""
    unit = (F.pmod(F.xxhash64(key, F.lit(path)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(unit) / F.lit(weight)


def _child(key: Column, path: str, node: Mapping) -> Column:
    """Path of the child of ``node`` that wins the row's draws."""
    draws = [
        F.struct(_draw(key, f"{path}/{name}", _total(child)).alias("draw"), F.lit(f"{path}/{name}").alias("path"))
        for name, child in node.items()
        if _total(child) > 0
    ]
    return F.array_min(F.array(*draws))["path"]


def with_shards(docs: DataFrame, tree: Tree, shard_col: str = "shard", key: str = "doc_id") -> DataFrame:
    """``docs`` with its shard (int) as an added column; the key alone decides, and a null key has a place too."""
    placed, level = docs.withColumn("_path", F.lit("")), {"": tree}
    while any(isinstance(node, Mapping) for node in level.values()):
        steps = [F.when(F.col("_path") == path, _child(F.col(key), path, node)) for path, node in level.items()]
        placed = placed.withColumn("_path", F.coalesce(*steps))
        level = {f"{path}/{name}": child for path, node in level.items() for name, child in node.items() if _total(child) > 0}
    shard = F.substring_index("_path", "/", -1).cast("int")
    return placed.withColumn(shard_col, F.coalesce(shard, F.lit(-1))).drop("_path")


def shard_manifest(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Where each document goes: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, size (UTF-8 bytes of the text, none for null, plus 8), text_crc32
    (of the UTF-8 bytes; a null text counts as empty), law, shard, slot and
    grown_shard (the shard under ``grown``; null without it). Law ``key``: the
    doc_id and the tree decide, whatever the text. Slots run from 0 without gaps in each
    shard; rows that repeat a doc_id get slots of their own. A null doc_id is
    placed like any other key. Empty tables give empty tables.
    """
    body = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = with_shards(sized, tree)
    placed = with_shards(placed, grown, "grown_shard") if grown else placed.withColumn("grown_shard", F.lit(None).cast("int"))
    order = F.xxhash64("doc_id")
    numbered = add_sequential_id(
        placed,
        order=[order, "doc_id", "text_crc32"],
        bucket=F.shiftrightunsigned(order, 64 - (SLOT_RANGES - 1).bit_length()),
        id_col="slot",
        partition_by=["shard"],
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard"
    )


def run_shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` over 24 even shards, and where each would go with a 25th."""
    tree = even_tree(24)
    return shard_manifest(load(spark, tables_dir, "documents"), tree, grow(tree, 24))
