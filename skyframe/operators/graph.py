"""Connected components of an edge list by alternating large-star and small-star steps.

Each round rewires every edge towards the smallest neighbour seen so far: first
for the larger neighbours of each node, then for the smaller ones. Chains halve
instead of shrinking by one hop, so the rounds grow with the logarithm of the
longest chain and need no limit. Both steps are a grouped minimum (combined
before the shuffle, so a node with very many edges is no burden) joined back to
the edges. Every round is checkpointed to the shared folder: lineage stays one
round deep and a lost executor costs one round. Only a count and a checksum per
round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge, except each component's smallest node.

    ``edges`` has columns ``a`` and ``b``; direction and repeats do not matter.
    """
    stars = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
        .checkpoint(eager=True)
    )
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen or mark[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = tuple(mark)
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b`` (either
    direction suffices). A node without edges is its own component.
    """
    return (
        nodes.select("node")
        .distinct()
        .join(component_labels(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
