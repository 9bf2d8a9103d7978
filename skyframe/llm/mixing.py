"""Mixing sources to target weights under a token budget.

Sources form a tree, for example domain, language, source. Every node has a
weight among its siblings (1 unless named). The budget runs down the tree: each
node passes its share to its children by weight. A child that has fewer tokens
than its share gives the rest to its siblings, again by weight; only what all of
them together cannot use goes back to the parent's siblings. Shares and what
is left over follow from sorted running sums, so there is no iteration.

A leaf with more budget than text starts further epochs, up to a limit. Each
epoch has its own seeded order of the documents: full epochs take all of them,
the last one takes a prefix of that order that fills the budget. The prefix is
found by hash ranges: running sums over ranges tell in which range the budget
ends, and only that range's rows are put in order. A source with a third of all
rows is therefore summed by all tasks, not by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load
from .workspace import Workspace, small_side

#: Ranges of the hashed order over which tokens are summed first.
RANGES = 1 << 14


def token_estimate(text: Column) -> Column:
    """Tokens of a text: a quarter of its UTF-8 bytes, rounded up; 0 for null or empty."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    named = [(F.lit(k), F.lit(float(v))) for k, v in weights.items()]
    return F.coalesce(F.create_map(*[x for pair in named for x in pair])[path], F.lit(1.0)) if named else F.lit(1.0)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: Column, weights: Mapping[str, float]) -> DataFrame:
    """``leaves`` (level columns and ``capacity``) with each leaf's ``budget`` of the ``total``.

    ``weights`` names nodes by path, such as ``"web/en"``; a weight of 0 closes a node.
    """
    named = leaves.withColumn("_path0", F.lit("")).withColumn("_budget", total.cast("double"))
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels[:depth]])
        named = named.withColumn(f"_path{depth}", path)
    named = named.withColumn("capacity", F.col("capacity").cast("double"))
    for depth in range(1, len(levels) + 1):
        parent, child = f"_path{depth - 1}", f"_path{depth}"
        # What a closed branch holds cannot be used by the levels above it.
        open_above = [_weight(F.col(f"_path{d}"), weights) > 0 for d in range(depth, len(levels) + 1)]
        usable = F.when(~F.array_contains(F.array(*open_above), False), F.col("capacity")).otherwise(0.0)
        nodes = named.groupBy(parent, child).agg(F.sum(usable).alias("_has"), F.first("_budget").alias("_given"))
        nodes = nodes.withColumn("_weight", _weight(F.col(child), weights)).where("_weight > 0")
        by_need = Window.partitionBy(parent).orderBy(F.col("_has") / F.col("_weight"), child)
        nodes = (
            nodes.withColumn("_before", F.coalesce(F.sum("_has").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_rest", F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_full", F.col("_before") + F.col("_has") / F.col("_weight") * F.col("_rest") <= F.col("_given"))
        )
        siblings = Window.partitionBy(parent)
        used = F.sum(F.when(F.col("_full"), F.col("_has")).otherwise(0.0)).over(siblings)
        sharing = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(siblings)
        share = F.when(F.col("_full"), F.col("_has")).otherwise((F.col("_given") - used) * F.col("_weight") / sharing)
        nodes = nodes.select(F.col(child).alias("_node"), share.alias("_share"))
        named = (
            named.join(nodes, F.col(child) == F.col("_node"), "left")
            .withColumn("_budget", F.coalesce("_share", F.lit(0.0)))
            .drop("_node", "_share")
        )
    return named.select(F.col(f"_path{len(levels)}").alias("leaf"), "capacity", F.floor(F.col("_budget") + 1e-6).alias("budget"))


def mixture(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    budget_share: float,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The documents of a mixture, one row per document and epoch: doc_id, leaf, tokens, epoch.

    ``docs`` needs ``doc_id``, ``text`` and what ``levels`` (name to column, root
    first) uses. The budget is ``budget_share`` of the tokens of all documents. Each
    leaf's prefix ends with the last document that fits as a whole, so a leaf stays
    within its budget by less than one document. A null level is a branch of its
    own, named "". Empty texts cost nothing and come with the rows around them.
    Rows with equal doc_id and tokens share their place in the order, and are
    taken or left together. An empty table gives an empty mixture.
    """
    with Workspace(docs.sparkSession) as ws:
        names = [f"level_{i}" for i in range(len(levels))]
        leaf = F.concat_ws("/", *[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
        sized = ws.table(
            docs.select("doc_id", *[c.cast("string").alias(n) for n, c in zip(names, levels.values())],
                        leaf.alias("leaf"), token_estimate(F.col("text")).alias("tokens")),
            "sized",
        )
        held = ws.table(sized.groupBy("leaf", *names).agg(F.sum("tokens").alias("held")), "held")
        total = F.lit((held.agg(F.sum("held")).first()[0] or 0) * budget_share)
        budgets = leaf_budgets(held.withColumn("capacity", F.col("held") * max_epochs), names, total, weights)
        plan = ws.table(
            budgets.withColumn("one", F.col("capacity") / max_epochs)
            .withColumn("full", F.when(F.col("one") > 0, F.floor(F.col("budget") / F.col("one"))).otherwise(max_epochs).cast("int"))
            .select("leaf", "full", (F.col("budget") - F.col("full") * F.col("one")).cast("long").alias("rest")),
            "plan",
        )
        order = F.xxhash64(F.lit(seed), "full", "doc_id", "tokens")
        placed = (
            sized.select("doc_id", "leaf", "tokens").join(small_side(plan), "leaf")
            .withColumn("order", order)
            .withColumn("range", F.shiftright("order", 64 - (RANGES - 1).bit_length()))
        )
        upto = Window.partitionBy("leaf").orderBy("range")
        ranges = (
            placed.where("rest > 0").groupBy("leaf", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
            .withColumn("sum", F.sum("tokens").over(upto))
            .where("sum > rest")
            .groupBy("leaf").agg(F.min(F.struct("range", (F.col("rest") - F.col("sum") + F.col("tokens")).alias("room"))).alias("last"))
            .select("leaf", "last.range", "last.room")
        )
        ranges = ws.table(ranges, "ranges")
        # Rows of equal order are taken together, so the running sum is over value ranges.
        inside = Window.partitionBy("leaf").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ends = (
            placed.join(small_side(ranges), ["leaf", "range"])
            .withColumn("sum", F.sum("tokens").over(inside))
            .where("sum > room")
            .groupBy("leaf").agg(F.min("order").alias("end"))
        )
        ends = ws.table(ends, "ends")
        partial = F.when(F.col("rest") <= 0, False).otherwise(F.col("end").isNull() | (F.col("order") < F.col("end")))
        epochs = F.col("full") + partial.cast("int")
        return ws.result(
            placed.join(small_side(ends), "leaf", "left")
            .withColumn("epochs", epochs)
            .where("epochs > 0")
            .select("doc_id", "leaf", "tokens", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
        )


def take_mixture(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], budget_share: float, seed: int = 0
) -> DataFrame:
    """The documents of a mixture of one epoch, with all their columns; rows without a doc_id cannot be drawn."""
    drawn = mixture(docs, levels, weights, budget_share, max_epochs=1, seed=seed).select("doc_id").distinct()
    return docs.join(small_side(drawn), "doc_id", "left_semi").select(docs.columns)


#: Weights of the language mix: English half, the other three languages sharing the rest.
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}


def source_tree() -> dict[str, Column]:
    """Levels of the documents' tree: length domain, language, source."""
    domain = F.when(F.coalesce(F.length("text"), F.lit(0)) >= 4000, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def tree_weights(domains: Mapping[str, float]) -> dict[str, float]:
    """Weights by path: each domain's own, and the language mix in every domain."""
    return dict(domains) | {f"{d}/{lang}": w for d in domains for lang, w in LANGUAGE_WEIGHTS.items()}


def run_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` mixed to as many tokens as there are: long and short texts half each, up to four epochs."""
    docs = load(spark, tables_dir, "documents")
    return mixture(docs, source_tree(), tree_weights({"long": 1.0, "short": 1.0}), budget_share=1.0)
