"""From raw documents to sharded training text, in five steps.

Each step takes what the step before it kept, and its result is written as
Parquet and read again, so a failed run loses one step at most. All steps but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.llm.decontamination import without_contaminated
from skyframe.llm.jaccard_join import one_per_group
from skyframe.llm.mixing import source_tree, take_mixture, tree_weights
from skyframe.llm.quality import accepted
from skyframe.llm.sharding import even_tree, with_shards
from skyframe.llm.workspace import Workspace
from skyframe.sources.tables import load


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return accepted(docs, load(spark, tables_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word n-grams, similarity 0.8)."""
    return one_per_group(docs, words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return without_contaminated(docs, load(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take nine tenths of the tokens, once each, in the target mix of lengths and languages."""
    return take_mixture(docs, source_tree(), tree_weights({"long": 1.0, "short": 1.0}), budget_share=0.9)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard, of 24."""
    return with_shards(docs, even_tree(24))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to ``documents``; returns the kept documents with their shards."""
    ws = Workspace(spark)
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = ws.result(stage(spark, docs, tables_dir), name)
    return docs
