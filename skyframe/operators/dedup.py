"""Whole-content deduplication that keeps the earliest copy.

Deduplication is a grouped aggregate over the content columns: a count and the
minimum of a struct of the source-order columns. Both are combined map-side
(partial aggregation), so a content repeated millions of times costs one row
per map task in the shuffle, never one huge group in a single task. NULL equals
NULL and doubles compare by value (Spark normalises -0.0 and NaN in grouping
keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(
    df: DataFrame,
    content: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    count_col: str | None = "copies",
    prefix: str = "first_",
) -> DataFrame:
    """One row per distinct ``content``, with the ``order`` columns of its first copy.

    ``carry`` columns are taken from the first copy too (they ride along in the
    ordering struct after the order columns). The output holds the content
    columns, optionally ``count_col``, then ``prefix + c`` for each order and carry
    column.
    """
    first = F.min(F.struct(*order, *carry)).alias("_first")
    aggs = [first] if count_col is None else [F.count(F.lit(1)).alias(count_col), first]
    grouped = df.groupBy(*content).agg(*aggs)
    out = [F.col(c) for c in content]
    if count_col is not None:
        out.append(F.col(count_col))
    out += [F.col(f"_first.{c}").alias(prefix + c) for c in (*order, *carry)]
    return grouped.select(*out)


def null_safe_equal_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Join condition matching equal or both-NULL values on ``cols``."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
