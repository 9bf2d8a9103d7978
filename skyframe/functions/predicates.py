"""Null-aware predicates for quality rules.

A quality rule must treat a missing value as a failure: ``x BETWEEN lo AND hi``
is NULL for a NULL ``x``, so a plain ``NOT BETWEEN`` filter would let it through.
NaN is treated like NULL everywhere here, because ``NaN > 150`` is true in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(value) -> Column:
    """True when the value is neither NULL nor NaN."""
    value = _as_col(value)
    return value.isNotNull() & ~F.isnan(value)


def in_range(value, lo: float, hi: float) -> Column:
    """True when lo <= value <= hi; false for NULL or NaN (never NULL)."""
    value = _as_col(value)
    return F.coalesce(present(value) & value.between(F.lit(lo), F.lit(hi)), F.lit(False))


def outside(value, lo: float, hi: float) -> Column:
    """Negation of ``in_range``: true for NULL or NaN."""
    return ~in_range(value, lo, hi)


def above(value, threshold: float) -> Column:
    """Strictly above; false for NULL or NaN."""
    value = _as_col(value)
    return F.coalesce(present(value) & (value > F.lit(threshold)), F.lit(False))


def below(value, threshold: float) -> Column:
    """Strictly below; false for NULL or NaN."""
    value = _as_col(value)
    return F.coalesce(present(value) & (value < F.lit(threshold)), F.lit(False))


def any_missing(*values) -> Column:
    """True when any of the values is NULL or NaN."""
    return reduce(lambda a, b: a | b, [~present(v) for v in values])


def all_present(*values) -> Column:
    """True when none of the values is NULL (NaN-free input assumed)."""
    return reduce(lambda a, b: a & b, [_as_col(v).isNotNull() for v in values])
