"""Quality rules: fused violation counts, a gate, and outlier reports.

Every hard rule of a table is a ``count_if`` inside a single aggregate, so a
table is scanned once however many rules it has, and only one small row per
table reaches the driver. Outlier rules are evaluated in one pass too: each row
emits an array of (rule, value, flagged) structs that is inlined and filtered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row-level rule. ``flag`` builds the Boolean that marks a bad row."""

    rule_id: str
    message: str
    flag: Callable[[], Column]
    value: Callable[[], Column] | None = None


def count_violations(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """(group..., rule, violations, message) with one row per rule (and group)."""
    aggs = [F.count_if(r.flag()).alias(f"_v{i}") for i, r in enumerate(rules)]
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
                F.lit(r.message).alias("message"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return grouped.select(*group_by, F.inline(stacked))


class QualityGateError(ValueError):
    """Raised by ``enforce`` with the message of the first failing rule."""


def first_failure(report_rows, rule_order: Sequence[str]) -> str | None:
    """Message of the first rule in ``rule_order`` with violations, else None."""
    by_rule = {r["rule"]: r for r in report_rows}
    for rule_id in rule_order:
        row = by_rule.get(rule_id)
        if row is not None and row["violations"] > 0:
            return row["message"]
    return None


def enforce(report: DataFrame, rule_order: Sequence[str]) -> list:
    """Collect a rule report (a handful of rows) and raise for the first failure."""
    rows = report.collect()
    message = first_failure(rows, rule_order)
    if message is not None:
        raise QualityGateError(message)
    return rows


def find_outliers(df: DataFrame, key: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """(rule, key..., value) for every row and rule it matches, in one pass."""
    flagged = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule"),
                r.value().cast("double").alias("value"),
                r.flag().alias("_hit"),
            )
            for r in rules
        ]
    )
    return (
        df.select(*key, F.inline(flagged))
        .where(F.col("_hit"))
        .select("rule", *key, "value")
    )
