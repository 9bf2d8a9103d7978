"""Time-bucket aggregation: means per UTC day or month, the grouped mode, and
calendar gap filling.

All of these are hash aggregates with partial (map-side) combining, including
the mode, which Spark keeps as a per-group value-count map. Gap filling builds
its calendar spine from the data's own first and last bucket with ``sequence``,
so the spine is derived by Spark, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_smallest(value) -> Column:
    """Most frequent non-NULL value; ties go to the smallest; all-NULL gives NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.mode(col, True)


def fill_day_gaps(
    per_day: DataFrame,
    day_col: str = "day",
    zero_cols: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a row for every missing day between each partition's first and last day.

    New rows get NULL aggregates except ``zero_cols``, which get 0. The spine is
    one row per calendar day per partition, bounded by the calendar span.
    """
    part = list(partition_by)
    bounds = per_day.groupBy(*part).agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    spine = bounds.select(*part, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day_col))
    filled = spine.join(per_day, [*part, day_col], "left")
    for c in zero_cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(per_day.schema[c].dataType)))
    return filled.select(*per_day.columns)
