"""Gapless 1..N row numbers in a chosen order, without funnelling rows into one task.

A window with an ORDER BY and no PARTITION BY moves every row to a single
task. For tables whose size is bounded by the calendar (one row per month) that
is harmless; for anything that grows with the data, ``add_sequential_id`` uses
the two-phase form:

1. count rows per *order-preserving* bucket (a coarse prefix of the order, such
   as the day) — a small aggregate;
2. a running sum over the bucket counts gives each bucket's offset — a window
   over one row per bucket;
3. each bucket numbers its own rows with ``row_number`` partitioned by the
   bucket, and adds the offset.

Only the per-bucket counts are ever ordered globally. ``add_ranged_id`` needs no
such prefix: it cuts the order itself into ranges of about equal size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def add_sequential_id(
    df: DataFrame,
    order: Sequence[str | Column],
    bucket: Column | None = None,
    id_col: str = "id",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N in ``order`` (within ``partition_by``).

    ``bucket`` must be monotone in ``order`` (rows of a smaller bucket always
    come first). Without a bucket, a plain window is used; pass one whenever the
    number of rows per partition grows with the data.
    """
    part = list(partition_by)
    if bucket is None:
        w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
        return df.withColumn(id_col, F.row_number().over(w).cast("bigint"))

    keyed = df.withColumn("_id_bucket", bucket)
    counts = keyed.groupBy(*part, "_id_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*part).orderBy("_id_bucket") if part else Window.orderBy("_id_bucket")
    offsets = counts.select(
        *part,
        "_id_bucket",
        (F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    within = Window.partitionBy(*part, "_id_bucket").orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, [*part, "_id_bucket"], "inner")
        .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_id_bucket", "_offset", "_rn")
    )


def add_ranged_id(df: DataFrame, order: Sequence[str], id_col: str = "id", partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``add_sequential_id``, with buckets of about equal size however the order's values are spread.

    Range bounds come from a sample, so the ranged rows are written once and
    counted and numbered from there.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*partition_by, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    return add_sequential_id(ranged, order, F.col("_range"), id_col, partition_by).drop("_range")
