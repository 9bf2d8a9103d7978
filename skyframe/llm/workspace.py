"""Intermediate tables in the shared folder, and joins that broadcast only what is known to be small.

Steps that several later steps read are written as Parquet below the folder the
cluster names in ``spark.checkpoint.dir``: every executor can read them and a
lost executor costs no recomputation. Once a table is written, the shuffle files
behind it are of no more use and are released at once. A workspace removes the tables it wrote
as soon as its operator is done with them; only the (small) result table of an
operator outlives it, until the Python process ends.
"""

from __future__ import annotations

import atexit
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import RELEASE_SHUFFLES, job_path, new_run_id, settings

#: Largest number of rows (of a few fixed-width columns) that is sent to every executor.
BROADCAST_ROWS = 2_000_000


class Workspace:
    """Tables written by one run of an operator; use as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = job_path(spark, "llm", new_run_id())

    def table(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` once and read it back; gone when the workspace closes."""
        path = f"{self.path}/work/{name}"
        self._write(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Write ``df`` once and read it back; stays until the process ends."""
        path = f"{self.path}/{name}"
        self._write(df, path)
        atexit.register(self._remove, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        with settings(self.spark, {RELEASE_SHUFFLES: "true"}):
            df.write.parquet(path, partitionBy=partition_by)

    def drop(self, name: str) -> None:
        """Remove a table of this workspace after its last reader."""
        self._remove(f"{self.path}/work/{name}")

    def _remove(self, path: str) -> None:
        context = self.spark.sparkContext
        if context._jsc is None:  # the session was stopped before the process ended
            return
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(f"{self.path}/work")


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS, lists: Sequence[str] = ()) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows; else as it is, for a shuffled join.

    Columns named in ``lists`` hold lists of any length; each of their entries counts as a row.
    ``df`` must be cheap to count: a table just written, or a small aggregate of one.
    """
    if lists:
        entries = sum((F.greatest(F.size(c), F.lit(0)) for c in lists), F.lit(1).cast("long"))
        return F.broadcast(df) if (df.agg(F.sum(entries)).first()[0] or 0) <= rows else df
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
