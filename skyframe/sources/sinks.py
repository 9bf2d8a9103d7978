"""Sinks: CSV folders and versioned, all-or-nothing table publishing.

Published tables are replaced as a set. Each publish writes every table to a
new folder named by a fresh version id, then appends one commit record per
table to a commit log in a single write. Readers resolve a table to the folder
of its latest commit, so

* a job stopped before the commit leaves the previous version visible
  (nothing half-written is ever read),
* a rerun on the same input publishes an equal new version (nothing appended
  to the visible table), and
* two tables published together switch at the same moment.

Earlier versions are left in place for an outside retention process; the job
never deletes a folder it did not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_run_id

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = "table_name string, version string, rows bigint, committed_at timestamp, batch_key string, sequence bigint"

# How CSV text is written and read back: spaces around texts are kept.
CSV_FORM = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, order_by: str | None = None, mode: str = "errorifexists") -> str:
    """CSV folder with a header; NULL as an empty field; UTC offsets on times.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the
    part files in name order yields the rows in order.
    """
    out = df.orderBy(order_by) if order_by else df
    out.write.mode(mode).options(**CSV_FORM).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A folder that ``write_csv`` made, read back under its schema; a field that does not fit its type fails."""
    return spark.read.schema(schema).options(**CSV_FORM, multiLine=True, mode="FAILFAST").csv(path)


def _commit_path(root: str) -> str:
    return f"{root.rstrip('/')}/{COMMIT_LOG}"


def publish(
    spark: SparkSession,
    root: str,
    frames: Mapping[str, DataFrame],
    batch_key: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> dict:
    """Write every frame to a new version folder, then commit them together.

    Returns ``{table_name: rows}``. ``batch_key`` marks the commit so a replayed
    batch can see it was already published (see ``committed_batch``). ``fmt``
    is any Spark file format (``text`` takes a single string column), with its
    ``options``. Commits carry a rising number, so clocks do not decide which is latest.
    """
    version = new_run_id()
    rows = {}
    for name, df in frames.items():
        path = f"{root.rstrip('/')}/{name}/v={version}"
        df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
        rows[name] = spark.read.format(fmt).options(**(options or {})).schema(df.schema).load(path).count()
    earlier = _commits(spark, root)
    last = None if earlier is None else earlier.agg(F.max("sequence")).first()[0]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    records = [(name, version, int(n), now, batch_key, (last or 0) + 1) for name, n in rows.items()]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(_commit_path(root))
    return rows


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commit_path(root))
    except Exception as exc:  # the log does not exist before the first publish
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = (
        commits.where(F.col("table_name") == F.lit(name))
        .orderBy(F.col("sequence").desc_nulls_last(), F.col("committed_at").desc(), F.col("version").desc())
        .select("version")
        .first()
    )
    return None if row is None else row["version"]


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """The latest committed version of a published table, or None."""
    version = latest_version(spark, root, name)
    if version is None:
        return None
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}/v={version}")


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` hold the Parquet files at ``path``, in place of what it held before.

    Where the columns stay the same, readers see either the earlier or the new rows at any moment.
    """
    fresh = spark.read.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == fresh.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.refreshTable(name)


def replace_table(df: DataFrame, name: str, root: str) -> None:
    """Replace the rows of the catalog table ``name`` by ``df``, stored in a new folder below ``root``."""
    path = f"{root.rstrip('/')}/{name}/{new_run_id()}"
    df.write.parquet(path)
    point_table(df.sparkSession, name, path)


def committed_batch(spark: SparkSession, root: str, batch_key: str) -> bool:
    """True when a publish with this batch key already committed."""
    commits = _commits(spark, root)
    if commits is None:
        return False
    return commits.where(F.col("batch_key") == F.lit(batch_key)).limit(1).count() > 0


def append_batch(spark: SparkSession, root: str, frames: Mapping[str, DataFrame], batch_key: str) -> bool:
    """Append one micro-batch to append-only tables, exactly once per ``batch_key``.

    A batch replayed after a restart finds its commit and writes nothing; a
    batch stopped before its commit left only unreferenced folders, and is
    written again in full. Returns True when this call committed the batch.
    """
    if committed_batch(spark, root, batch_key):
        return False
    publish(spark, root, frames, batch_key=batch_key)
    return True


def read_appended(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame | None:
    """Every committed batch of an append-only table, unioned."""
    commits = _commits(spark, root)
    versions = [] if commits is None else [
        r["version"] for r in commits.where(F.col("table_name") == F.lit(name)).select("version").collect()
    ]
    if not versions:
        return None if schema is None else spark.createDataFrame([], schema)
    paths = [f"{root.rstrip('/')}/{name}/v={v}" for v in versions]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def latest_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Rows of the greatest ``order_col`` per key (last write wins), as a grouped max."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_last"))
    return packed.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
