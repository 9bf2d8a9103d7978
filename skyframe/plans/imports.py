"""Taking weather data in from files and handing the finished tables on as named tables.

    plain CSV files ─► columns by header ─► typed lines (with their place in the files)
    zip archives    ─► member lines ─► typed lines, stored as a table + one log row per archive
    daily, monthly  ─► CSV folders ─► named tables ─► what a reader finds in them
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..operators.dedup import first_copies
from ..session import RELEASE_SHUFFLES, job_path, new_run_id, settings, utc_session
from ..sources.archives import require_archives, unpack_archives, with_manifest
from ..sources.csv_files import FILE_ORDER, read_csv_files
from ..sources.manifest import EXPECTED_MEMBER
from ..sources.readings import CONTENT_COLUMNS, KEY_COLUMNS, TYPED_COLUMNS, type_columns
from ..sources.sinks import point_table, read_csv, replace_table, write_csv
from .cleaning import load_typed, shared
from .weather import clean_with_position, daily_weather, monthly_weather

# Archives are small: a task takes many of them, and folders are listed by few tasks.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    RELEASE_SHUFFLES: "true",
}

ARCHIVE_LOG_COLUMNS = ["file_id", "archive_path", "status", "lines", "timed_lines", "first_observed", "last_observed"]


# ---------------------------------------------------------------------------
# Plain CSV files
# ---------------------------------------------------------------------------


def csv_history(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every row of the CSV files below ``path``, typed, with its place in the files (``FILE_ORDER``).

    Repeats are kept. Keys that the files do not hold (archive, line, station, ingest time) are NULL, and so are the
    summary and the wind bearing. Text that is no number in a measure fails the job.
    """
    utc_session(spark)
    raw = read_csv_files(spark, path, glob)
    absent = [c for c in TYPED_COLUMNS if c not in raw.columns]
    return type_columns(raw.withColumns({c: F.lit(None).cast("string") for c in absent}), carry=FILE_ORDER)


def distinct_history(history: DataFrame) -> DataFrame:
    """One row per distinct reading of ``csv_history``, with the keys and place of its first copy."""
    return first_copies(history, CONTENT_COLUMNS, FILE_ORDER, carry=[c for c in KEY_COLUMNS if c != "station_id"],
                        count_col=None, prefix="")


# ---------------------------------------------------------------------------
# Zip archives
# ---------------------------------------------------------------------------


def ingest_zip_archives(
    spark: SparkSession, path: str | Iterable[str], manifest: DataFrame, table: str, root: str, member: str = EXPECTED_MEMBER
) -> DataFrame:
    """Unpack the archives below ``path`` into the named table ``table`` and return a log row per manifest row.

    The table holds the typed lines of the readable archives and replaces its earlier rows; its files lie below
    ``root``. The log says what each archive gave: its status ('missing' when storage does not hold it), its lines,
    those with a valid time, and the first and last such time. Fails when there is no archive, when none holds
    ``member``, and when a member lacks a required column. Archives are unpacked once: lines and archive rows are
    written side by side, and both results read from there.

    ``path`` may also be one or more folders that share the manifest. Each is asked for when the one before it has been
    read, so a generator can fetch archives in parts and drop every part after its use.
    """
    utc_session(spark)
    written = f"{root.rstrip('/')}/{table}/{new_run_id()}"
    kind = F.when(F.col("status").isNull(), "lines").otherwise("archives").alias("kind")
    for folder in [path] if isinstance(path, str) else path:
        with settings(spark, SMALL_FILES):
            records = with_manifest(unpack_archives(spark, folder, member), folder, manifest)
            type_columns(records, carry=["status", kind]).write.mode("append").partitionBy("kind").parquet(written)
    archives = spark.read.schema("file_id bigint, status string, kind string").parquet(written).where("kind = 'archives'")
    require_archives(archives)

    point_table(spark, table, f"{written}/kind=lines")
    gave = spark.table(table).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("formatted_date").alias("timed_lines"),
        F.min("formatted_date").alias("first_observed"), F.max("formatted_date").alias("last_observed"),
    )
    log = manifest.select("file_id", "archive_path").join(archives.drop("kind"), "file_id", "left")
    return log.join(gave, "file_id", "left").fillna({"status": "missing", "lines": 0, "timed_lines": 0}).select(
        *ARCHIVE_LOG_COLUMNS
    )


# ---------------------------------------------------------------------------
# Named tables
# ---------------------------------------------------------------------------


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its place, the table's rows, its values and, for numbers, their mean.

    A single aggregate over the table; an empty table lists its columns with zeros.
    """
    cells = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(at).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.col(f"`{field.name}`")).alias("filled"),
            (F.avg(F.col(f"`{field.name}`")) if isinstance(field.dataType, NumericType) else F.lit(None))
            .cast("double").alias("mean_value"),
        )
        for at, field in enumerate(table.schema, start=1)
    ]
    return table.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def load_tables(spark: SparkSession, frames: dict[str, DataFrame], schema: str, root: str) -> DataFrame:
    """Hand tables over as CSV and load them into named tables of the catalog schema ``schema``.

    Each frame is written as a CSV folder with a header, read back, and replaces the rows of the table of its name.
    Returns the profile of what a reader of those tables finds. A rerun gives the same tables.
    """
    utc_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    profiles = []
    for name, frame in frames.items():
        folder = write_csv(frame, f"{root.rstrip('/')}/csv/{new_run_id()}/{name}.csv")
        replace_table(read_csv(spark, folder, frame.schema), f"{schema}.{name}", root)
        profiles.append(table_profile(spark.table(f"{schema}.{name}"), name))
    return reduce(DataFrame.unionByName, profiles)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def run_load_weather_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily and monthly tables, loaded through CSV into named tables of the schema ``weather_files``."""
    clean = shared(clean_with_position(load_typed(spark, tables_dir)))
    frames = {"daily_weather": daily_weather(clean), "monthly_weather": monthly_weather(clean)}
    return load_tables(spark, frames, "weather_files", job_path(spark, "loaded"))
