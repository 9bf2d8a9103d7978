"""The raw readings stream: Parquet files of reading lines landing in a folder.

Files are picked up in arrival order; each micro-batch is typed exactly like the
batch table (see ``sources.readings``). Progress lives in the query's
checkpoint, so a stopped job resumes with the first file it has not committed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import job_path, new_run_id
from ..sources.sinks import publish, read_published

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "formatted_date",
            "summary",
            "precip_type",
            "temperature_c",
            "apparent_temperature_c",
            "humidity",
            "wind_speed_kmh",
            "wind_bearing_deg",
            "visibility_km",
            "pressure_millibars",
        ]
    ]
)


def readings_stream(
    spark: SparkSession,
    landing_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of raw reading lines landing as Parquet files."""
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame of a readings table that is one Parquet file or a folder of them."""
    # A streamed path must be a folder unless it is a pattern; this pattern matches the path alone.
    return spark.readStream.schema(RAW_READINGS_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


def with_known_archive(raw: DataFrame, source_files: DataFrame) -> DataFrame:
    """``raw``, failing on a line whose archive has no manifest row yet.

    The failed batch stays uncommitted, so the next run, with the manifest row
    there, takes the line again instead of having dropped it for good.
    """
    known = source_files.select("file_id", F.lit(True).alias("_known")).distinct()
    missing = F.concat(F.lit("No manifest row yet for archive "), F.col("file_id").cast("string"))
    file_id = F.when(F.col("file_id").isNotNull() & F.col("_known").isNull(), F.raise_error(missing).cast("bigint"))
    return raw.join(known, "file_id", "left").withColumn("file_id", file_id.otherwise(F.col("file_id"))).select(raw.columns)


INPUT_TABLE = "input_files"


def stream_root(spark: SparkSession, table_path: str, job: str) -> str:
    """Home of one streaming job (checkpoint and output) over one table.

    It stays the same while the table only gains files. When a file that an
    earlier run saw was replaced or removed, the job starts anew in a new home.
    """
    base = job_path(spark, "streams", job, hashlib.sha1(table_path.encode()).hexdigest()[:12])
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path)
        .select("path", "modificationTime", "length")
    )
    seen = read_published(spark, base, INPUT_TABLE)
    last = None if seen is None else seen.first()
    replaced = last is None or not seen.join(files, files.columns, "left_anti").isEmpty()
    home = new_run_id() if replaced else last["home"]
    publish(spark, base, {INPUT_TABLE: files.withColumn("home", F.lit(home))})
    return f"{base}/{home}"
