"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "weather_readings"
STATIONS = "stations"
SOURCE_FILES = "source_files"
STATION_MONTH_STORE = "station_month_store"


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lies: a Parquet file, or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings table."""
    return load(spark, tables_dir, READINGS)
