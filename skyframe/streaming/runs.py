"""Streaming jobs over a folder of landed tables.

The readings table is the stream source: one Parquet file, or a folder of any
number of them, taken in arrival order. Each job keeps its checkpoint and
output in a stable folder per table, so running it again resumes from its
checkpoint: with no new input it adds nothing, and the returned table stays the
same. After the table was replaced, the job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import utc_session
from ..sources import tables
from ..sources.sinks import read_appended, read_published
from . import jobs
from .source import stream_root, table_stream, with_known_archive


def _inputs(spark: SparkSession, tables_dir: str, job: str):
    utc_session(spark)
    path = tables.table_path(tables_dir, tables.READINGS)
    files = tables.load(spark, tables_dir, tables.SOURCE_FILES)
    return stream_root(spark, path, job), with_known_archive(table_stream(spark, path), files), files


def run_stream_ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_ingest_restart")
    jobs.start_typed_ingest(raw, files, f"{root}/typed", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/typed")


def run_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_dedup")
    jobs.start_first_arrivals(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return read_appended(spark, root, jobs.DISTINCT_TABLE)


def run_stream_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_hourly_means")
    jobs.start_hourly_means(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return jobs.read_latest(spark, root, jobs.HOURLY_TABLE, ["station_id", "window_start"]).select(
        "station_id", "window_start", "window_end", "readings", "avg_temperature_c", "avg_wind_speed_kmh"
    )


def run_stream_sliding_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_sliding_24h")
    jobs.start_sliding_24h(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return jobs.read_latest(spark, root, jobs.SLIDING_TABLE, ["station_id", "window_start"]).select(
        "station_id", "window_start", "readings", "avg_temperature_c", "max_wind_speed_kmh"
    )


def run_stream_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_late_quarantine")
    jobs.start_late_quarantine(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return jobs.read_routes(spark, root)


def run_stream_watermark_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_watermark_daily_means")
    jobs.start_watermark_daily_means(raw, files, f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/daily")


def run_stream_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_threshold_alerts")
    jobs.start_threshold_alerts(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return jobs.read_alerts(spark, root)


def run_stream_monthly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_monthly_upsert")
    seed = tables.load(spark, tables_dir, tables.STATION_MONTH_STORE)
    jobs.start_monthly_upsert(raw, files, seed, root, f"{root}/checkpoint").awaitTermination()
    return jobs.read_store(spark, root, seed)


def run_stream_precip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, raw, files = _inputs(spark, tables_dir, "stream_precip_sessions")
    jobs.start_precip_sessions(raw, files, root, f"{root}/checkpoint").awaitTermination()
    return read_published(spark, root, jobs.SESSION_TABLE)
