"""Jobs that keep tables between runs: streams over replaced and late input, the store, and published side tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import BASE_INGEST, FILES_SCHEMA, GOLDEN_LINES, RAW_SCHEMA, frames, manifest_rows, raw_rows
from skyframe.operators.ids import add_ranged_id
from skyframe.plans import cleaning, series, store, weather
from skyframe.session import job_path
from skyframe.sources.sinks import read_published
from skyframe.streaming import runs

STORE_SCHEMA = (
    "station_id bigint, month date, reading_count bigint, avg_temperature_c double, avg_apparent_temperature_c double, "
    "avg_humidity double, avg_visibility_km double, avg_pressure_millibars double, mode_precip_type string, loaded_at timestamp"
)


def _land(spark, folder, lines, file_id=1, known=(1,), mode="append"):
    spark.createDataFrame(raw_rows(lines, file_id=file_id), RAW_SCHEMA).write.mode(mode).parquet(f"{folder}/weather_readings.parquet")
    spark.createDataFrame(manifest_rows(known), FILES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/source_files.parquet")


def test_stream_reads_folder_tables_and_notices_replaced_ones(spark, scratch):
    _land(spark, scratch, GOLDEN_LINES)
    assert runs.run_stream_ingest_restart(spark, scratch).count() == 12
    _land(spark, scratch, GOLDEN_LINES[:3], file_id=2, known=(1, 2))
    assert runs.run_stream_ingest_restart(spark, scratch).count() == 15
    assert runs.run_stream_ingest_restart(spark, scratch).count() == 15
    _land(spark, scratch, GOLDEN_LINES[:5], mode="overwrite")
    assert runs.run_stream_ingest_restart(spark, scratch).count() == 5


def test_stream_keeps_lines_whose_manifest_row_comes_later(spark, scratch):
    _land(spark, scratch, GOLDEN_LINES, file_id=2, known=(1,))
    with pytest.raises(Exception, match="No manifest row yet for archive 2"):
        runs.run_stream_ingest_restart(spark, scratch)
    spark.createDataFrame(manifest_rows([1, 2]), FILES_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/source_files.parquet")
    assert runs.run_stream_ingest_restart(spark, scratch).count() == 12


def _store_values(df):
    return sorted((r["station_id"], str(r["month"]), r["reading_count"]) for r in df.collect())


def test_merging_twice_leaves_the_same_store(spark, scratch):
    raw, files = frames(spark)
    seed = spark.createDataFrame([(9, dt.date(2020, 1, 1), 5, 1.0, 1.0, 0.5, 1.0, 1000.0, None, BASE_INGEST)], STORE_SCHEMA)
    fresh = store.fresh_aggregates(cleaning.clean_observations(cleaning.typed_readings(raw, files)))
    once = _store_values(store.merge_into_store(spark, scratch, seed, fresh))
    assert (9, "2020-01-01", 5) in once
    assert _store_values(store.merge_into_store(spark, scratch, seed, fresh)) == once


def test_incremental_refresh_takes_later_archives_of_equal_ingest_time(spark, scratch):
    at = F.lit(BASE_INGEST)
    seed = spark.createDataFrame([], STORE_SCHEMA)
    files = spark.createDataFrame(manifest_rows([1, 2]), FILES_SCHEMA)
    first = spark.createDataFrame(raw_rows(GOLDEN_LINES[1:2]), RAW_SCHEMA).withColumn("ingested_at", at)
    later = spark.createDataFrame(raw_rows(GOLDEN_LINES[9:10], file_id=2), RAW_SCHEMA).withColumn("ingested_at", at)
    # A line without a valid time counts for the recorded ingest time as well.
    timeless = spark.createDataFrame(raw_rows(GOLDEN_LINES[5:6], file_id=2), RAW_SCHEMA)
    since = "2024-01-01 00:00:00"
    got = store.incremental_refresh(spark, scratch, first, files, seed, since)
    assert _store_values(got) == [(7, "2024-01-01", 1)]
    got = store.incremental_refresh(spark, scratch, first.union(later).union(timeless), files, seed, since)
    assert _store_values(got) == [(7, "2024-01-01", 1), (7, "2024-02-01", 1)]
    assert store.recorded_watermark(spark, scratch) == "2024-06-01 00:00:01.000000"


def test_side_tables_are_replaced_by_each_run(spark, scratch):
    _land(spark, scratch, GOLDEN_LINES)
    for _ in range(2):
        removed = cleaning.run_reading_quarantine(spark, scratch)
        typed = cleaning.run_latest_delivery_readings(spark, scratch)
        monthly = weather.run_monthly_weather(spark, scratch)
    published = job_path(spark, "published")
    assert read_published(spark, published, "reading_quarantine").count() == removed.count() > 0
    assert read_published(spark, published, "typed_readings").count() == typed.count() == 12
    exported = read_published(spark, job_path(spark, "exports"), "monthly_weather.csv", fmt="text")
    lines = [r["value"] for r in exported.collect()]
    assert lines[0].startswith("id,month,") and len(set(lines)) == monthly.count() + 1


def test_passed_refresh_can_be_queried_by_name_with_its_outliers(spark, scratch):
    raw, files = frames(spark, GOLDEN_LINES[:4])
    status, _, outliers = weather.refresh(spark, raw, files, os.path.join(scratch, "t"), os.path.join(scratch, "s"))
    for row in status.collect():
        assert row["published"] and spark.table(row["table_name"]).count() == row["rows"]
    for kind, found in outliers.items():
        assert spark.table(f"{kind}_outliers").count() == found.count()


def test_ranged_ids_spread_one_ingest_day_over_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = add_ranged_id(rows, ["k"])
    assert got.where("id != k + 1").count() == 0 and got.count() == 5000


def test_dense_station_day_is_scanned_in_linear_time(spark):
    """86,400 readings of one day; the last reference of each lies exactly three hours back."""
    clean = spark.range(86_400).select(
        F.lit(1).cast("bigint").alias("station_id"), F.timestamp_seconds(F.col("id") + 1_700_006_400).alias("formatted_date"),
        F.col("id").cast("double").alias("pressure_millibars"), F.col("id").cast("double").alias("temperature_c"),
        F.lit(1).cast("bigint").alias("src_file_id"), F.col("id").alias("src_line_no"),
    )
    tendency = series.pressure_tendency(clean)
    assert tendency.where("tendency = 10800").count() == 86_400 - 10_800
    assert tendency.where("tendency is null").count() == 10_800
    assert series.hourly_grid_asof(clean).where("source_time = hour").count() == 24
    holes = clean.withColumn("temperature_c", F.when(F.col("src_line_no") % 2 == 0, F.col("temperature_c")))
    filled = series.temperature_gap_fill(holes.withColumnsRenamed({"src_file_id": "first_file_id", "src_line_no": "first_line_no"}))
    assert filled.where("filled_temperature_c = first_line_no").count() == 43_199
