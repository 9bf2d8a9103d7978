"""Properties: idempotent cleaning, gapless ids, and results that do not depend
on partitioning or on the time-slice width of sliced windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from skyframe.plans import series
from skyframe.plans.cleaning import clean_observations, deduplicate_readings, load_clean, load_typed
from skyframe.plans.weather import clean_with_position, daily_weather, monthly_weather, station_monthly_weather
from skyframe.sources.readings import CONTENT_COLUMNS, TYPED_COLUMNS


def _rows(df):
    """Rows sorted, with doubles rounded to 9 significant digits (sums of
    doubles differ in the last bits with the order of summation)."""

    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_cleaning_is_idempotent(spark):
    typed = load_typed(spark, tables_dir("sf0.001"))
    once = clean_with_position(typed)
    again_input = once.select(
        F.col("src_file_id").alias("file_id"),
        F.col("src_line_no").alias("line_no"),
        "station_id",
        F.col("src_ingested_at").alias("ingested_at"),
        *[c for c in TYPED_COLUMNS if c in CONTENT_COLUMNS and c != "station_id"],
    )
    twice = clean_observations(again_input)
    assert _rows(twice) == _rows(clean_observations(typed))


def test_ids_are_one_to_n(spark):
    typed = load_typed(spark, tables_dir("sf0.01"))
    daily = daily_weather(clean_with_position(typed))
    n = daily.count()
    assert sorted(r.id for r in daily.select("id").collect()) == list(range(1, n + 1))
    monthly = monthly_weather(clean_observations(typed))
    months = [r.month for r in monthly.orderBy("id").collect()]
    assert months == sorted(months) and monthly.count() == len(set(months))
    per_station = station_monthly_weather(clean_observations(typed))
    for st in {r.station_id for r in per_station.select("station_id").collect()}:
        ids = sorted(r.id for r in per_station.where(F.col("station_id") == st).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_results_do_not_depend_on_partition_count(spark):
    folder = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(daily_weather(clean_with_position(load_typed(spark, folder))))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(daily_weather(clean_with_position(load_typed(spark, folder))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


@pytest.mark.parametrize(
    "build",
    [
        lambda clean, typed, h: series.pressure_tendency(clean, slice_hours=h),
        lambda clean, typed, h: series.hourly_grid_asof(clean, slice_hours=h),
        lambda clean, typed, h: series.temperature_gap_fill(deduplicate_readings(typed), slice_hours=h),
        lambda clean, typed, h: series.precip_spells(clean, slice_hours=h),
    ],
    ids=["pressure_tendency", "hourly_grid_asof", "temperature_gap_fill", "precip_spells"],
)
def test_slice_width_does_not_change_results(spark, build):
    folder = tables_dir("sf0.01")
    clean, typed = load_clean(spark, folder), load_typed(spark, folder)
    assert _rows(build(clean, typed, 1)) == _rows(build(clean, typed, 24 * 7))


def test_hot_group_of_copies_collapses(spark):
    """One made-up line repeated as a third of all rows still collapses to one
    reading with its copy count and earliest position."""
    from rows import FILES_SCHEMA, GOLDEN_LINES, RAW_SCHEMA, manifest_rows, raw_rows
    from skyframe.sources.readings import typed_readings

    base = raw_rows(GOLDEN_LINES * 50)
    hot_line = raw_rows(GOLDEN_LINES[:1], file_id=2, start_line=1)[0]
    hot = [hot_line[:1] + (n,) + hot_line[2:] for n in range(1, len(base) // 2 + 1)]
    raw = spark.createDataFrame(base + hot, RAW_SCHEMA).repartition(6)
    files = spark.createDataFrame(manifest_rows([1, 2]), FILES_SCHEMA)
    dedup = deduplicate_readings(typed_readings(raw, files))
    first = [r for r in dedup.collect() if r.summary == "a" and r.temperature_c == -2.0 and r.precip_type == "snow"]
    assert len(first) == 1
    assert first[0].copies == 50 + len(hot)
    assert (first[0].first_file_id, first[0].first_line_no) == (1, 1)
