"""Streaming jobs survive stops and restarts: the readings land in three
files (split by ingest time), each job is restarted after every landing, and
the final tables equal the batch results."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from skyframe.plans.cleaning import deduplicate_readings, load_clean, load_typed
from skyframe.plans.store import fresh_aggregates
from skyframe.sources import tables
from skyframe.sources.sinks import read_appended, read_published
from skyframe.streaming import jobs
from skyframe.streaming.source import readings_stream

PARTS = 3


def _rows(df):
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing_parts():
    raw = pd.read_parquet(os.path.join(tables_dir("sf0.001"), "weather_readings.parquet"))
    raw = raw.sort_values(["ingested_at", "file_id", "line_no"], kind="stable").reset_index(drop=True)
    bounds = [round(i * len(raw) / PARTS) for i in range(PARTS + 1)]
    return [raw.iloc[bounds[i]:bounds[i + 1]] for i in range(PARTS)]


def _run_in_stages(spark, scratch, parts, start):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = tables.load(spark, tables_dir("sf0.001"), tables.SOURCE_FILES)
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(landing, f"part-{i:03d}.parquet"), index=False)
        query = start(readings_stream(spark, landing), files)
        query.awaitTermination()
    return files


def test_typed_ingest_no_loss_no_repeat(spark, scratch, landing_parts):
    out, ck = os.path.join(scratch, "typed"), os.path.join(scratch, "ck")
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_typed_ingest(raw, f, out, ck))
    expected = load_typed(spark, tables_dir("sf0.001"))
    assert _rows(spark.read.parquet(out)) == _rows(expected)


def test_first_arrival_dedup(spark, scratch, landing_parts):
    root, ck = os.path.join(scratch, "dedup"), os.path.join(scratch, "ck")
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_first_arrivals(raw, f, root, ck))
    got = read_appended(spark, root, jobs.DISTINCT_TABLE).drop("first_ingested_at")
    expected = deduplicate_readings(load_typed(spark, tables_dir("sf0.001"))).drop("copies")
    assert _rows(got) == _rows(expected)


def test_hourly_means_with_late_rows(spark, scratch, landing_parts):
    root, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_hourly_means(raw, f, root, ck))
    got = jobs.read_latest(spark, root, jobs.HOURLY_TABLE, ["station_id", "window_start"]).select(
        "station_id", "window_start", "readings", "avg_temperature_c")
    clean = load_clean(spark, tables_dir("sf0.001"))
    expected = clean.groupBy("station_id", F.date_trunc("hour", "formatted_date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature_c").alias("avg_temperature_c"))
    assert _rows(got) == _rows(expected)


def test_sliding_windows_with_late_rows(spark, scratch, landing_parts):
    root, ck = os.path.join(scratch, "sliding"), os.path.join(scratch, "ck")
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_sliding_24h(raw, f, root, ck))
    got = jobs.read_latest(spark, root, jobs.SLIDING_TABLE, ["station_id", "window_start"]).select(
        "station_id", "window_start", "readings", "avg_temperature_c", "max_wind_speed_kmh")
    clean = load_clean(spark, tables_dir("sf0.001"))
    expected = clean.groupBy("station_id", F.window("formatted_date", "24 hours", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature_c"), F.max("wind_speed_kmh"))
    assert _rows(got) == _rows(expected)
    # What the stream keeps grows with the hours that have readings, not with their windows.
    hours = jobs.read_latest(spark, root, jobs.HOUR_PARTS_TABLE, ["station_id", "hour"])
    assert hours.count() == clean.select("station_id", F.date_trunc("hour", "formatted_date")).distinct().count()


def test_monthly_upsert_matches_batch(spark, scratch, landing_parts):
    root, ck = os.path.join(scratch, "upsert"), os.path.join(scratch, "ck")
    seed = tables.load(spark, tables_dir("sf0.001"), tables.STATION_MONTH_STORE)
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_monthly_upsert(raw, f, seed, root, ck))
    store = read_published(spark, root, jobs.STORE_TABLE)
    fresh = fresh_aggregates(load_clean(spark, tables_dir("sf0.001")))
    got = store.join(fresh.select("station_id", "month"), ["station_id", "month"], "left_semi").drop("loaded_at")
    assert _rows(got) == _rows(fresh)
    untouched = seed.join(fresh.select("station_id", "month"), ["station_id", "month"], "left_anti")
    assert _rows(store.join(untouched.select("station_id", "month"), ["station_id", "month"], "left_semi")) == _rows(
        untouched.select(*store.columns))
    assert store.groupBy("station_id", "month").count().where("count > 1").count() == 0


def test_precip_sessions_with_restarts(spark, scratch, landing_parts):
    root, ck = os.path.join(scratch, "sessions"), os.path.join(scratch, "ck")
    _run_in_stages(spark, scratch, landing_parts, lambda raw, f: jobs.start_precip_sessions(raw, f, root, ck))
    got = read_published(spark, root, jobs.SESSION_TABLE)
    wet = load_clean(spark, tables_dir("sf0.001")).where(F.col("precip_type").isNotNull()).toPandas()
    expected = []
    for st, g in wet.sort_values("formatted_date").groupby("station_id"):
        times = list(g.formatted_date)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > pd.Timedelta(hours=3):
                expected.append((st, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((st, start, prev, n))
    got_rows = sorted((r.station_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.wet_rows)
                      for r in got.collect())
    assert got_rows == sorted(expected)
