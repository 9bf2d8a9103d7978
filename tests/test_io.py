"""Sources and sinks: archives, CSV folders, versioned publishing, the refresh gate."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from rows import FILES_SCHEMA, RAW_SCHEMA, frames, manifest_rows, raw_rows
from skyframe.operators.quality import QualityGateError
from skyframe.sources.manifest import archive_member_check, require_ingestable
from skyframe.sources.sinks import append_batch, publish, read_appended, read_published, write_csv
from skyframe.plans.weather import refresh

HEADER = ["Formatted Date", "Precip Type", "Temperature (C)", "Apparent Temperature (C)", "Humidity",
          "Wind Speed (km/h)", "Visibility (km)", "Pressure (millibars)", "Summary"]


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def _csv_text(lines, header=HEADER, order=None):
    buf = io.StringIO()
    w = csv.writer(buf)
    idx = order or list(range(len(header)))
    w.writerow([header[i] for i in idx])
    for line in lines:
        w.writerow([line[i] for i in idx])
    return buf.getvalue()


def test_manifest_checks(spark):
    files = spark.createDataFrame(
        manifest_rows([1]) + manifest_rows([2], member=None) + manifest_rows([3], member="Observations.CSV"),
        FILES_SCHEMA,
    )
    status = {r["file_id"]: r["status"] for r in archive_member_check(files).collect()}
    assert status == {1: "ok", 2: "no_member", 3: "wrong_member"}
    assert require_ingestable(archive_member_check(files)) == 1
    with pytest.raises(FileNotFoundError, match="CSV file not found"):
        require_ingestable(archive_member_check(files.where("file_id <> 1")))
    with pytest.raises(FileNotFoundError, match="Zip file not found"):
        require_ingestable(archive_member_check(files.limit(0)))


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, "2024-01-30 00:00:00", "a,b", None, 1e-5), (2, "2024-01-31 00:00:00", None, 'q"t', 2.5)],
        "id bigint, t string, s string, u string, v double",
    ).withColumn("t", F.to_timestamp("t"))
    path = write_csv(df, os.path.join(scratch, "out.csv"), order_by="id")
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ssxxx").csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2024-01-30 00:00:00+00:00" in text


def test_publish_replaces_and_ignores_uncommitted(spark, scratch):
    root = os.path.join(scratch, "pub")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    assert read_published(spark, root, "t") is None
    publish(spark, root, {"t": a})
    publish(spark, root, {"t": b})
    assert [r.x for r in read_published(spark, root, "t").collect()] == [3]
    # A write that stopped before its commit is never visible.
    a.write.parquet(os.path.join(root, "t", "v=stopped"))
    assert [r.x for r in read_published(spark, root, "t").collect()] == [3]


def test_append_batch_is_exactly_once(spark, scratch):
    root = os.path.join(scratch, "app")
    df = spark.createDataFrame([(1,)], "x int")
    assert append_batch(spark, root, {"t": df}, "batch-0")
    assert not append_batch(spark, root, {"t": df}, "batch-0")
    assert append_batch(spark, root, {"t": df}, "batch-1")
    assert read_appended(spark, root, "t").count() == 2


def test_refresh_publishes_and_reruns_identically(spark, scratch):
    raw, files = frames(spark)
    target, staging = os.path.join(scratch, "pub"), os.path.join(scratch, "stage")
    status, report, outliers = refresh(spark, raw, files, target, staging)
    assert {r["table_name"]: (r["rows"], r["published"]) for r in status.collect()} == {
        "daily_weather": (4, True), "monthly_weather": (4, True)}
    assert sorted((r["rule"], r["id"]) for r in outliers["daily"].collect()) == [("D1", 4), ("D3", 4)]
    assert sorted((r["rule"], r["id"]) for r in outliers["monthly"].collect()) == [
        ("D4", 3), ("D4", 4), ("D5", 3), ("D5", 4)]
    first = sorted(map(tuple, read_published(spark, target, "daily_weather").collect()))
    refresh(spark, raw, files, target, staging)
    assert sorted(map(tuple, read_published(spark, target, "daily_weather").collect())) == first
    assert read_published(spark, target, "monthly_weather").count() == 4
    assert len([d for d in os.listdir(staging)]) == 2


def test_failed_gate_keeps_published_tables(spark, scratch):
    raw, files = frames(spark)
    target, staging = os.path.join(scratch, "pub"), os.path.join(scratch, "stage")
    refresh(spark, raw, files, target, staging)
    before = sorted(map(tuple, read_published(spark, target, "monthly_weather").collect()))
    # A made-up midnight reading with humidity 3.0 breaks the daily humidity rule.
    bad = spark.createDataFrame(
        raw_rows([("2024-03-05 00:00:00", "rain", "5.0", "4.0", "3.0", "5.0", "5.0", "1000.0", "a")], start_line=50),
        RAW_SCHEMA,
    )
    with pytest.raises(QualityGateError, match="Humidity out of range!"):
        refresh(spark, raw.unionByName(bad), files, target, staging)
    assert sorted(map(tuple, read_published(spark, target, "monthly_weather").collect())) == before
    status, _, _ = refresh(spark, raw.unionByName(bad), files, target, staging, fail_on_violation=False)
    assert {r["published"] for r in status.collect()} == {False}


def test_csv_export_replaces_previous(spark):
    from conftest import tables_dir
    from skyframe.plans.weather import run_daily_weather_csv_export
    from skyframe.session import job_path

    first = run_daily_weather_csv_export(spark, tables_dir("sf0.001"))
    run_daily_weather_csv_export(spark, tables_dir("sf0.001"))
    text = read_published(spark, job_path(spark, "exports"), "daily_weather.csv", fmt="text")
    lines = [r.value for r in text.collect()]
    assert lines[0].startswith("id,formatted_date,precip type,")
    assert len(lines) == first.count()
