"""Small made-up tables for tests, shaped like the landed tables."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "file_id bigint, line_no bigint, station_id bigint, ingested_at timestamp, formatted_date string, "
    "summary string, precip_type string, temperature_c string, apparent_temperature_c string, humidity string, "
    "wind_speed_kmh string, wind_bearing_deg string, visibility_km string, pressure_millibars string"
)
FILES_SCHEMA = (
    "file_id bigint, station_id bigint, archive_path string, member_name string, compressed_bytes bigint, "
    "declared_rows bigint, landed_at timestamp"
)

# The golden fixture: twelve made-up CSV lines of one archive, with the
# columns (time, precip type, temperature, felt temperature, humidity, wind,
# visibility, pressure, extra); the extra text stands in the summary field.
GOLDEN_LINES = [
    ("2024-02-01 01:00:00.000 +0100", "snow", "-2.0", "-4.0", "0.75", "18.0", "8.0", "1020.0", "a"),
    ("2024-01-30 01:00:00.000 +0100", "rain", "10.0", "9.0", "0.5", "4.0", "10.0", "1000.0", "a"),
    ("2024-01-30 00:00:00.000 +0000", "rain", "10.00", "9.0", "0.5", "4.0", "10.0", "1000.0", "a"),
    ("2024-01-30 13:00:00.000 +0100", "snow", "20.0", "19.0", "1.0", "6.0", "", "1010.0", "a"),
    ("2024-01-30 14:00:00.000 +0100", "snow", "NA", "1.0", "0.5", "99.0", "1.0", "900.0", "a"),
    ("not a date", "snow", "5.0", "5.0", "0.5", "5.0", "5.0", "1000.0", "a"),
    ("2024-01-31 01:00:00.000 +0100", "null", "0.0", "-1.0", "0.25", "36.0", "6.0", "990.0", "a"),
    ("2024-02-01 00:00:00.000 +0100", "null", "2.0", "1.0", "0.25", "40.0", "2.0", "1000.0", "a"),
    ("2024-02-01 01:00:00.000 +0100", "snow", "-2.0", "-4.0", "0.75", "18.0", "8.0", "1020.0", "b"),
    ("2024-02-02 01:00:00.000 +0100", "rain", "4.0", "2.0", "0.75", "10.0", "5.0", "1005.0", ""),
    ("2024-04-01 02:00:00.000 +0200", "null", "46.0", "47.0", "0.125", "151.0", "16.0", "1015.0", "a"),
    ("2024-05-01 02:00:00.000 +0200", "rain", "-31.0", "-35.0", "1.0", "160.0", "1.0", "980.0", "a"),
]

BASE_INGEST = dt.datetime(2024, 6, 1)


def raw_rows(lines, file_id=1, station_id=7, start_line=1):
    out = []
    for i, (t, precip, temp, felt, hum, wind, vis, pres, extra) in enumerate(lines):
        n = start_line + i
        out.append(
            (file_id, n, station_id, BASE_INGEST + dt.timedelta(seconds=n), t, extra, precip, temp, felt, hum, wind,
             "0", vis, pres)
        )
    return out


def manifest_rows(file_ids, member="observations.csv", station_id=7):
    return [
        (f, station_id, f"incoming/wx-x/2024-06-01/part-{f}.zip", member, 100, None, BASE_INGEST) for f in file_ids
    ]


def frames(spark, lines=GOLDEN_LINES):
    raw = spark.createDataFrame(raw_rows(lines), RAW_SCHEMA)
    files = spark.createDataFrame(manifest_rows([1]), FILES_SCHEMA)
    return raw, files
