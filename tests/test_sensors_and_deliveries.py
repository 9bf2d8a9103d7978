"""Daily runs replayed, archives weighed, stations compared and stuck sensors found, on made-up readings."""

import datetime as dt
import math
import random
import statistics

import pytest
from skyframe.plans.deliveries import archive_day_influence, monthly_run_history
from skyframe.plans.cleaning import clean_observations
from skyframe.plans.weather import monthly_aggregates

START = dt.datetime(2024, 1, 30)
TYPED = (
    "file_id bigint, line_no bigint, station_id bigint, ingested_at timestamp, formatted_date timestamp, summary string, "
    "precip_type string, temperature_c double, apparent_temperature_c double, humidity double, wind_speed_kmh double, "
    "wind_bearing_deg double, visibility_km double, pressure_millibars double"
)


def typed(spark, readings):
    """Rows of (archive, ingest day, hour of observation, temperature, precipitation type)."""
    return spark.createDataFrame([
        (file_id, n, 1, START + dt.timedelta(days=day), START + dt.timedelta(hours=hour), None, precip, temperature, 0.0, 0.5,
         1.0, None, None if n % 3 else 10.0, None)
        for n, (file_id, day, hour, temperature, precip) in enumerate(readings)
    ], TYPED)


def test_each_run_shows_the_month_as_it_stood(spark):
    lines = typed(spark, [
        (1, 0, 1, 4.0, "snow"), (1, 0, 2, 8.0, "rain"),  # a tie goes to the smaller text
        (2, 1, 3, 0.0, "snow"),
        (3, 5, 4, 0.0, "rain"), (3, 5, 50, 7.0, None), (3, 5, 5, 1.0, None),
        (4, 9, 6, None, "snow"),  # incomplete: changes nothing
    ])
    again = lines.where("file_id = 1").selectExpr("9 AS file_id", "line_no", "station_id", "ingested_at + INTERVAL 7 DAY AS ingested_at",
                                                  *lines.columns[4:])
    both = lines.unionByName(again)
    runs = sorted(monthly_run_history(both).collect(), key=lambda r: (r.month, r.reading_count))
    assert [(r.run_day.day, r.month.month, r.reading_count, r.avg_temperature_c, r.mode_precip_type) for r in runs] == [
        (30, 1, 2, 6.0, "rain"), (31, 1, 3, 4.0, "snow"), (4, 1, 5, 2.6, "rain"), (4, 2, 1, 7.0, None)
    ]
    last = {r.month: r for r in runs}
    for month in monthly_aggregates(clean_observations(both)).collect():
        assert tuple(last[month.month])[2:] == pytest.approx(tuple(month)[1:])


def test_archive_influence_equals_taking_each_archive_out(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 6), 0, rng.randint(0, 60), float(rng.randint(0, 9)), None) for _ in range(300)]
    rows += [(7, 0, 3, 1e20, None), (8, 0, 200, 5.0, None)]
    frame = typed(spark, rows).drop("visibility_km").selectExpr("*", "CAST(NULL AS DOUBLE) AS visibility_km")
    got = {(r.file_id, r.day): r for r in archive_day_influence(frame).collect()}
    owners = {}
    for file_id, _, hour, temperature, _ in rows:
        owners.setdefault((hour, temperature), set()).add(file_id)
    expected = {}
    for file_id in range(1, 9):
        for day in range(9):
            of_day = {key: own for key, own in owners.items() if key[0] // 24 == day}
            rest = [t for (_, t), own in of_day.items() if own != {file_id}]
            if len(rest) < len(of_day):
                expected[file_id, (START + dt.timedelta(days=day)).date()] = (
                    len(of_day) - len(rest), len(of_day), statistics.fmean(rest) if rest else None)
    assert {k: (r.sole_readings, r.day_readings, r.temperature_without_c) for k, r in got.items()} == {
        k: (*v[:2], v[2] and pytest.approx(v[2])) for k, v in expected.items()}
