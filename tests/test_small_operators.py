"""Small operators at their edges, on made-up rows."""

from __future__ import annotations

import datetime as dt


from rows import FILES_SCHEMA
from skyframe.plans.stations import monthly_wind_rose
from skyframe.sources.manifest import latest_deliveries

T0 = dt.datetime(2024, 1, 2, 3, 0)


def test_latest_delivery_prefers_later_landing_then_greater_id(spark):
    rows = [
        (1, 7, "incoming/wx-a/2024-01-01/part-1.zip", "observations.csv", 10, 3, T0),
        (2, 7, "incoming/wx-a/2024-01-01/resend-2.zip", "observations.csv", 10, 3, T0 + dt.timedelta(days=3)),
        (3, 7, "incoming/wx-a/2024-01-02/part-3.zip", "observations.csv", 10, 3, T0),
        (4, 7, "incoming/wx-a/2024-01-02/resend-4.zip", "observations.csv", 10, 3, T0),
        (5, 7, "incoming/wx-a/2024-01-03/part-5.zip", "observations.csv", 10, 3, T0),
        (6, 7, "incoming/wx-a/2024-01-03/resend-6.zip", "Observations.CSV", 10, 3, T0 + dt.timedelta(days=1)),
        (7, 8, "incoming/wx-b/2024-01-01/part-7.zip", "observations.csv", 10, 3, T0),
    ]
    files = spark.createDataFrame(rows, FILES_SCHEMA)
    assert sorted(r.file_id for r in latest_deliveries(files).collect()) == [2, 4, 5, 7]


def test_wind_rose_sector_edges(spark):
    bearings = [0.0, 11.2, 11.25, 348.75, 348.7, 360.0, 359.9, -10.0, 90.0, 180.0, 270.0, 720.0, None]
    rows = [(1, dt.datetime(2024, 1, 1), b, 10.0) for b in bearings]
    clean = spark.createDataFrame(rows, "station_id bigint, formatted_date timestamp, wind_bearing_deg double, "
                                        "wind_speed_kmh double")
    got = {r.sector: r.readings for r in monthly_wind_rose(clean).collect()}
    assert got == {"N": 7, "NNE": 1, "NNW": 1, "E": 1, "S": 1, "W": 1}


def test_measure_text_must_be_decimal(spark):
    import pytest

    from skyframe.functions.numbers import to_double

    good = spark.createDataFrame([("-3.25",), ("1013",), ("1e3",), ("NaN",), (None,), ("",)], "t string")
    assert [r.v for r in good.select(to_double("t", "t").alias("v")).collect()] == [-3.25, 1013.0, 1000.0, None, None, None]
    for text in ("12d", "0x1p3", "NAN", "Infinity"):
        with pytest.raises(Exception, match="is not a number"):
            spark.createDataFrame([(text,)], "t string").select(to_double("t", "t")).collect()
