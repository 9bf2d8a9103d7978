"""The golden fixture: twelve hand-checked lines covering each cleaning and
daily-table quirk, with outputs derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import frames
from skyframe.plans.cleaning import clean_observations
from skyframe.plans.weather import (
    clean_with_position,
    daily_outliers,
    daily_weather,
    monthly_outliers,
    monthly_weather,
    validation_report,
)
from skyframe.sources.readings import typed_readings

D = dt.datetime


@pytest.fixture
def built(spark):
    raw, files = frames(spark)
    typed = typed_readings(raw, files)
    clean = clean_observations(typed)
    daily = daily_weather(clean_with_position(typed))
    monthly = monthly_weather(clean)
    return typed, clean, daily, monthly


def test_counts(built):
    typed, clean, daily, monthly = built
    assert typed.count() == 12
    assert clean.count() == 9


def test_daily_table(built):
    daily = built[2]
    rows = [tuple(r) for r in daily.orderBy("id").collect()]
    assert rows == [
        (1, D(2024, 2, 1), "snow", -2.0, -4.0, 0.75, 18.0, 8.0, 1020.0, "Light Breeze", -2.0, 0.75, 18.0),
        (2, D(2024, 1, 30), "rain", 10.0, 9.0, 0.5, 4.0, 10.0, 1000.0, "Calm", 15.0, 0.75, 5.0),
        (3, D(2024, 2, 1), "snow", -2.0, -4.0, 0.75, 18.0, 8.0, 1020.0, "Light Breeze", -2.0, 0.75, 18.0),
        (4, D(2024, 5, 1), "rain", -31.0, -35.0, 1.0, 160.0, 1.0, 980.0, "Violent Storm", -31.0, 1.0, 160.0),
    ]
    assert daily.columns[2] == "precip type"


def test_monthly_table(built):
    monthly = built[3]
    rows = [tuple(r) for r in monthly.orderBy("id").collect()]
    assert rows == [
        (1, dt.date(2024, 1, 1), 8.0, 7.0, 0.5, 6.0, 1000.0, "rain"),
        (2, dt.date(2024, 2, 1), 0.0, -2.0, 0.75, 7.0, 1015.0, "snow"),
        (3, dt.date(2024, 4, 1), 46.0, 47.0, 0.125, 16.0, 1015.0, None),
        (4, dt.date(2024, 5, 1), -31.0, -35.0, 1.0, 1.0, 980.0, "rain"),
    ]


def test_rules_and_outliers(built):
    _, _, daily, monthly = built
    assert all(r["violations"] == 0 for r in validation_report(daily, monthly).collect())
    d = sorted((r["rule"], r["id"]) for r in daily_outliers(daily).collect())
    m = sorted((r["rule"], r["id"]) for r in monthly_outliers(monthly).collect())
    assert d == [("D1", 4), ("D3", 4)]
    assert m == [("D4", 3), ("D4", 4), ("D5", 3), ("D5", 4)]
