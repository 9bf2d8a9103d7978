"""Scalar functions and rule predicates at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from skyframe.functions.numbers import to_double
from skyframe.functions.predicates import above, any_missing, below, in_range, outside
from skyframe.functions.timeparse import parse_utc, time_form
from skyframe.functions.wind import wind_strength
from skyframe.operators.quality import QualityGateError, enforce
from skyframe.plans.weather import (
    DAILY_OUTLIER_RULES,
    MONTHLY_OUTLIER_RULES,
    RULE_ORDER,
    daily_outliers,
    monthly_outliers,
    validation_report,
)

WIND_CASES = [
    (None, "Calm"), (-1.0, "Calm"), (0.0, "Calm"), (5.4, "Calm"),
    (5.41, "Light Air"), (11.87, "Light Air"),
    (11.88, "Light Breeze"), (19.44, "Light Breeze"),
    (19.45, "Gentle Breeze"), (28.44, "Gentle Breeze"),
    (28.45, "Moderate Breeze"), (38.51, "Moderate Breeze"),
    (38.52, "Fresh Breeze"), (49.68, "Fresh Breeze"),
    (49.69, "Strong Breeze"), (61.56, "Strong Breeze"),
    (61.57, "Near Gale"), (74.52, "Near Gale"),
    (74.53, "Gale"), (87.84, "Gale"),
    (87.85, "Strong Gale"), (102.24, "Strong Gale"),
    (102.25, "Storm"), (117.36, "Storm"),
    (117.37, "Violent Storm"), (float("nan"), "Calm"),
]


def test_wind_scale_bounds(spark):
    df = spark.createDataFrame([(v,) for v, _ in WIND_CASES], "kmh double")
    got = [r[0] for r in df.select(wind_strength("kmh")).collect()]
    assert got == [label for _, label in WIND_CASES]


TIME_CASES = [
    ("2024-02-01 01:00:00.000 +0100", "offset_millis", dt.datetime(2024, 2, 1, 0, 0)),
    ("2024-02-01 01:00:00.000 -0330", "offset_millis", dt.datetime(2024, 2, 1, 4, 30)),
    ("2024-02-01 06:45:00+05:45", "offset_colon", dt.datetime(2024, 2, 1, 1, 0)),
    ("2024-02-01 01:00:00", "zoneless", dt.datetime(2024, 2, 1, 1, 0)),
    ("2024-02-01 01:00:00.5 +0100", "invalid", None),
    ("2024-02-01 01:00:00.000 +0100 ", "invalid", None),
    ("2024-02-01 01:00:00Z", "invalid", None),
    ("2024-02-01 01:00:00\n", "invalid", None),
    ("2024-02-01 01:00:00+19:00", "invalid", None),
    ("2023-02-30 25:61:00", "invalid", None),
    ("2023-02-30 10:00:00", "invalid", None),
    ("31/01/2024 10:00", "invalid", None),
    ("sensor reset", "invalid", None),
    ("", "invalid", None),
    (None, "invalid", None),
]


def test_time_forms(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    got = [(r[0], r[1]) for r in df.select(time_form("t"), parse_utc("t")).collect()]
    assert got == [(form, ts) for _, form, ts in TIME_CASES]


def test_same_instant_two_offsets(spark):
    df = spark.createDataFrame([("2024-01-30 01:00:00.000 +0100",), ("2024-01-30 00:00:00+00:00",)], "t string")
    a, b = [r[0] for r in df.select(parse_utc("t")).collect()]
    assert a == b


def test_number_tokens_and_values(spark):
    texts = ["1013", "1013.0", "-3.25", "", "NA", "N/A", "NaN", "nan", "null", "None", "#N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_double("t", "pressure")).collect()]
    assert got == [1013.0, 1013.0, -3.25] + [None] * 9


def test_junk_number_fails_the_job(spark):
    df = spark.createDataFrame([("abc",)], "t string")
    with pytest.raises(Exception, match="not a number"):
        df.select(to_double("t", "temperature_c")).collect()


def test_measures_are_typed_without_a_regular_expression(spark):
    texts = [" 1.5", "2\t", "\n-.5e1 ", "+7."]
    typed = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double("t", "pressure").alias("v"))
    assert [r.v for r in typed.collect()] == [1.5, 2.0, -5.0, 7.0]
    assert "RLIKE" not in typed._jdf.queryExecution().toString().upper()  # it takes most of the time of typing


def test_null_aware_predicates(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-50.0,), (50.0,), (50.01,)], "v double")
    rows = df.select(in_range("v", -50, 50), outside("v", -50, 50), above("v", 50), below("v", -50),
                     any_missing("v")).collect()
    assert [tuple(r) for r in rows] == [
        (False, True, False, False, True),
        (False, True, False, False, True),
        (True, False, False, False, False),
        (True, False, False, False, False),
        (False, True, True, False, False),
    ]


def _daily(spark, t, h, w):
    return spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), t, h, w)],
        "id bigint, formatted_date timestamp, avg_temperature_c double, avg_humidity double, avg_wind_speed_kmh double",
    )


def _monthly(spark, t, a, h):
    return spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), t, a, h)],
        "id bigint, month date, avg_temperature_c double, avg_apparent_temperature_c double, avg_humidity double",
    )


def _violations(spark, daily, monthly):
    return {r["rule"]: r["violations"] for r in validation_report(daily, monthly).collect()}


@pytest.mark.parametrize(
    "daily,monthly,failing",
    [
        ((10.0, 0.5, 5.0), (10.0, 10.0, 0.5), set()),
        ((-50.0, 0.0, 0.0), (50.0, -50.0, 1.0), set()),
        ((None, 0.5, 5.0), (10.0, 10.0, 0.5), {"V1", "V2"}),
        ((-50.01, 0.5, 5.0), (10.0, 10.0, 0.5), {"V2"}),
        ((10.0, 1.01, 5.0), (10.0, 10.0, 0.5), {"V3"}),
        ((10.0, -0.01, 5.0), (10.0, 10.0, 0.5), {"V3"}),
        ((10.0, 0.5, -0.01), (10.0, 10.0, 0.5), {"V4"}),
        ((10.0, 0.5, 1000.0), (10.0, 10.0, 0.5), set()),
        ((10.0, 0.5, 5.0), (10.0, None, 0.5), {"V5", "V7"}),
        ((10.0, 0.5, 5.0), (50.01, 10.0, 0.5), {"V6"}),
        ((10.0, 0.5, 5.0), (10.0, -50.01, 0.5), {"V7"}),
        ((10.0, 0.5, 5.0), (10.0, 10.0, 1.01), {"V8"}),
        ((10.0, 0.5, 5.0), (10.0, 10.0, float("nan")), {"V5", "V8"}),
    ],
)
def test_hard_rule_boundaries(spark, daily, monthly, failing):
    v = _violations(spark, _daily(spark, *daily), _monthly(spark, *monthly))
    assert {k for k, n in v.items() if n > 0} == failing


def test_empty_tables_pass(spark):
    d = _daily(spark, 1.0, 0.5, 1.0).limit(0)
    m = _monthly(spark, 1.0, 1.0, 0.5).limit(0)
    assert all(n == 0 for n in _violations(spark, d, m).values())


def test_first_failing_message_wins(spark):
    report = validation_report(_daily(spark, 10.0, 1.5, 5.0), _monthly(spark, 10.0, 10.0, None))
    with pytest.raises(QualityGateError, match="^Humidity out of range!$"):
        enforce(report, RULE_ORDER)


@pytest.mark.parametrize(
    "t,h,w,rules",
    [
        (-30.0, 0.0, 150.0, set()), (45.0, 1.0, 0.0, set()), (-30.01, 0.5, 1.0, {"D1"}), (45.01, 0.5, 1.0, {"D1"}),
        (1.0, -0.01, 1.0, {"D2"}), (1.0, 1.01, 1.0, {"D2"}), (1.0, 0.5, 150.01, {"D3"}), (None, 0.5, None, {"D1"}),
    ],
)
def test_daily_outlier_boundaries(spark, t, h, w, rules):
    assert {r["rule"] for r in daily_outliers(_daily(spark, t, h, w)).collect()} == rules
    assert [r.rule_id for r in DAILY_OUTLIER_RULES] == ["D1", "D2", "D3"]


@pytest.mark.parametrize(
    "t,a,h,rules",
    [
        (-30.0, 45.0, 0.0, set()), (45.01, 1.0, 0.5, {"D4"}), (1.0, -30.01, 0.5, {"D5"}), (1.0, 1.0, 1.01, {"D6"}),
        (None, None, None, {"D4", "D5", "D6"}),
    ],
)
def test_monthly_outlier_boundaries(spark, t, a, h, rules):
    assert {r["rule"] for r in monthly_outliers(_monthly(spark, t, a, h)).collect()} == rules
    assert [r.rule_id for r in MONTHLY_OUTLIER_RULES] == ["D4", "D5", "D6"]


def test_one_row_per_rule_matched(spark):
    df = _daily(spark, 60.0, 2.0, 200.0)
    assert sorted(r["rule"] for r in daily_outliers(df).collect()) == ["D1", "D2", "D3"]
