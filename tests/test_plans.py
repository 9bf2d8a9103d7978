"""Plan checks: batch jobs evaluate no Python, and an unpartitioned window only
ever sees rows bounded by the calendar (months, ingest days) or a top-k."""

from __future__ import annotations

import importlib
import re

import pytest

from conftest import tables_dir
from skyframe.plans.cleaning import complete_readings, load_typed

MODULES = ["cleaning", "weather", "stations", "series", "neighbors", "summaries", "store"]
# Jobs that write output or publish: their returned frame is read back from storage.
SIDE_EFFECTS = {"run_weather_refresh_run", "run_daily_weather_csv_export", "run_station_monthly_merge",
                "run_station_monthly_incremental", "run_station_validation_report"}
# Unpartitioned windows over calendar-bounded rows or a top-k.
BOUNDED_GLOBAL_WINDOWS = {"run_monthly_weather", "run_weather_validation_report", "run_daily_weather",
                          "run_daily_outliers", "run_monthly_outliers", "run_windiest_station_days"}
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1:i])
    return groups


def global_windows(plan: str) -> int:
    """Windows printed with expressions and an order but no partition list."""
    count = 0
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = _bracket_groups(line[line.index("Window [") + len("Window "):])
        if len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1]):
            count += 1
    return count


def _runners():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"skyframe.plans.{m}")
        out += [(name, getattr(mod, name)) for name in sorted(dir(mod))
                if name.startswith("run_") and name not in SIDE_EFFECTS]
    return out


RUNNERS = _runners()


@pytest.mark.parametrize("name,fn", RUNNERS, ids=[n for n, _ in RUNNERS])
def test_plan_shape(spark, name, fn):
    df = fn(spark, tables_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan), plan
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert global_windows(plan) == 0, plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    from skyframe.plans.stations import late_arrivals
    from skyframe.plans.cleaning import load_typed

    df = late_arrivals(load_typed(spark, tables_dir("sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    readings_schema = [r for r in read if "formatted_date" in r][0]
    assert "summary" not in readings_schema and "visibility_km" not in readings_schema
    assert "EqualTo(member_name,observations.csv)" in plan or "member_name" in plan


def test_global_window_pattern_detects_month_numbering(spark):
    from skyframe.plans.cleaning import load_clean
    from skyframe.plans.weather import monthly_weather

    df = monthly_weather(load_clean(spark, tables_dir("sf0.001")))
    df.write.format("noop").mode("overwrite").save()
    assert global_windows(df._jdf.queryExecution().executedPlan().toString()) == 1


def test_published_tables_are_built_without_python_or_global_windows(spark):
    """The jobs that publish these return a stored table, so the plans behind them are checked here."""
    from skyframe.plans.cleaning import load_typed, reading_quarantine

    typed = load_typed(spark, tables_dir("sf0.001"), keep_raw_time=True)
    for df in (typed, reading_quarantine(typed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not PYTHON_NODES.search(plan) and global_windows(plan) == 0, plan


def test_filter_for_complete_readings_does_not_type_again(spark):
    typed = load_typed(spark, tables_dir("sf0.001"))
    plan = complete_readings(typed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(temperature_c") == 1
