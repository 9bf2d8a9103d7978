"""Every query with a reference SQL statement returns exactly what the SQL says.

Pairs are found by convention: ``run_<name>`` in a plan module and
``<NAME>_SQL`` in its sibling ``*_sql`` module.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import check_against_sql, tables_dir

MODULES = [
    ("skyframe.plans.cleaning", "skyframe.plans.cleaning_sql"),
    ("skyframe.plans.weather", "skyframe.plans.weather_sql"),
    ("skyframe.plans.stations", "skyframe.plans.stations_sql"),
    ("skyframe.plans.series", "skyframe.plans.series_sql"),
    ("skyframe.plans.neighbors", "skyframe.plans.neighbors_sql"),
    ("skyframe.plans.imports", "skyframe.plans.imports_sql"),
    ("skyframe.plans.deliveries", "skyframe.plans.deliveries_sql"),
    ("skyframe.plans.sensors", "skyframe.plans.sensors_sql"),
    ("skyframe.plans.store", "skyframe.plans.store_sql"),
    ("skyframe.streaming.runs", "skyframe.streaming.jobs_sql"),
]


def _pairs():
    out = []
    for plan_name, sql_name in MODULES:
        plan, sql = importlib.import_module(plan_name), importlib.import_module(sql_name)
        for attr in sorted(dir(sql)):
            if attr.startswith("_") or not attr.endswith("_SQL"):
                continue
            fn = getattr(plan, f"run_{attr[:-4].lower()}", None)
            if fn is not None:
                out.append((attr[:-4].lower(), fn, getattr(sql, attr)))
    return out


PAIRS = _pairs()


def test_every_pair_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, name, fn, sql):
    folder = tables_dir("sf0.001")
    check_against_sql(fn(spark, folder), sql, folder)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_on_odd_rows(spark, name, fn, sql):
    folder = tables_dir("odd")
    check_against_sql(fn(spark, folder), sql, folder)
