"""Approximate and robust summaries, checked against brute force on the clean set."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import tables_dir
from skyframe.plans import summaries
from skyframe.plans.cleaning import load_clean
from skyframe.plans.stations import normalised_condition
from skyframe.plans.summaries import (
    approx_daily_distinct_instants,
    approx_station_quantiles,
    condition_heavy_hitters,
    sigma_clipped_monthly_means,
)


@pytest.fixture(scope="module")
def clean_pair(spark):
    clean = load_clean(spark, tables_dir("sf0.01"))
    pdf = clean.toPandas()
    pdf["month"] = pdf.formatted_date.dt.to_period("M").dt.to_timestamp()
    return clean, pdf


def test_quantiles_within_rank_error(spark, clean_pair):
    clean, pdf = clean_pair
    q = approx_station_quantiles(clean).toPandas()
    q["month"] = pd.to_datetime(q["month"])
    q = q.set_index(["station_id", "month"])
    for (st, m), g in pdf.groupby(["station_id", "month"]):
        row = q.loc[(st, m)]
        n = len(g)
        assert row.readings == n
        for col, pre in [("temperature_c", "temp"), ("wind_speed_kmh", "wind")]:
            vals = np.sort(g[col].values)
            for qq in (0.5, 0.9, 0.99):
                est = row[f"{pre}_p{int(qq * 100)}"]
                lo = max(1, int(np.floor((qq - 0.01) * n)))
                hi = min(n, int(np.ceil((qq + 0.01) * n)))
                ranks = np.where(vals == est)[0] + 1
                assert ((ranks >= lo) & (ranks <= hi)).any(), (st, m, col, qq)


def test_distinct_instants_within_five_percent(spark, clean_pair):
    clean, pdf = clean_pair
    est = approx_daily_distinct_instants(clean).toPandas()
    exact = pdf.groupby(pdf.formatted_date.dt.date).apply(lambda g: len(set(zip(g.station_id, g.formatted_date))))
    for r in est.itertuples():
        assert abs(r.distinct_instants - exact[r.day]) <= 0.05 * exact[r.day]
        assert r.distinct_instants <= r.readings


def test_heavy_hitters_bounds(spark, clean_pair):
    clean, _ = clean_pair
    conds = clean.select("formatted_date", normalised_condition("summary").alias("c")).toPandas()
    conds = conds[conds.c.notna() & (conds.c != "")]
    conds["month"] = conds.formatted_date.dt.to_period("M").dt.to_timestamp()
    got = condition_heavy_hitters(clean).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    listed = {(r.month, r.condition): r.est_readings for r in got.itertuples()}
    for m, g in conds.groupby("month"):
        n = len(g)
        for c, k in g.c.value_counts().items():
            if k >= 0.05 * n:
                assert (m, c) in listed
            if k < 0.04 * n:
                assert (m, c) not in listed
            if (m, c) in listed:
                assert abs(listed[(m, c)] - k) <= 0.005 * n


def test_sigma_clipping_matches_brute_force(spark, clean_pair):
    clean, pdf = clean_pair
    got = sigma_clipped_monthly_means(clean).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    got = got.set_index(["station_id", "month"])
    assert got.removed.sum() > 0
    for (st, m), g in pdf.groupby(["station_id", "month"]):
        v = g.temperature_c.values.copy()
        while True:
            mean, std = v.mean(), v.std()
            keep = np.abs(v - mean) <= 3 * std
            if keep.all():
                break
            v = v[keep]
        row = got.loc[(st, m)]
        assert (row.kept, row.removed) == (len(v), len(g) - len(v))
        assert row.mean_c == pytest.approx(v.mean(), rel=1e-9, abs=1e-9)
        assert row.std_c == pytest.approx(v.std(), rel=1e-9, abs=1e-9)


def test_clipping_goes_on_only_where_values_were_removed(spark, monkeypatch):
    rows = [(s, dt.datetime(2024, 1, 1, n % 24), float(n % 10)) for s in range(5) for n in range(100)]
    rows += [(0, dt.datetime(2024, 1, 2), 1000.0), (0, dt.datetime(2024, 1, 2), 50.0)]
    clean, passes = spark.createDataFrame(rows, "station_id bigint, formatted_date timestamp, temperature_c double"), []
    write = summaries.shared
    monkeypatch.setattr(summaries, "shared", lambda df: passes.append(write(df)) or passes[-1])
    got = {r.station_id: (r.kept, r.removed, r.mean_c) for r in summaries.sigma_clipped_monthly_means(clean).collect()}
    assert got == {0: (100, 2, 4.5)} | {s: (100, 0, 4.5) for s in range(1, 5)}
    assert [p.count() for p in passes] == [52, 11, 10]
