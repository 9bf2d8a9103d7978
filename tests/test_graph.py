"""Neighbour graph on made-up stations, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math

from skyframe.plans.neighbors import neighbor_buddy_check, station_neighbor_components

# Made-up stations: a chain A-B-C (neighbours 80 km apart, A-C 160 km), a
# pair across the date line, a polar pair, an isolated station and one
# without coordinates.
STATIONS = [
    (1, 10.0, 20.0), (2, 10.72, 20.0), (3, 11.44, 20.0),
    (4, 0.0, 179.8), (5, 0.0, -179.7),
    (6, 89.6, 0.0), (7, 89.6, 180.0),
    (8, -40.0, -60.0), (9, None, None),
]


def _km(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[2] - a[2])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _stations(spark):
    return spark.createDataFrame(
        [(s, f"WX-{s}", f"name {s}", la, lo, None, 0, False, "plains", dt.date(2020, 1, 1), None) for s, la, lo in STATIONS],
        "station_id bigint, station_code string, name string, latitude double, longitude double, elevation_m double, "
        "utc_offset_minutes int, observes_dst boolean, network string, opened_on date, closed_on date",
    )


def _brute_components():
    parent = {s[0]: s[0] for s in STATIONS}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    known = [s for s in STATIONS if s[1] is not None]
    for a, b in itertools.combinations(known, 2):
        if _km(a, b) <= 100.0:
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    comp = {s[0]: find(s[0]) for s in STATIONS}
    size = {c: sum(1 for v in comp.values() if v == c) for c in comp.values()}
    return {s: (c, size[c]) for s, c in comp.items()}


def test_components_match_brute_force(spark):
    got = {r.station_id: (r.component_id, r.component_size) for r in station_neighbor_components(_stations(spark)).collect()}
    assert got == _brute_components()
    assert got[3] == (1, 3) and got[5] == (4, 2) and got[7] == (6, 2) and got[9] == (9, 1)


def test_buddy_check(spark):
    hour = dt.datetime(2024, 1, 1, 12, 0)
    rows = [(1, hour, 0.0), (2, hour, 0.0), (3, hour, 25.0), (8, hour, 99.0)]
    clean = spark.createDataFrame(rows, "station_id bigint, formatted_date timestamp, temperature_c double")
    got = {r.station_id: (r.hourly_c, r.neighbor_mean, r.neighbors) for r in
           neighbor_buddy_check(clean, _stations(spark)).collect()}
    assert got == {2: (0.0, 12.5, 2), 3: (25.0, 0.0, 1)}


def test_long_chain_is_one_component(spark):
    from skyframe.operators.graph import connected_components

    # A chain of 300 nodes in shuffled id order, a triangle, a lone node and a repeated edge.
    order = [(i * 137) % 300 for i in range(300)]
    edges = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1002), (1002, 1000), (1000, 1001)]
    nodes = [(i,) for i in range(300)] + [(1000,), (1001,), (1002,), (5000,)]
    got = connected_components(
        spark.createDataFrame(nodes, "node bigint"), spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000, 1002: 1000, 5000: 5000,
    }
