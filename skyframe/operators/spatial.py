"""Distance joins between points on the sphere, without a cross join.

Points are mapped to Earth-centred 3-D coordinates and bucketed into cubes whose
edge is the search radius. Two points within the radius (great-circle distance
is never shorter than the chord) lie in the same or adjacent cubes, so each
point probes its 27 neighbouring cubes by an equi-join on the cube key, and the
exact haversine distance filters the candidates. The candidate count is bounded
by the local point density, not by the number of points; there are no pole or
date-line special cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cube(points: DataFrame, lat: str, lon: str, size_km: float) -> DataFrame:
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lam)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lam)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(phi)
    return points.select(
        "*",
        F.floor(x / size_km).alias("_cx"),
        F.floor(y / size_km).alias("_cy"),
        F.floor(z / size_km).alias("_cz"),
    )


def pairs_within(points: DataFrame, key: str, lat: str, lon: str, radius_km: float) -> DataFrame:
    """(a, b, distance_km) for every ordered pair of distinct points within ``radius_km``.

    Points with an unknown coordinate take part in no pair.
    """
    known = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon)
    cubed = _cube(known, lat, lon, radius_km)
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy), F.lit(dz)) for dx, dy, dz in _OFFSETS])
    probes = cubed.select(
        F.col(key).alias("a"),
        F.col(lat).alias("_alat"),
        F.col(lon).alias("_alon"),
        F.explode(offsets).alias("_o"),
        "_cx",
        "_cy",
        "_cz",
    ).select(
        "a",
        "_alat",
        "_alon",
        (F.col("_cx") + F.col("_o")[0]).alias("_cx"),
        (F.col("_cy") + F.col("_o")[1]).alias("_cy"),
        (F.col("_cz") + F.col("_o")[2]).alias("_cz"),
    )
    targets = cubed.select(F.col(key).alias("b"), F.col(lat).alias("_blat"), F.col(lon).alias("_blon"), "_cx", "_cy", "_cz")
    cand = probes.join(targets, ["_cx", "_cy", "_cz"], "inner").where(F.col("a") != F.col("b"))
    dist = great_circle_km("_alat", "_alon", "_blat", "_blon")
    return cand.select("a", "b", dist.alias("distance_km")).where(F.col("distance_km") <= F.lit(radius_km))
