"""Station neighbourhoods: clusters of nearby stations and a buddy check of
hourly temperatures against neighbours.

Neighbours are distinct stations with known coordinates within 100 km
great-circle distance on a 6371 km sphere, found by a grid join (see
``operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import utc_hour
from ..operators.graph import connected_components
from ..operators.spatial import pairs_within
from ..session import shared_dir
from ..sources import tables
from .cleaning import load_clean

NEIGHBOR_RADIUS_KM = 100.0


def station_neighbors(stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM) -> DataFrame:
    return pairs_within(stations, "station_id", "latitude", "longitude", radius_km)


def station_neighbor_components(stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM) -> DataFrame:
    """Each station's component (smallest member id) and the component's size."""
    edges = station_neighbors(stations, radius_km)
    nodes = stations.select(F.col("station_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component", "inner").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size"
    )


def neighbor_buddy_check(
    clean: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM, threshold_c: float = 10.0
) -> DataFrame:
    """Station-hours whose mean temperature differs by more than ``threshold_c``
    from the unweighted mean of their neighbours' values in the same hour."""
    hourly = clean.groupBy("station_id", utc_hour("formatted_date").alias("hour")).agg(
        F.avg("temperature_c").alias("hourly_c")
    )
    edges = station_neighbors(stations, radius_km).select("a", "b")
    buddy_values = edges.join(
        hourly.select(F.col("station_id").alias("b"), "hour", F.col("hourly_c").alias("_bv")), "b", "inner"
    )
    buddies = buddy_values.groupBy(F.col("a").alias("station_id"), "hour").agg(
        F.avg("_bv").alias("neighbor_mean"), F.count(F.lit(1)).cast("int").alias("neighbors")
    )
    checked = hourly.join(buddies, ["station_id", "hour"], "inner")
    return checked.where(F.abs(F.col("hourly_c") - F.col("neighbor_mean")) > F.lit(threshold_c)).select(
        "station_id", "hour", "hourly_c", "neighbor_mean", "neighbors"
    )


def run_station_neighbor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return station_neighbor_components(tables.load(spark, tables_dir, tables.STATIONS))


def run_neighbor_buddy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbor_buddy_check(load_clean(spark, tables_dir, materialise=True), tables.load(spark, tables_dir, tables.STATIONS))
