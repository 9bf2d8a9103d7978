"""Reference SQL (DuckDB dialect) for the station-neighbourhood queries."""

from .cleaning_sql import CLEAN_CTE

_HAVERSINE = """
2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))
"""

_EDGES = f"""
edges AS (
  SELECT a.station_id AS a, b.station_id AS b
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
    AND {_HAVERSINE} <= 100.0
)
"""

STATION_NEIGHBOR_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
reach(s, t) AS (
  SELECT station_id, station_id FROM stations
  UNION
  SELECT reach.s, edges.b FROM reach JOIN edges ON reach.t = edges.a
)
SELECT s AS station_id, min(t) AS component_id, count(*) AS component_size FROM reach GROUP BY s
"""

NEIGHBOR_BUDDY_CHECK_SQL = f"""
WITH {CLEAN_CTE}, {_EDGES},
hourly AS (
  SELECT station_id, date_trunc('hour', formatted_date) AS hour, avg(temperature_c) AS hourly_c
  FROM clean GROUP BY 1, 2
),
nb AS (
  SELECT e.a AS station_id, h.hour, avg(h.hourly_c) AS neighbor_mean, CAST(count(*) AS INTEGER) AS neighbors
  FROM edges e JOIN hourly h ON h.station_id = e.b GROUP BY 1, 2
)
SELECT h.station_id, h.hour, h.hourly_c, nb.neighbor_mean, nb.neighbors
FROM hourly h JOIN nb USING (station_id, hour)
WHERE abs(h.hourly_c - nb.neighbor_mean) > 10
"""
