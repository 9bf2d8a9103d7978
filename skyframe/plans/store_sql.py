"""Reference SQL (DuckDB dialect) for the station-month store queries."""

from .weather_sql import STATION_MONTHLY_WEATHER_SQL


def _close(c: str) -> str:
    return (
        f"((f.{c} IS NULL AND s.{c} IS NULL) OR "
        f"(abs(f.{c} - s.{c}) <= 1e-9 * greatest(abs(f.{c}), abs(s.{c}))))"
    )


_MEANS = ["avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity", "avg_visibility_km", "avg_pressure_millibars"]

STORE_CHANGE_PREVIEW_SQL = f"""
WITH f AS ({STATION_MONTHLY_WEATHER_SQL}),
s AS (SELECT * FROM station_month_store)
SELECT coalesce(f.station_id, s.station_id) AS station_id, coalesce(f.month, s.month) AS month,
       CASE WHEN s.station_id IS NULL THEN 'insert'
            WHEN f.station_id IS NULL THEN 'store_only'
            WHEN f.reading_count = s.reading_count
             AND f.mode_precip_type IS NOT DISTINCT FROM s.mode_precip_type
             AND {" AND ".join(_close(c) for c in _MEANS)} THEN 'same'
            ELSE 'update' END AS change,
       f.reading_count AS fresh_count, s.reading_count AS stored_count,
       f.avg_temperature_c - s.avg_temperature_c AS temp_delta
FROM f FULL OUTER JOIN s ON f.station_id = s.station_id AND f.month = s.month
"""
