"""Reference SQL (DuckDB dialect) for what deliveries did to the tables: each run and each archive computed anew."""

from .cleaning_sql import _CONTENT, TYPED_WITH_RAW_TIME_SQL

_COMPLETE = """formatted_date IS NOT NULL AND temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
  AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL"""

MONTHLY_RUN_HISTORY_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL}),
first AS (SELECT {_CONTENT}, min(CAST(ingested_at AS DATE)) AS arrived, date_trunc('month', formatted_date)::DATE AS month
          FROM typed WHERE {_COMPLETE} GROUP BY ALL),
runs AS (SELECT DISTINCT arrived AS run_day, month FROM first),
seen AS (SELECT run_day, f.* FROM runs r JOIN first f ON f.month = r.month AND f.arrived <= r.run_day),
types AS (SELECT run_day, month, precip_type, count(*) AS n FROM seen WHERE precip_type IS NOT NULL GROUP BY ALL),
modes AS (SELECT run_day, month, precip_type FROM types
          QUALIFY row_number() OVER (PARTITION BY run_day, month ORDER BY n DESC, precip_type) = 1)
SELECT s.run_day, s.month, count(*) AS reading_count, avg(temperature_c) AS avg_temperature_c,
       avg(apparent_temperature_c) AS avg_apparent_temperature_c, avg(humidity) AS avg_humidity,
       avg(visibility_km) AS avg_visibility_km, avg(pressure_millibars) AS avg_pressure_millibars,
       any_value(m.precip_type) AS mode_precip_type
FROM seen s LEFT JOIN modes m ON m.run_day = s.run_day AND m.month = s.month GROUP BY 1, 2
"""

ARCHIVE_DAY_INFLUENCE_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL}),
r AS (SELECT {_CONTENT}, CAST(formatted_date AS DATE) AS day,
             CASE WHEN count(DISTINCT file_id) = 1 THEN min(file_id) END AS owner
      FROM typed WHERE {_COMPLETE} GROUP BY ALL),
pairs AS (SELECT owner AS file_id, day, count(*) AS sole_readings FROM r WHERE owner IS NOT NULL GROUP BY 1, 2)
SELECT p.file_id, p.day, any_value(sole_readings) AS sole_readings, count(*) AS day_readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind_speed_kmh,
       avg(temperature_c) FILTER (owner IS DISTINCT FROM p.file_id) AS temperature_without_c,
       avg(humidity) FILTER (owner IS DISTINCT FROM p.file_id) AS humidity_without,
       avg(wind_speed_kmh) FILTER (owner IS DISTINCT FROM p.file_id) AS wind_without_kmh
FROM pairs p JOIN r ON r.day = p.day GROUP BY 1, 2
"""
