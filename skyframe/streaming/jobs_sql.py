"""Reference SQL (DuckDB dialect): what each streaming job's final table holds
once the whole stream has been processed."""

from ..plans.cleaning_sql import CLEAN_CTE, TYPED_READINGS_SQL, TYPED_WITH_RAW_TIME_SQL, _CONTENT

STREAM_INGEST_RESTART_SQL = TYPED_READINGS_SQL

STREAM_DEDUP_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT {_CONTENT},
       min([epoch_us(ingested_at), file_id, line_no])[2] AS first_file_id,
       min([epoch_us(ingested_at), file_id, line_no])[3] AS first_line_no,
       make_timestamp(min([epoch_us(ingested_at), file_id, line_no])[1]) AS first_ingested_at
FROM typed GROUP BY ALL
"""

STREAM_HOURLY_MEANS_SQL = f"""
WITH {CLEAN_CTE}
SELECT station_id, date_trunc('hour', formatted_date) AS window_start,
       date_trunc('hour', formatted_date) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM clean GROUP BY 1, 2, 3
"""

STREAM_SLIDING_24H_SQL = f"""
WITH {CLEAN_CTE},
w AS (
  SELECT c.*, unnest(generate_series(date_trunc('hour', formatted_date) - INTERVAL 23 HOUR,
                                     date_trunc('hour', formatted_date), INTERVAL 1 HOUR)) AS window_start
  FROM clean c
)
SELECT station_id, window_start, count(*) AS readings, avg(temperature_c) AS avg_temperature_c,
       max(wind_speed_kmh) AS max_wind_speed_kmh
FROM w GROUP BY 1, 2
"""

STREAM_LATE_QUARANTINE_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT file_id, line_no, station_id, formatted_date, ingested_at,
       (epoch_us(ingested_at) - epoch_us(formatted_date)) / 3600000000.0 AS delay_hours,
       CASE WHEN formatted_date IS NULL THEN 'invalid'
            WHEN (epoch_us(ingested_at) - epoch_us(formatted_date)) / 3600000000.0 > 48 THEN 'late'
            ELSE 'main' END AS route
FROM typed
"""

STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {CLEAN_CTE},
a AS (
  SELECT *, CASE
      WHEN wind_speed_kmh > 100 AND NOT coalesce(temperature_c BETWEEN -50 AND 50, false) THEN 'both'
      WHEN wind_speed_kmh > 100 THEN 'wind'
      WHEN NOT coalesce(temperature_c BETWEEN -50 AND 50, false) THEN 'temperature' END AS alert
  FROM clean
)
SELECT src_file_id, src_line_no, station_id, formatted_date, alert, temperature_c, wind_speed_kmh
FROM a WHERE alert IS NOT NULL
"""

STREAM_PRECIP_SESSIONS_SQL = f"""
WITH {CLEAN_CTE},
wet AS (SELECT station_id, formatted_date AS t FROM clean WHERE precip_type IS NOT NULL),
l AS (SELECT *, lag(t) OVER (PARTITION BY station_id ORDER BY t) AS pt FROM wet),
g AS (
  SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > INTERVAL 3 HOUR THEN 1 ELSE 0 END)
         OVER (PARTITION BY station_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS grp
  FROM l
)
SELECT station_id, min(t) AS session_start, max(t) AS session_end, count(*) AS wet_rows
FROM g GROUP BY station_id, grp
"""
