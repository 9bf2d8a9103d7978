"""Reference SQL (DuckDB dialect) for the daily/monthly weather queries."""

from .cleaning_sql import CLEAN_CTE, TYPED_WITH_RAW_TIME_SQL, _CONTENT

# Wind classes as a CASE over m/s (bounds cast to DOUBLE so division matches).
WIND_CASE_SQL = """
CASE
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 1.5::DOUBLE THEN 'Calm'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 3.3::DOUBLE THEN 'Light Air'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 5.4::DOUBLE THEN 'Light Breeze'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 7.9::DOUBLE THEN 'Gentle Breeze'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 10.7::DOUBLE THEN 'Moderate Breeze'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 13.8::DOUBLE THEN 'Fresh Breeze'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 17.1::DOUBLE THEN 'Strong Breeze'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 20.7::DOUBLE THEN 'Near Gale'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 24.4::DOUBLE THEN 'Gale'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 28.4::DOUBLE THEN 'Strong Gale'
  WHEN coalesce({w}, 0)::DOUBLE / 3.6::DOUBLE <= 32.6::DOUBLE THEN 'Storm'
  ELSE 'Violent Storm'
END
"""

DAILY_MEANS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(formatted_date AS DATE) AS day, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM clean GROUP BY 1
"""

DAILY_MEANS_FILLED_SQL = f"""
WITH {CLEAN_CTE},
d AS (
  SELECT CAST(formatted_date AS DATE) AS day, count(*) AS readings,
         avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
         avg(wind_speed_kmh) AS avg_wind_speed_kmh
  FROM clean GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
  FROM d
)
SELECT cal.day, coalesce(d.readings, 0) AS readings, d.avg_temperature_c, d.avg_humidity, d.avg_wind_speed_kmh
FROM cal LEFT JOIN d USING (day)
"""

MONTHLY_WEATHER_SQL = f"""
WITH {CLEAN_CTE},
counts AS (
  SELECT date_trunc('month', formatted_date)::DATE AS month, precip_type, count(*) AS n
  FROM clean WHERE precip_type IS NOT NULL GROUP BY 1, 2
),
modes AS (
  SELECT month, precip_type AS mode_precip_type FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, precip_type ASC) AS rk FROM counts
  ) WHERE rk = 1
),
m AS (
  SELECT date_trunc('month', formatted_date)::DATE AS month,
         avg(temperature_c) AS avg_temperature_c, avg(apparent_temperature_c) AS avg_apparent_temperature_c,
         avg(humidity) AS avg_humidity, avg(visibility_km) AS avg_visibility_km,
         avg(pressure_millibars) AS avg_pressure_millibars
  FROM clean GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY m.month) AS BIGINT) AS id, m.month, avg_temperature_c,
       avg_apparent_temperature_c, avg_humidity, avg_visibility_km, avg_pressure_millibars, mode_precip_type
FROM m LEFT JOIN modes USING (month)
"""

STATION_MONTHLY_WEATHER_SQL = f"""
WITH {CLEAN_CTE},
counts AS (
  SELECT station_id, date_trunc('month', formatted_date)::DATE AS month, precip_type, count(*) AS n
  FROM clean WHERE precip_type IS NOT NULL GROUP BY 1, 2, 3
),
modes AS (
  SELECT station_id, month, precip_type AS mode_precip_type FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, month ORDER BY n DESC, precip_type ASC) AS rk
    FROM counts
  ) WHERE rk = 1
),
m AS (
  SELECT station_id, date_trunc('month', formatted_date)::DATE AS month, count(*) AS reading_count,
         avg(temperature_c) AS avg_temperature_c, avg(apparent_temperature_c) AS avg_apparent_temperature_c,
         avg(humidity) AS avg_humidity, avg(visibility_km) AS avg_visibility_km,
         avg(pressure_millibars) AS avg_pressure_millibars
  FROM clean GROUP BY 1, 2
)
SELECT m.station_id, m.month,
       CAST(row_number() OVER (PARTITION BY m.station_id ORDER BY m.month) AS BIGINT) AS id,
       reading_count, avg_temperature_c, avg_apparent_temperature_c, avg_humidity, avg_visibility_km,
       avg_pressure_millibars, mode_precip_type
FROM m LEFT JOIN modes USING (station_id, month)
"""

MONTHLY_PRECIP_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
counts AS (
  SELECT date_trunc('month', formatted_date)::DATE AS month, precip_type, count(*) AS readings
  FROM clean GROUP BY 1, 2
)
SELECT month, precip_type, readings,
       precip_type IS NOT NULL AND row_number() OVER (
         PARTITION BY month ORDER BY precip_type IS NULL, readings DESC, precip_type ASC) = 1 AS is_mode
FROM counts
"""

MONTHLY_PRECIP_PIVOT_SQL = f"""
WITH {CLEAN_CTE}
SELECT date_trunc('month', formatted_date)::DATE AS month,
       count(*) FILTER (WHERE precip_type = 'rain') AS rain,
       count(*) FILTER (WHERE precip_type = 'snow') AS snow,
       count(*) FILTER (WHERE precip_type IS NULL) AS none,
       count(*) FILTER (WHERE precip_type NOT IN ('rain', 'snow')) AS other,
       count(*) AS total
FROM clean GROUP BY 1
"""

# Clean readings with the ingest time of their first copy, for source order.
_CLEAN_POS_CTE = f"""
typed AS ({TYPED_WITH_RAW_TIME_SQL}),
clean_pos AS (
  SELECT {_CONTENT},
         min([epoch_us(ingested_at), file_id, line_no]) AS pos
  FROM typed
  WHERE formatted_date IS NOT NULL AND temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
    AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL
  GROUP BY ALL
)
"""

DAILY_WEATHER_SQL = f"""
WITH {_CLEAN_POS_CTE},
means AS (
  SELECT CAST(formatted_date AS DATE) AS day, avg(temperature_c) AS avg_temperature_c,
         avg(humidity) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind_speed_kmh
  FROM clean_pos GROUP BY 1
),
d AS (
  SELECT c.*, m.avg_temperature_c, m.avg_humidity, m.avg_wind_speed_kmh
  FROM clean_pos c JOIN means m ON c.formatted_date = CAST(m.day AS TIMESTAMP)
  WHERE c.station_id IS NOT NULL AND c.summary IS NOT NULL AND c.precip_type IS NOT NULL
    AND c.wind_bearing_deg IS NOT NULL AND c.visibility_km IS NOT NULL AND c.pressure_millibars IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS id, formatted_date, precip_type AS "precip type",
       temperature_c, apparent_temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars,
       {WIND_CASE_SQL.format(w="avg_wind_speed_kmh")} AS wind_strength,
       avg_temperature_c, avg_humidity, avg_wind_speed_kmh
FROM d
"""


def _outside(c: str, lo: float, hi: float) -> str:
    return f"NOT coalesce({c} BETWEEN {lo} AND {hi} AND NOT isnan({c}), false)"


def _missing(*cs: str) -> str:
    return " OR ".join(f"({c} IS NULL OR isnan({c}))" for c in cs)


WEATHER_VALIDATION_REPORT_SQL = f"""
WITH daily AS ({DAILY_WEATHER_SQL}),
monthly AS ({MONTHLY_WEATHER_SQL})
SELECT 'V1' AS rule, count(*) FILTER (WHERE {_missing("avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh")})
       AS violations, 'Missing values in daily data!' AS message FROM daily
UNION ALL SELECT 'V2', count(*) FILTER (WHERE {_outside("avg_temperature_c", -50, 50)}),
       'Temperature out of range!' FROM daily
UNION ALL SELECT 'V3', count(*) FILTER (WHERE {_outside("avg_humidity", 0, 1)}), 'Humidity out of range!' FROM daily
UNION ALL SELECT 'V4', count(*) FILTER (WHERE avg_wind_speed_kmh < 0), 'Negative wind speed!' FROM daily
UNION ALL SELECT 'V5', count(*) FILTER (WHERE {_missing("avg_temperature_c", "avg_apparent_temperature_c",
       "avg_humidity")}), 'Missing values in monthly data!' FROM monthly
UNION ALL SELECT 'V6', count(*) FILTER (WHERE {_outside("avg_temperature_c", -50, 50)}),
       'Temperature out of range!' FROM monthly
UNION ALL SELECT 'V7', count(*) FILTER (WHERE {_outside("avg_apparent_temperature_c", -50, 50)}),
       'Monthly apparent temperature out of range!' FROM monthly
UNION ALL SELECT 'V8', count(*) FILTER (WHERE {_outside("avg_humidity", 0, 1)}), 'Humidity out of range!' FROM monthly
"""

WEATHER_REFRESH_RUN_SQL = f"""
WITH report AS ({WEATHER_VALIDATION_REPORT_SQL}),
gate AS (SELECT coalesce(sum(violations), 0) = 0 AS ok FROM report)
SELECT 'daily_weather' AS table_name, (SELECT count(*) FROM ({DAILY_WEATHER_SQL})) AS rows, gate.ok AS published
FROM gate
UNION ALL
SELECT 'monthly_weather', (SELECT count(*) FROM ({MONTHLY_WEATHER_SQL})), gate.ok FROM gate
"""

STATION_VALIDATION_REPORT_SQL = f"""
WITH {_CLEAN_POS_CTE},
means AS (
  SELECT station_id, CAST(formatted_date AS DATE) AS day, avg(temperature_c) AS avg_temperature_c,
         avg(humidity) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind_speed_kmh
  FROM clean_pos GROUP BY 1, 2
),
daily AS (
  SELECT c.station_id, m.avg_temperature_c, m.avg_humidity, m.avg_wind_speed_kmh
  FROM clean_pos c JOIN means m ON c.station_id = m.station_id AND c.formatted_date = CAST(m.day AS TIMESTAMP)
  WHERE c.summary IS NOT NULL AND c.precip_type IS NOT NULL
    AND c.wind_bearing_deg IS NOT NULL AND c.visibility_km IS NOT NULL AND c.pressure_millibars IS NOT NULL
),
monthly AS (
  SELECT station_id, avg(temperature_c) AS avg_temperature_c, avg(apparent_temperature_c) AS avg_apparent_temperature_c,
         avg(humidity) AS avg_humidity
  FROM clean_pos GROUP BY station_id, date_trunc('month', formatted_date)
),
report AS (
  SELECT station_id, 'V1' AS rule, count(*) FILTER (WHERE {_missing("avg_temperature_c", "avg_humidity",
         "avg_wind_speed_kmh")}) AS violations, 'Missing values in daily data!' AS message FROM daily GROUP BY 1
  UNION ALL SELECT station_id, 'V2', count(*) FILTER (WHERE {_outside("avg_temperature_c", -50, 50)}),
         'Temperature out of range!' FROM daily GROUP BY 1
  UNION ALL SELECT station_id, 'V3', count(*) FILTER (WHERE {_outside("avg_humidity", 0, 1)}),
         'Humidity out of range!' FROM daily GROUP BY 1
  UNION ALL SELECT station_id, 'V4', count(*) FILTER (WHERE avg_wind_speed_kmh < 0), 'Negative wind speed!'
         FROM daily GROUP BY 1
  UNION ALL SELECT station_id, 'V5', count(*) FILTER (WHERE {_missing("avg_temperature_c",
         "avg_apparent_temperature_c", "avg_humidity")}), 'Missing values in monthly data!' FROM monthly GROUP BY 1
  UNION ALL SELECT station_id, 'V6', count(*) FILTER (WHERE {_outside("avg_temperature_c", -50, 50)}),
         'Temperature out of range!' FROM monthly GROUP BY 1
  UNION ALL SELECT station_id, 'V7', count(*) FILTER (WHERE {_outside("avg_apparent_temperature_c", -50, 50)}),
         'Monthly apparent temperature out of range!' FROM monthly GROUP BY 1
  UNION ALL SELECT station_id, 'V8', count(*) FILTER (WHERE {_outside("avg_humidity", 0, 1)}),
         'Humidity out of range!' FROM monthly GROUP BY 1
)
SELECT station_id, rule, violations, message FROM report WHERE violations > 0
"""

DAILY_OUTLIERS_SQL = f"""
WITH daily AS ({DAILY_WEATHER_SQL})
SELECT 'D1' AS rule, id, formatted_date, avg_temperature_c AS value FROM daily
  WHERE {_outside("avg_temperature_c", -30, 45)}
UNION ALL SELECT 'D2', id, formatted_date, avg_humidity FROM daily WHERE {_outside("avg_humidity", 0, 1)}
UNION ALL SELECT 'D3', id, formatted_date, avg_wind_speed_kmh FROM daily WHERE avg_wind_speed_kmh > 150
"""

MONTHLY_OUTLIERS_SQL = f"""
WITH monthly AS ({MONTHLY_WEATHER_SQL})
SELECT 'D4' AS rule, id, month, avg_temperature_c AS value FROM monthly
  WHERE {_outside("avg_temperature_c", -30, 45)}
UNION ALL SELECT 'D5', id, month, avg_apparent_temperature_c FROM monthly
  WHERE {_outside("avg_apparent_temperature_c", -30, 45)}
UNION ALL SELECT 'D6', id, month, avg_humidity FROM monthly WHERE {_outside("avg_humidity", 0, 1)}
"""

READING_WIND_CLASS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT file_id, line_no, wind_speed_kmh, {WIND_CASE_SQL.format(w="wind_speed_kmh")} AS wind_strength FROM typed
"""

READING_RANGE_FLAGS_SQL = f"""
WITH {CLEAN_CTE},
f AS (
  SELECT src_file_id, src_line_no, station_id, formatted_date,
         list_filter([
           CASE WHEN {_outside("temperature_c", -50, 50)} THEN 'T' END,
           CASE WHEN {_outside("apparent_temperature_c", -50, 50)} THEN 'A' END,
           CASE WHEN {_outside("humidity", 0, 1)} THEN 'H' END,
           CASE WHEN wind_speed_kmh < 0 THEN 'W' END], lambda x: x IS NOT NULL) AS rules
  FROM clean
)
SELECT * FROM f WHERE len(rules) > 0
"""
