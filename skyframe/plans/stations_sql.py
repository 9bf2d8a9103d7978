"""Reference SQL (DuckDB dialect) for the per-station analytics."""

from .cleaning_sql import CLEAN_CTE, TIME_FORM_SQL, TYPED_WITH_RAW_TIME_SQL
from .weather_sql import WIND_CASE_SQL

_DAILY = """
daily AS (
  SELECT station_id, CAST(formatted_date AS DATE) AS day, avg(temperature_c) AS daily_mean_c
  FROM clean GROUP BY 1, 2
)
"""

MONTHLY_EXTREMES_SQL = f"""
WITH {CLEAN_CTE},
g AS (
  SELECT station_id, date_trunc('month', formatted_date)::DATE AS month,
         max(temperature_c) AS max_temperature_c, min(temperature_c) AS min_temperature_c
  FROM clean GROUP BY 1, 2
)
SELECT g.station_id, g.month, g.max_temperature_c,
       (SELECT min(c.formatted_date) FROM clean c WHERE c.station_id = g.station_id
          AND date_trunc('month', c.formatted_date)::DATE = g.month AND c.temperature_c = g.max_temperature_c) AS max_at,
       g.min_temperature_c,
       (SELECT min(c.formatted_date) FROM clean c WHERE c.station_id = g.station_id
          AND date_trunc('month', c.formatted_date)::DATE = g.month AND c.temperature_c = g.min_temperature_c) AS min_at
FROM g
"""

WINDIEST_STATION_DAYS_SQL = f"""
WITH {CLEAN_CTE},
d AS (
  SELECT station_id, CAST(formatted_date AS DATE) AS day, avg(wind_speed_kmh) AS avg_wind_speed_kmh,
         count(*) AS readings
  FROM clean GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY avg_wind_speed_kmh DESC, station_id, day) AS INTEGER) AS rank,
       station_id, day, avg_wind_speed_kmh, readings
FROM d ORDER BY avg_wind_speed_kmh DESC, station_id, day LIMIT 10
"""

WIND_CLASS_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT station_id, date_trunc('month', formatted_date)::DATE AS month,
       {WIND_CASE_SQL.format(w="wind_speed_kmh")} AS wind_strength, count(*) AS readings
FROM clean GROUP BY 1, 2, 3
"""

NETWORK_MONTH_ROLLUP_SQL = f"""
WITH {CLEAN_CTE},
j AS (
  SELECT c.*, s.network, date_trunc('month', c.formatted_date)::DATE AS month
  FROM clean c JOIN stations s USING (station_id)
)
SELECT 'network_month' AS level, network, month, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(temperature_c) AS avg_temperature_c FROM j GROUP BY network, month
UNION ALL
SELECT 'network', network, NULL, count(*), count(DISTINCT station_id), avg(temperature_c) FROM j GROUP BY network
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT station_id), avg(temperature_c) FROM j
"""

ROLLING_7DAY_TEMPERATURE_SQL = f"""
WITH {CLEAN_CTE}, {_DAILY}
SELECT a.station_id, a.day, a.daily_mean_c, avg(b.daily_mean_c) AS avg_7d,
       CAST(count(*) AS INTEGER) AS days_in_window
FROM daily a JOIN daily b ON a.station_id = b.station_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.station_id, a.day, a.daily_mean_c
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {CLEAN_CTE}, {_DAILY}
SELECT station_id, day, daily_mean_c,
       lag(day) OVER (PARTITION BY station_id ORDER BY day) AS prev_day,
       daily_mean_c - lag(daily_mean_c) OVER (PARTITION BY station_id ORDER BY day) AS change_c
FROM daily
"""

CLIMATE_NORMALS_SQL = f"""
WITH {CLEAN_CTE},
m AS (
  SELECT station_id, date_trunc('month', formatted_date)::DATE AS month, avg(temperature_c) AS mm
  FROM clean GROUP BY 1, 2
)
SELECT station_id, CAST(month(month) AS INTEGER) AS month_of_year, avg(mm) AS normal_c,
       CAST(count(*) AS INTEGER) AS years
FROM m GROUP BY 1, 2
"""

DAILY_ANOMALY_SQL = f"""
WITH {CLEAN_CTE}, {_DAILY},
m AS (
  SELECT station_id, date_trunc('month', formatted_date)::DATE AS month, avg(temperature_c) AS mm
  FROM clean GROUP BY 1, 2
),
n AS (SELECT station_id, month(month) AS moy, avg(mm) AS normal_c FROM m GROUP BY 1, 2)
SELECT d.station_id, d.day, d.daily_mean_c, n.normal_c, d.daily_mean_c - n.normal_c AS anomaly_c
FROM daily d JOIN n ON d.station_id = n.station_id AND month(d.day) = n.moy
"""

FROST_HEAT_DAYS_SQL = f"""
WITH {CLEAN_CTE},
d AS (
  SELECT station_id, CAST(formatted_date AS DATE) AS day, min(temperature_c) AS tmin, max(temperature_c) AS tmax
  FROM clean GROUP BY 1, 2
)
SELECT station_id, date_trunc('month', day)::DATE AS month, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE tmin < 0) AS INTEGER) AS frost_days,
       CAST(count(*) FILTER (WHERE tmax > 30) AS INTEGER) AS hot_days
FROM d GROUP BY 1, 2
"""

STATION_DAY_COVERAGE_SQL = f"""
WITH {CLEAN_CTE}
SELECT station_id, CAST(formatted_date AS DATE) AS day, count(*) AS readings,
       count(DISTINCT formatted_date) AS instants,
       CAST(count(DISTINCT hour(formatted_date)) AS INTEGER) AS hours_covered,
       min(formatted_date) AS first_time, max(formatted_date) AS last_time
FROM clean GROUP BY 1, 2
"""

STATION_GAP_RUNS_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT DISTINCT station_id, CAST(formatted_date AS DATE) AS day FROM clean),
n AS (SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS nxt FROM d)
SELECT station_id, CAST(day + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - day - 1 AS INTEGER) AS days
FROM n WHERE nxt - day > 1
"""

STATION_PERIOD_CHECK_SQL = f"""
WITH {CLEAN_CTE},
p AS (
  SELECT c.station_id, c.formatted_date,
         CASE WHEN s.station_id IS NULL THEN 'unknown_station'
              WHEN CAST(c.formatted_date AS DATE) < s.opened_on THEN 'before_open'
              WHEN s.closed_on IS NOT NULL AND CAST(c.formatted_date AS DATE) > s.closed_on THEN 'after_close'
         END AS problem
  FROM clean c LEFT JOIN stations s USING (station_id)
)
SELECT station_id, problem, count(*) AS readings, min(formatted_date) AS first_time, max(formatted_date) AS last_time
FROM p WHERE problem IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT station_id, date_trunc('month', formatted_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(formatted_date) > 48 * 3600000000) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(formatted_date)) / 3600000000.0) AS max_delay_hours
FROM typed WHERE formatted_date IS NOT NULL GROUP BY 1, 2
"""

MANIFEST_RECONCILIATION_SQL = """
WITH r AS (
  SELECT file_id, count(*) AS ingested_rows, count(DISTINCT line_no) AS distinct_lines
  FROM weather_readings GROUP BY 1
)
SELECT f.file_id, f.declared_rows, coalesce(r.ingested_rows, 0) AS ingested_rows,
       coalesce(r.distinct_lines, 0) AS distinct_lines,
       coalesce(r.ingested_rows, 0) - coalesce(r.distinct_lines, 0) AS repeated_lines,
       CASE WHEN f.declared_rows IS NULL THEN 'no_declaration'
            WHEN f.declared_rows = coalesce(r.distinct_lines, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM source_files f LEFT JOIN r USING (file_id)
"""

_RAW = [
    "formatted_date",
    "summary",
    "precip_type",
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
]
_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None', '#N/A')"

COLUMN_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT station_id, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS}) AS missing FROM weather_readings GROUP BY 1"
    for c in _RAW
)

TIME_FORM_PROFILE_SQL = f"""
SELECT file_id, {TIME_FORM_SQL.format(t="formatted_date")} AS form, count(*) AS rows
FROM weather_readings GROUP BY 1, 2
"""

TOP_CONDITIONS_PER_MONTH_SQL = f"""
WITH {CLEAN_CTE},
c AS (
  SELECT date_trunc('month', formatted_date)::DATE AS month,
         lower(regexp_replace(summary, '^\\s+|\\s+$', '', 'g')) AS condition
  FROM clean WHERE summary IS NOT NULL
),
n AS (SELECT month, condition, count(*) AS readings FROM c WHERE condition <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY readings DESC, condition) AS rk FROM n)
SELECT month, CAST(rk AS INTEGER) AS rank, condition, readings FROM r WHERE rk <= 3
"""

READING_CONFLICTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT station_id, formatted_date, count(*) AS variants, min(temperature_c) AS min_temperature_c,
       max(temperature_c) AS max_temperature_c
FROM clean GROUP BY 1, 2 HAVING count(*) >= 2
"""

STATION_LOCAL_DAILY_SQL = f"""
WITH {CLEAN_CTE},
raw AS (
  SELECT file_id, line_no, any_value(formatted_date) AS raw_text FROM weather_readings GROUP BY 1, 2
)
SELECT c.station_id, CAST(substr(raw.raw_text, 1, 10) AS DATE) AS local_day, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM clean c JOIN raw ON raw.file_id = c.src_file_id AND raw.line_no = c.src_line_no
GROUP BY 1, 2
"""

_SECTORS = "['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW']"

MONTHLY_WIND_ROSE_SQL = f"""
WITH {CLEAN_CTE}
SELECT station_id, date_trunc('month', formatted_date)::DATE AS month,
       ({_SECTORS})[CAST(floor(((((wind_bearing_deg % 360) + 360) % 360) + 11.25) / 22.5) AS INTEGER) % 16 + 1]
         AS sector,
       count(*) AS readings, avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM clean WHERE wind_bearing_deg IS NOT NULL GROUP BY 1, 2, 3
"""
