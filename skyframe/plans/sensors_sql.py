"""Reference SQL (DuckDB dialect) for comparing stations and finding stuck sensors."""

from .cleaning_sql import CLEAN_CTE
from .sensors import SENSORS
from .stations_sql import DAILY_ANOMALY_SQL

STATION_PAIR_CORRELATION_SQL = f"""
WITH d AS ({DAILY_ANOMALY_SQL})
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_days,
       CASE WHEN max(a.anomaly_c) - min(a.anomaly_c) > 1e-9 AND max(b.anomaly_c) - min(b.anomaly_c) > 1e-9
            THEN corr(a.anomaly_c, b.anomaly_c) END AS correlation,
       avg(a.daily_mean_c - b.daily_mean_c) AS mean_difference_c
FROM d a JOIN d b ON a.day = b.day AND a.station_id < b.station_id GROUP BY 1, 2 HAVING count(*) >= 30
"""

_VALUES = " UNION ALL ".join(
    f"SELECT station_id, '{m}' AS measure, formatted_date AS t, {m} AS v FROM clean WHERE {m} IS NOT NULL" for m in SENSORS
)
STUCK_SENSOR_RUNS_SQL = f"""
WITH {CLEAN_CTE}, v AS ({_VALUES}),
i AS (SELECT station_id, measure, t, CASE WHEN min(v) = max(v) THEN min(v) END AS v FROM v GROUP BY 1, 2, 3),
l AS (SELECT *, coalesce(v = lag(v) OVER w AND t - lag(t) OVER w <= INTERVAL 6 HOUR, false) AS goes_on
      FROM i WINDOW w AS (PARTITION BY station_id, measure ORDER BY t)),
g AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY station_id, measure ORDER BY t) AS run FROM l)
SELECT station_id, measure, min(t) AS started_at, max(t) AS ended_at, min(v) AS value, count(*) AS readings
FROM g WHERE v IS NOT NULL GROUP BY station_id, measure, run HAVING max(t) - min(t) >= INTERVAL 12 HOUR
"""
