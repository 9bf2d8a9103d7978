"""Reference SQL (DuckDB dialect) for the reading-level time series."""

from .cleaning_sql import CLEAN_CTE, DEDUPLICATE_READINGS_SQL

PRESSURE_TENDENCY_3H_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT * FROM clean WHERE pressure_millibars IS NOT NULL),
inst AS (SELECT station_id, formatted_date AS t, avg(pressure_millibars) AS p FROM r GROUP BY 1, 2),
ref AS (
  SELECT a.station_id, a.t, max(b.t) AS ref_time
  FROM inst a LEFT JOIN inst b ON a.station_id = b.station_id
   AND b.t BETWEEN a.t - INTERVAL 210 MINUTE AND a.t - INTERVAL 180 MINUTE
  GROUP BY 1, 2
)
SELECT r.src_file_id, r.src_line_no, r.station_id, r.formatted_date, r.pressure_millibars, ref.ref_time,
       i.p AS ref_pressure, r.pressure_millibars - i.p AS tendency
FROM r JOIN ref ON r.station_id = ref.station_id AND r.formatted_date = ref.t
LEFT JOIN inst i ON i.station_id = ref.station_id AND i.t = ref.ref_time
"""

HOURLY_GRID_ASOF_SQL = f"""
WITH {CLEAN_CTE},
inst AS (SELECT station_id, formatted_date AS t, avg(temperature_c) AS v FROM clean GROUP BY 1, 2),
b AS (SELECT station_id, date_trunc('hour', min(t)) AS lo, date_trunc('hour', max(t)) AS hi FROM inst GROUP BY 1),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
src AS (
  SELECT g.station_id, g.hour, max(i.t) AS source_time
  FROM grid g LEFT JOIN inst i ON i.station_id = g.station_id AND i.t > g.hour - INTERVAL 2 HOUR AND i.t <= g.hour
  GROUP BY 1, 2
)
SELECT src.station_id, src.hour, src.source_time, i.v AS temperature_c
FROM src LEFT JOIN inst i ON i.station_id = src.station_id AND i.t = src.source_time
"""

TEMPERATURE_GAP_FILL_SQL = f"""
WITH dedup AS ({DEDUPLICATE_READINGS_SQL}),
timed AS (SELECT * FROM dedup WHERE formatted_date IS NOT NULL),
known AS (
  SELECT station_id, formatted_date AS t, avg(temperature_c) AS v FROM timed
  WHERE temperature_c IS NOT NULL GROUP BY 1, 2
),
tg AS (SELECT first_file_id, first_line_no, station_id, formatted_date FROM timed WHERE temperature_c IS NULL),
p AS (
  SELECT tg.*,
    (SELECT max(k.t) FROM known k WHERE k.station_id = tg.station_id AND k.t < tg.formatted_date
       AND k.t >= tg.formatted_date - INTERVAL 3 HOUR) AS pt,
    (SELECT min(k.t) FROM known k WHERE k.station_id = tg.station_id AND k.t > tg.formatted_date
       AND k.t <= tg.formatted_date + INTERVAL 3 HOUR) AS nt
  FROM tg
)
SELECT p.first_file_id, p.first_line_no, p.station_id, p.formatted_date,
       kp.v + (kn.v - kp.v) * (epoch_us(p.formatted_date) - epoch_us(p.pt))
              / (epoch_us(p.nt) - epoch_us(p.pt)) AS filled_temperature_c
FROM p LEFT JOIN known kp ON kp.station_id = p.station_id AND kp.t = p.pt
LEFT JOIN known kn ON kn.station_id = p.station_id AND kn.t = p.nt
"""

PRECIP_SPELLS_SQL = f"""
WITH {CLEAN_CTE},
inst AS (SELECT station_id, formatted_date AS t, count(precip_type) > 0 AS wet FROM clean GROUP BY 1, 2),
l AS (
  SELECT *, lag(t) OVER w AS pt, lag(wet) OVER w AS pw FROM inst
  WINDOW w AS (PARTITION BY station_id ORDER BY t)
),
s AS (SELECT *, wet AND (pt IS NULL OR NOT pw OR t - pt > INTERVAL 3 HOUR) AS st FROM l),
g AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY t ROWS UNBOUNDED PRECEDING)
         AS grp
  FROM s
),
w AS (SELECT * FROM g WHERE wet),
spans AS (
  SELECT station_id, grp, min(t) AS spell_start, max(t) AS spell_end, count(*) AS wet_instants FROM w GROUP BY 1, 2
),
types AS (
  SELECT w.station_id, w.grp, c.precip_type, count(*) AS n
  FROM w JOIN clean c ON c.station_id = w.station_id AND c.formatted_date = w.t
  WHERE c.precip_type IS NOT NULL GROUP BY 1, 2, 3
),
mt AS (
  SELECT station_id, grp, precip_type FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, grp ORDER BY n DESC, precip_type) AS rk FROM types
  ) WHERE rk = 1
)
SELECT spans.station_id, spell_start, spell_end, wet_instants, mt.precip_type AS main_type
FROM spans LEFT JOIN mt USING (station_id, grp)
"""
