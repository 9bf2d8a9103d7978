"""Reference SQL (DuckDB dialect) stating what the cleaning queries return.

These are independent statements of the results, written against the landed
tables registered as views under their own names; the tests run them in DuckDB
and compare with the Spark plans. All instants are naive UTC timestamps.
"""

# Raw time text to a UTC instant: the three accepted forms, whole text only.
PARSED_TIME_SQL = r"""
CASE
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}} [+-]\d{{4}}')
    THEN timezone('UTC', try_strptime({t}, '%Y-%m-%d %H:%M:%S.%g %z'))
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}[+-]\d{{2}}:\d{{2}}')
    THEN timezone('UTC', try_strptime({t}, '%Y-%m-%d %H:%M:%S%z'))
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
    THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
END
"""

TIME_FORM_SQL = r"""
CASE
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}} [+-]\d{{4}}')
       AND try_strptime({t}, '%Y-%m-%d %H:%M:%S.%g %z') IS NOT NULL THEN 'offset_millis'
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}[+-]\d{{2}}:\d{{2}}')
       AND try_strptime({t}, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL THEN 'offset_colon'
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
       AND try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'zoneless'
  ELSE 'invalid'
END
"""

_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None', '#N/A')"


def _num(c: str) -> str:
    return f"CASE WHEN r.{c} IS NULL OR r.{c} IN {_TOKENS} THEN NULL ELSE CAST(r.{c} AS DOUBLE) END AS {c}"


def _txt(c: str) -> str:
    return f"CASE WHEN r.{c} IS NULL OR r.{c} IN {_TOKENS} THEN NULL ELSE r.{c} END AS {c}"


_MEASURES = [
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
]

TYPED_WITH_RAW_TIME_SQL = f"""
SELECT r.file_id, r.line_no, r.station_id, timezone('UTC', r.ingested_at) AS ingested_at,
       {PARSED_TIME_SQL.format(t="r.formatted_date")} AS formatted_date,
       {_txt("summary")}, {_txt("precip_type")},
       {", ".join(_num(c) for c in _MEASURES)},
       r.formatted_date AS raw_formatted_date
FROM weather_readings r
WHERE r.file_id IN (SELECT file_id FROM source_files WHERE member_name = 'observations.csv')
"""

_CONTENT = "station_id, formatted_date, summary, precip_type, " + ", ".join(_MEASURES)

DEDUPLICATE_READINGS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT {_CONTENT}, count(*) AS copies,
       min([epoch_us(ingested_at), file_id, line_no])[2] AS first_file_id,
       min([epoch_us(ingested_at), file_id, line_no])[3] AS first_line_no
FROM typed GROUP BY ALL
"""

CLEAN_OBSERVATIONS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT {_CONTENT},
       min([epoch_us(ingested_at), file_id, line_no])[2] AS src_file_id,
       min([epoch_us(ingested_at), file_id, line_no])[3] AS src_line_no
FROM typed
WHERE formatted_date IS NOT NULL AND temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
  AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL
GROUP BY ALL
"""

# The clean set as a CTE named ``clean`` for the queries built on it.
CLEAN_CTE = f"clean AS ({CLEAN_OBSERVATIONS_SQL})"

TYPED_READINGS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL})
SELECT file_id, line_no, station_id, ingested_at, formatted_date, summary, precip_type, {", ".join(_MEASURES)}
FROM typed
"""

PARSE_OBSERVATION_TIME_SQL = f"""
SELECT file_id, line_no, formatted_date,
       {TIME_FORM_SQL.format(t="formatted_date")} AS form,
       {PARSED_TIME_SQL.format(t="formatted_date")} AS observed_at
FROM weather_readings
"""

ARCHIVE_MEMBER_CHECK_SQL = """
SELECT file_id, station_id, archive_path, member_name,
       CASE WHEN member_name IS NULL THEN 'no_member'
            WHEN member_name = 'observations.csv' THEN 'ok' ELSE 'wrong_member' END AS status
FROM source_files
"""

READING_QUARANTINE_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY ingested_at, file_id, line_no) AS rn
  FROM typed
)
SELECT file_id, line_no, ingested_at, raw_formatted_date,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN formatted_date IS NULL THEN 'no_time'
            ELSE 'missing_measure' END AS reason
FROM ranked
WHERE rn > 1 OR formatted_date IS NULL OR temperature_c IS NULL OR apparent_temperature_c IS NULL
   OR humidity IS NULL OR wind_speed_kmh IS NULL
"""

LATEST_DELIVERY_READINGS_SQL = f"""
WITH typed AS ({TYPED_WITH_RAW_TIME_SQL}),
files AS (
  SELECT file_id, row_number() OVER (
           PARTITION BY station_id, split_part(archive_path, '/', 3)
           ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM source_files WHERE member_name = 'observations.csv'
)
SELECT file_id, line_no, station_id, ingested_at, formatted_date, summary, precip_type, {", ".join(_MEASURES)}
FROM typed WHERE file_id IN (SELECT file_id FROM files WHERE rn = 1)
"""
