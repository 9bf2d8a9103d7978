"""The daily weather job: daily and monthly tables, their quality gate and
publication.

    clean ─► mean by UTC day ─► join back to midnight readings ─► complete rows
          ─► wind class ─► id (source order) ─► daily_weather
    clean ─► means and mode by UTC month ─► id (month order) ─► monthly_weather

The daily table is *not* one row per day: it holds the complete readings
stamped exactly 00:00:00 UTC, each beside its whole day's means. A day has
zero, one or several rows. Wind class comes from the day's mean wind speed.

The monthly table reads every clean reading (not the daily table), one row per
UTC calendar month that has readings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.predicates import above, any_missing, below, outside
from ..functions.timeparse import utc_day, utc_month
from ..functions.wind import wind_strength
from ..operators.dedup import first_copies
from ..operators.ids import add_ranged_id, add_sequential_id
from ..operators.quality import QualityGateError, Rule, count_violations, enforce, find_outliers
from ..operators.resample import fill_day_gaps, mode_smallest
from ..session import job_path, new_run_id, shared_dir, utc_session
from ..sources import tables
from ..sources.manifest import archive_member_check, require_ingestable
from ..sources.readings import CONTENT_COLUMNS, SOURCE_ORDER, typed_readings
from ..sources.sinks import latest_version, point_table, publish, write_csv
from .cleaning import complete_readings, load_clean, load_typed, shared

logger = logging.getLogger(__name__)

DAILY_COLUMNS = [
    "id",
    "formatted_date",
    "precip type",
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "visibility_km",
    "pressure_millibars",
    "wind_strength",
    "avg_temperature_c",
    "avg_humidity",
    "avg_wind_speed_kmh",
]
MONTHLY_MEANS = [
    ("temperature_c", "avg_temperature_c"),
    ("apparent_temperature_c", "avg_apparent_temperature_c"),
    ("humidity", "avg_humidity"),
    ("visibility_km", "avg_visibility_km"),
    ("pressure_millibars", "avg_pressure_millibars"),
]
MONTHLY_COLUMNS = ["id", "month"] + [o for _, o in MONTHLY_MEANS] + ["mode_precip_type"]


# ---------------------------------------------------------------------------
# Daily
# ---------------------------------------------------------------------------


def daily_means(clean: DataFrame, by_station: bool = False) -> DataFrame:
    """Readings count and mean temperature, humidity and wind per UTC day."""
    keys = (["station_id"] if by_station else []) + [utc_day("formatted_date").alias("day")]
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )


def daily_means_filled(clean: DataFrame) -> DataFrame:
    """Daily means with an empty row (0 readings, NULL means) for every missing day."""
    return fill_day_gaps(daily_means(clean), "day", zero_cols=["readings"])


def clean_with_position(typed: DataFrame) -> DataFrame:
    """Clean readings plus the ingest time of their first copy (for source order)."""
    out = first_copies(complete_readings(typed), CONTENT_COLUMNS, SOURCE_ORDER, count_col=None, prefix="src_")
    return out


def daily_weather(clean_pos: DataFrame, by_station: bool = False) -> DataFrame:
    """Complete midnight readings beside their day's means, numbered in source order.

    ``clean_pos`` is ``clean_with_position`` output. Readings not stamped at
    exactly 00:00:00 UTC can never match a day start, so they are filtered out
    before the join; the day-means side is one row per day and is broadcast by
    adaptive execution once its runtime size is known.
    """
    station = ["station_id"] if by_station else []
    means = daily_means(clean_pos, by_station).withColumn("day_start", F.col("day").cast("timestamp"))
    midnight = clean_pos.where(F.col("formatted_date") == F.date_trunc("day", F.col("formatted_date")))
    complete = midnight.dropna(how="any", subset=CONTENT_COLUMNS)
    if by_station:
        right = means.withColumnRenamed("station_id", "_m_station")
        cond = (complete["formatted_date"] == right["day_start"]) & (complete["station_id"] == right["_m_station"])
    else:
        right = means
        cond = complete["formatted_date"] == right["day_start"]
    joined = complete.join(right, cond, "inner")
    classified = joined.withColumn("wind_strength", wind_strength("avg_wind_speed_kmh"))
    numbered = add_ranged_id(classified, ["src_ingested_at", "src_file_id", "src_line_no"], partition_by=station)
    return numbered.select(
        *station,
        "id",
        "formatted_date",
        F.col("precip_type").alias("precip type"),
        "temperature_c",
        "apparent_temperature_c",
        "humidity",
        "wind_speed_kmh",
        "visibility_km",
        "pressure_millibars",
        "wind_strength",
        "avg_temperature_c",
        "avg_humidity",
        "avg_wind_speed_kmh",
    )


# ---------------------------------------------------------------------------
# Monthly
# ---------------------------------------------------------------------------


def monthly_aggregates(clean: DataFrame, by_station: bool = False) -> DataFrame:
    """Means of five measures, reading count and precipitation mode per month."""
    keys = (["station_id"] if by_station else []) + [utc_month("formatted_date").alias("month")]
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reading_count"),
        *[F.avg(src).alias(out) for src, out in MONTHLY_MEANS],
        mode_smallest("precip_type").alias("mode_precip_type"),
    )


def monthly_weather(clean: DataFrame) -> DataFrame:
    """The monthly table, months numbered 1..N in month order.

    The single ordered window sees one row per calendar month, a size bounded
    by the calendar rather than by the data.
    """
    agg = monthly_aggregates(clean)
    return add_sequential_id(agg, order=["month"]).select(*MONTHLY_COLUMNS)


def station_monthly_weather(clean: DataFrame) -> DataFrame:
    """Monthly table per station; each station's months numbered 1..N."""
    agg = monthly_aggregates(clean, by_station=True)
    numbered = agg.withColumn(
        "id", F.row_number().over(Window.partitionBy("station_id").orderBy("month")).cast("bigint")
    )
    return numbered.select(
        "station_id", "month", "id", "reading_count", *[o for _, o in MONTHLY_MEANS], "mode_precip_type"
    )


def monthly_precip_counts(clean: DataFrame) -> DataFrame:
    """Clean readings per month and exact precip_type text, marking the mode."""
    counts = clean.groupBy(utc_month("formatted_date").alias("month"), "precip_type").agg(
        F.count(F.lit(1)).alias("readings")
    )
    w = Window.partitionBy("month").orderBy(
        F.col("precip_type").isNull().asc(), F.col("readings").desc(), F.col("precip_type").asc()
    )
    return counts.withColumn(
        "is_mode", (F.row_number().over(w) == 1) & F.col("precip_type").isNotNull()
    ).select("month", "precip_type", "readings", "is_mode")


def monthly_precip_pivot(clean: DataFrame) -> DataFrame:
    """Per month: counts of exact 'rain', exact 'snow', no type, any other text."""
    p = F.col("precip_type")
    return clean.groupBy(utc_month("formatted_date").alias("month")).agg(
        F.count_if(p == F.lit("rain")).alias("rain"),
        F.count_if(p == F.lit("snow")).alias("snow"),
        F.count_if(p.isNull()).alias("none"),
        F.count_if(p.isNotNull() & ~p.isin("rain", "snow")).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


# ---------------------------------------------------------------------------
# Quality rules
# ---------------------------------------------------------------------------

MSG_DAILY_MISSING = "Missing values in daily data!"
MSG_TEMPERATURE = "Temperature out of range!"
MSG_HUMIDITY = "Humidity out of range!"
MSG_NEGATIVE_WIND = "Negative wind speed!"
MSG_MONTHLY_MISSING = "Missing values in monthly data!"
MSG_MONTHLY_APPARENT = "Monthly apparent temperature out of range!"

DAILY_RULES = [
    Rule("V1", MSG_DAILY_MISSING, lambda: any_missing("avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh")),
    Rule("V2", MSG_TEMPERATURE, lambda: outside("avg_temperature_c", -50, 50)),
    Rule("V3", MSG_HUMIDITY, lambda: outside("avg_humidity", 0, 1)),
    Rule("V4", MSG_NEGATIVE_WIND, lambda: below("avg_wind_speed_kmh", 0)),
]
MONTHLY_RULES = [
    Rule(
        "V5",
        MSG_MONTHLY_MISSING,
        lambda: any_missing("avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity"),
    ),
    Rule("V6", MSG_TEMPERATURE, lambda: outside("avg_temperature_c", -50, 50)),
    Rule("V7", MSG_MONTHLY_APPARENT, lambda: outside("avg_apparent_temperature_c", -50, 50)),
    Rule("V8", MSG_HUMIDITY, lambda: outside("avg_humidity", 0, 1)),
]
RULE_ORDER = [r.rule_id for r in DAILY_RULES + MONTHLY_RULES]

DAILY_OUTLIER_RULES = [
    Rule("D1", "", lambda: outside("avg_temperature_c", -30, 45), lambda: F.col("avg_temperature_c")),
    Rule("D2", "", lambda: outside("avg_humidity", 0, 1), lambda: F.col("avg_humidity")),
    Rule("D3", "", lambda: above("avg_wind_speed_kmh", 150), lambda: F.col("avg_wind_speed_kmh")),
]
MONTHLY_OUTLIER_RULES = [
    Rule("D4", "", lambda: outside("avg_temperature_c", -30, 45), lambda: F.col("avg_temperature_c")),
    Rule("D5", "", lambda: outside("avg_apparent_temperature_c", -30, 45), lambda: F.col("avg_apparent_temperature_c")),
    Rule("D6", "", lambda: outside("avg_humidity", 0, 1), lambda: F.col("avg_humidity")),
]


def validation_report(daily: DataFrame, monthly: DataFrame, group_by=()) -> DataFrame:
    """Violations of V1..V8: one fused aggregate per table."""
    return count_violations(daily, DAILY_RULES, group_by).unionByName(
        count_violations(monthly, MONTHLY_RULES, group_by)
    )


def station_validation_report(station_daily: DataFrame, station_monthly: DataFrame) -> DataFrame:
    """Violations of V1..V8 per station, only (station, rule) pairs with violations."""
    report = validation_report(station_daily, station_monthly, group_by=["station_id"])
    return report.where(F.col("violations") > 0).select("station_id", "rule", "violations", "message")


def publish_passing_stations(
    spark: SparkSession, root: str, station_daily: DataFrame, station_monthly: DataFrame, report: DataFrame
) -> dict:
    """Publish the per-station tables of stations without any violation, together."""
    failing = report.select("station_id").distinct()
    return publish(
        spark,
        root,
        {
            "station_daily_weather": station_daily.join(failing, "station_id", "left_anti"),
            "station_monthly_weather": station_monthly.join(failing, "station_id", "left_anti"),
        },
    )


def daily_outliers(daily: DataFrame) -> DataFrame:
    """Daily rows matching D1..D3, one row per row and rule, with the tested mean."""
    return find_outliers(daily, ["id", "formatted_date"], DAILY_OUTLIER_RULES)


def monthly_outliers(monthly: DataFrame) -> DataFrame:
    """Months matching D4..D6, one row per month and rule, with the tested mean."""
    return find_outliers(monthly, ["id", "month"], MONTHLY_OUTLIER_RULES)


# ---------------------------------------------------------------------------
# Reading-level views
# ---------------------------------------------------------------------------


def reading_wind_class(typed: DataFrame) -> DataFrame:
    """Wind class of every typed reading's own speed; a missing speed counts as calm."""
    return typed.select("file_id", "line_no", "wind_speed_kmh", wind_strength("wind_speed_kmh").alias("wind_strength"))


def reading_range_flags(clean: DataFrame) -> DataFrame:
    """Clean readings breaking the ranges applied to means, with the broken rules."""
    flags = F.array(
        F.when(outside("temperature_c", -50, 50), F.lit("T")),
        F.when(outside("apparent_temperature_c", -50, 50), F.lit("A")),
        F.when(outside("humidity", 0, 1), F.lit("H")),
        F.when(below("wind_speed_kmh", 0), F.lit("W")),
    )
    return (
        clean.select("src_file_id", "src_line_no", "station_id", "formatted_date", F.array_compact(flags).alias("rules"))
        .where(F.size("rules") > 0)
    )


def csv_field(value) -> F.Column:
    """A value as one CSV field: NULL empty, text quoted when it needs it."""
    text = value.cast("string")
    needs_quotes = text.rlike('[",\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def daily_csv_lines(daily: DataFrame) -> DataFrame:
    """The daily table as CSV text: header line 0, then one line per row at its id."""
    fields = []
    for name in DAILY_COLUMNS:
        col = F.col(f"`{name}`")
        if name == "formatted_date":
            col = F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
        fields.append(csv_field(col))
    body = daily.select(F.col("id").alias("line_no"), F.concat_ws(",", *fields).alias("line"))
    header = daily.sparkSession.createDataFrame([(0, ",".join(DAILY_COLUMNS))], "line_no bigint, line string")
    return header.unionByName(body)


# ---------------------------------------------------------------------------
# The quality-gated refresh
# ---------------------------------------------------------------------------


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    source_files: DataFrame,
    target_root: str,
    staging_root: str,
    fail_on_violation: bool = True,
):
    """Run the whole job: check archives, build, stage CSVs, validate, publish.

    Returns ``(status, report, outliers)``, outliers being the daily (D1..D3)
    and monthly (D4..D6) reports, or None when nothing was published. Both
    tables and both reports are published together, and can be queried by name,
    only when every hard rule passes; otherwise the earlier published versions
    stay visible, and ``QualityGateError`` is raised with the first failing
    rule's message (or, with ``fail_on_violation=False``, the status says
    unpublished). The clean set feeds both tables, so it is checkpointed once
    to the shared folder instead of being recomputed per table.
    """
    utc_session(spark)
    shared_dir(spark)
    require_ingestable(archive_member_check(source_files))
    typed = typed_readings(raw, source_files)
    clean_pos = clean_with_position(typed).checkpoint(eager=True)
    clean = clean_pos.select(
        *CONTENT_COLUMNS, F.col("src_file_id"), F.col("src_line_no")
    )
    daily = daily_weather(clean_pos).checkpoint(eager=True)
    monthly = monthly_weather(clean).checkpoint(eager=True)

    run = new_run_id()
    write_csv(daily, f"{staging_root}/{run}/daily_weather.csv", order_by="id")
    write_csv(monthly, f"{staging_root}/{run}/monthly_weather.csv", order_by="id")

    report = validation_report(daily, monthly)
    published = True
    try:
        enforce(report, RULE_ORDER)
    except QualityGateError:
        if fail_on_violation:
            raise
        published = False
    outliers = None
    if published:
        outliers = {"daily": daily_outliers(daily), "monthly": monthly_outliers(monthly)}
        reports = {f"{kind}_outliers": found for kind, found in outliers.items()}
        rows = publish(spark, target_root, {"daily_weather": daily, "monthly_weather": monthly} | reports)
        for name in reports:
            if rows[name]:
                logger.warning("%d rows in %s", rows[name], name)
        for name in rows:
            point_table(spark, name, f"{target_root.rstrip('/')}/{name}/v={latest_version(spark, target_root, name)}")
    counts = {"daily_weather": daily.count(), "monthly_weather": monthly.count()}
    status = spark.createDataFrame(
        [(name, int(n), published) for name, n in counts.items()],
        "table_name string, rows bigint, published boolean",
    )
    return status, report, outliers


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _daily(spark, tables_dir):
    return daily_weather(shared(clean_with_position(load_typed(spark, tables_dir))))


def _monthly(spark, tables_dir):
    return monthly_weather(load_clean(spark, tables_dir))


def run_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_means(load_clean(spark, tables_dir))


def run_daily_means_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_means_filled(load_clean(spark, tables_dir))


def run_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir)


def run_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table, also published as CSV with a header, in id order."""
    monthly = shared(_monthly(spark, tables_dir))
    publish(spark, job_path(spark, "exports"), {"monthly_weather.csv": monthly.orderBy("id")}, fmt="csv", options={"header": True})
    return monthly


def run_station_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_weather(load_clean(spark, tables_dir))


def run_monthly_precip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_precip_counts(load_clean(spark, tables_dir))


def run_monthly_precip_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_precip_pivot(load_clean(spark, tables_dir))


def run_weather_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean_pos = shared(clean_with_position(load_typed(spark, tables_dir)))
    clean = clean_pos.select(*CONTENT_COLUMNS, F.col("src_file_id"), F.col("src_line_no"))
    return validation_report(daily_weather(clean_pos), monthly_weather(clean))


def run_station_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station rule violations; stations without any get their tables published."""
    clean_pos = shared(clean_with_position(load_typed(spark, tables_dir)))
    station_daily = daily_weather(clean_pos, by_station=True)
    station_monthly = station_monthly_weather(
        clean_pos.select(*CONTENT_COLUMNS, "src_file_id", "src_line_no")
    )
    report = station_validation_report(station_daily, station_monthly).checkpoint(eager=True)
    publish_passing_stations(spark, job_path(spark, "published_stations"), station_daily, station_monthly, report)
    return report


def run_daily_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_outliers(_daily(spark, tables_dir))


def run_monthly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_outliers(_monthly(spark, tables_dir))


def run_reading_wind_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_wind_class(load_typed(spark, tables_dir))


def run_reading_range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_range_flags(load_clean(spark, tables_dir))


def run_daily_weather_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines of the daily table, also published as one CSV text folder that
    replaces the previous export for every reader of the export root."""
    lines = shared(daily_csv_lines(_daily(spark, tables_dir)))
    publish(spark, job_path(spark, "exports"), {"daily_weather.csv": lines.orderBy("line_no").select("line")}, fmt="text")
    return lines


def run_weather_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    raw = tables.load_readings(spark, tables_dir)
    files = tables.load(spark, tables_dir, tables.SOURCE_FILES)
    status, _, _ = refresh(
        spark,
        raw,
        files,
        target_root=job_path(spark, "published"),
        staging_root=job_path(spark, "staging"),
        fail_on_violation=False,
    )
    return status
