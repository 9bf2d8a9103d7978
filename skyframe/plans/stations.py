"""Per-station analytics over the clean set: extremes, coverage, gaps,
climatology, service periods and data-quality profiles.

Shape of the plans: readings are first reduced by a hash aggregate to one row
per station-day (or station-month), combined map-side; only those reduced rows
ever meet a window. A station-day table has at most one row per calendar day
per station, so a window partitioned by station sees a size bounded by the
calendar, however many readings the station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_missing_text
from ..functions.timeparse import hours_between, time_form, utc_day, utc_month
from ..functions.wind import wind_strength
from ..session import utc_session
from ..sources import tables
from .cleaning import clean_observations, load_clean, load_typed
from .weather import daily_means

RAW_TEXT_COLUMNS = [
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


def station_daily_temperature(clean: DataFrame) -> DataFrame:
    """(station_id, day, daily_mean_c): one row per station and UTC day."""
    return clean.groupBy("station_id", utc_day("formatted_date").alias("day")).agg(
        F.avg("temperature_c").alias("daily_mean_c")
    )


def monthly_extremes(clean: DataFrame) -> DataFrame:
    """Highest/lowest temperature per station-month and the earliest time of each.

    A max over (value, -time) picks the largest value and, among equal values,
    the earliest time, in one partial aggregate.
    """
    t_us = F.unix_micros("formatted_date")
    agg = clean.groupBy("station_id", utc_month("formatted_date").alias("month")).agg(
        F.max(F.struct(F.col("temperature_c").alias("v"), (-t_us).alias("t"))).alias("_hi"),
        F.min(F.struct(F.col("temperature_c").alias("v"), t_us.alias("t"))).alias("_lo"),
    )
    return agg.select(
        "station_id",
        "month",
        F.col("_hi.v").alias("max_temperature_c"),
        F.timestamp_micros(-F.col("_hi.t")).alias("max_at"),
        F.col("_lo.v").alias("min_temperature_c"),
        F.timestamp_micros(F.col("_lo.t")).alias("min_at"),
    )


def windiest_station_days(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` station-days by mean wind; a top-k, merged from per-task tops."""
    per_day = daily_means(clean, by_station=True)
    order = [F.col("avg_wind_speed_kmh").desc(), F.col("station_id").asc(), F.col("day").asc()]
    best = per_day.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "station_id", "day", "avg_wind_speed_kmh", "readings")


def wind_class_distribution(clean: DataFrame) -> DataFrame:
    """Clean readings per station, UTC month and wind class of the reading's own speed."""
    return clean.groupBy(
        "station_id", utc_month("formatted_date").alias("month"), wind_strength("wind_speed_kmh").alias("wind_strength")
    ).agg(F.count(F.lit(1)).alias("readings"))


def network_month_rollup(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature, readings and distinct stations by network and month, rolled up."""
    joined = clean.join(stations.select("station_id", "network"), "station_id", "inner").withColumn(
        "month", utc_month("formatted_date")
    )
    rolled = joined.rollup("network", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("station_id").alias("stations"),
        F.avg("temperature_c").alias("avg_temperature_c"),
    )
    level = F.when(F.col("_g") == 0, "network_month").when(F.col("_g") == 1, "network").otherwise("all")
    return rolled.select(
        level.alias("level"), "network", "month", "readings", "stations", "avg_temperature_c"
    )


def rolling_7day_temperature(clean: DataFrame) -> DataFrame:
    """Each station-day's mean beside the mean of daily means over [day-6, day]."""
    daily = station_daily_temperature(clean).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("station_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "station_id",
        "day",
        "daily_mean_c",
        F.avg("daily_mean_c").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def day_over_day_change(clean: DataFrame) -> DataFrame:
    """Each station-day's mean minus the mean of the station's previous reporting day."""
    daily = station_daily_temperature(clean)
    w = Window.partitionBy("station_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_mean = F.lag("daily_mean_c").over(w)
    return daily.select(
        "station_id",
        "day",
        "daily_mean_c",
        prev_day.alias("prev_day"),
        (F.col("daily_mean_c") - prev_mean).alias("change_c"),
    )


def station_monthly_temperature(clean: DataFrame) -> DataFrame:
    return clean.groupBy("station_id", utc_month("formatted_date").alias("month")).agg(
        F.avg("temperature_c").alias("monthly_mean_c")
    )


def climate_normals(clean: DataFrame) -> DataFrame:
    """Per station and month number: mean of monthly means across years."""
    monthly = station_monthly_temperature(clean)
    return monthly.groupBy("station_id", F.month("month").alias("month_of_year")).agg(
        F.avg("monthly_mean_c").alias("normal_c"), F.count(F.lit(1)).cast("int").alias("years")
    )


def daily_anomaly(clean: DataFrame) -> DataFrame:
    """Station-day mean minus the station's normal for that month number."""
    daily = station_daily_temperature(clean).withColumn("month_of_year", F.month("day"))
    normals = climate_normals(clean)
    joined = daily.join(normals, ["station_id", "month_of_year"], "inner")
    return joined.select(
        "station_id", "day", "daily_mean_c", "normal_c", (F.col("daily_mean_c") - F.col("normal_c")).alias("anomaly_c")
    )


def frost_heat_days(clean: DataFrame) -> DataFrame:
    """Days, frost days (minimum below 0) and hot days (maximum above 30) per station-month."""
    per_day = clean.groupBy("station_id", utc_day("formatted_date").alias("day")).agg(
        F.min("temperature_c").alias("tmin"), F.max("temperature_c").alias("tmax")
    )
    return per_day.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if(F.col("tmin") < 0).cast("int").alias("frost_days"),
        F.count_if(F.col("tmax") > 30).cast("int").alias("hot_days"),
    )


def station_day_coverage(clean: DataFrame) -> DataFrame:
    """Readings, distinct instants, distinct UTC hours and first/last time per station-day.

    Distinct counts are computed by first reducing to one row per station-instant
    (a partial aggregate), then counting rows; the hour set is bounded by 24.
    """
    per_instant = clean.groupBy("station_id", "formatted_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_instant.groupBy("station_id", utc_day("formatted_date").alias("day")).agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("instants"),
        F.size(F.collect_set(F.hour("formatted_date"))).cast("int").alias("hours_covered"),
        F.min("formatted_date").alias("first_time"),
        F.max("formatted_date").alias("last_time"),
    )


def station_gap_runs(clean: DataFrame) -> DataFrame:
    """Runs of whole UTC days without a clean reading inside each station's span."""
    days = clean.select("station_id", utc_day("formatted_date").alias("day")).distinct()
    w = Window.partitionBy("station_id").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("_next", "day") > 1)
    return gaps.select(
        "station_id",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "day") - 1).cast("int").alias("days"),
    )


def station_period_check(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of unknown stations, or dated outside the station's service period."""
    s = stations.select("station_id", "opened_on", "closed_on", F.lit(True).alias("_known"))
    joined = clean.select("station_id", "formatted_date").join(s, "station_id", "left")
    day = utc_day("formatted_date")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(day < F.col("opened_on"), F.lit("before_open"))
        .when(F.col("closed_on").isNotNull() & (day > F.col("closed_on")), F.lit("after_close"))
    )
    flagged = joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return flagged.groupBy("station_id", "problem").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("formatted_date").alias("first_time"),
        F.max("formatted_date").alias("last_time"),
    )


def late_arrivals(typed: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Rows, rows ingested over ``late_hours`` after observation, and the largest delay per station-month."""
    timed = typed.where(F.col("formatted_date").isNotNull())
    delay = hours_between("ingested_at", "formatted_date")
    return timed.groupBy("station_id", utc_month("formatted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_hours)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


def manifest_reconciliation(source_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared versus ingested line counts per archive."""
    per_line = raw.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_n").alias("ingested_rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    joined = source_files.select("file_id", "declared_rows").join(per_file, "file_id", "left")
    ingested = F.coalesce(F.col("ingested_rows"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("no_declaration"))
        .when(F.col("declared_rows") == distinct, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_id",
        "declared_rows",
        ingested.alias("ingested_rows"),
        distinct.alias("distinct_lines"),
        (ingested - distinct).alias("repeated_lines"),
        status.alias("status"),
    )


def column_missing_profile(raw: DataFrame) -> DataFrame:
    """Per station and raw text column: rows and missing values, before cleaning."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing_text(c)).alias(f"_m_{c}") for c in RAW_TEXT_COLUMNS
    ]
    per_station = raw.groupBy("station_id").agg(*aggs)
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_m_{c}").alias("missing"))
            for c in RAW_TEXT_COLUMNS
        ]
    )
    return per_station.select("station_id", F.inline(stacked))


def time_form_profile(raw: DataFrame) -> DataFrame:
    """Rows per archive and written time form, to find archives whose times cannot be read."""
    return raw.groupBy("file_id", time_form("formatted_date").alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def normalised_condition(summary) -> F.Column:
    """Sky condition text trimmed of surrounding white space and lower-cased."""
    col = F.col(summary) if isinstance(summary, str) else summary
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def top_conditions_per_month(clean: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent conditions per month (row_number <= k is limited
    per task before the shuffle by Spark's window group-limit optimisation)."""
    cond = clean.select(utc_month("formatted_date").alias("month"), normalised_condition("summary").alias("condition"))
    counts = cond.where(F.col("condition").isNotNull() & (F.col("condition") != "")).groupBy("month", "condition").agg(
        F.count(F.lit(1)).alias("readings")
    )
    w = Window.partitionBy("month").orderBy(F.col("readings").desc(), F.col("condition").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "condition", "readings")


def reading_conflicts(clean: DataFrame) -> DataFrame:
    """Station instants held by two or more distinct readings, with their temperature range."""
    grouped = clean.groupBy("station_id", "formatted_date").agg(
        F.count(F.lit(1)).alias("variants"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
    )
    return grouped.where(F.col("variants") >= 2)


# The 16 compass sectors of a wind rose, clockwise from north, 22.5 degrees each.
COMPASS_SECTORS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                   "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def monthly_wind_rose(clean: DataFrame) -> DataFrame:
    """Readings and mean wind speed per station, UTC month and compass sector.

    A bearing b (degrees, any whole turn) falls in sector
    floor(((b mod 360) + 11.25) / 22.5) mod 16, so north covers [348.75, 11.25).
    Readings without a bearing are left out.
    """
    bearing = F.pmod(F.col("wind_bearing_deg"), F.lit(360.0))
    index = F.pmod(F.floor((bearing + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    sector = F.element_at(F.array(*[F.lit(x) for x in COMPASS_SECTORS]), index + 1)
    return (
        clean.where(F.col("wind_bearing_deg").isNotNull())
        .groupBy("station_id", utc_month("formatted_date").alias("month"), sector.alias("sector"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"))
    )


def station_local_daily(clean_with_raw: DataFrame) -> DataFrame:
    """Means per station and the local calendar date written in the raw time text."""
    local_day = F.to_date(F.substring("raw_formatted_date", 1, 10), "yyyy-MM-dd")
    return clean_with_raw.groupBy("station_id", local_day.alias("local_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def _stations(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.STATIONS)


def run_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_extremes(load_clean(spark, tables_dir))


def run_windiest_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windiest_station_days(load_clean(spark, tables_dir))


def run_wind_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_class_distribution(load_clean(spark, tables_dir))


def run_network_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_month_rollup(load_clean(spark, tables_dir), _stations(spark, tables_dir))


def run_rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_temperature(load_clean(spark, tables_dir))


def run_day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_over_day_change(load_clean(spark, tables_dir))


def run_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate_normals(load_clean(spark, tables_dir))


def run_daily_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_anomaly(load_clean(spark, tables_dir, materialise=True))


def run_frost_heat_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frost_heat_days(load_clean(spark, tables_dir))


def run_station_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_day_coverage(load_clean(spark, tables_dir))


def run_station_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_gap_runs(load_clean(spark, tables_dir))


def run_station_period_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_period_check(load_clean(spark, tables_dir), _stations(spark, tables_dir))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(load_typed(spark, tables_dir))


def run_manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return manifest_reconciliation(
        tables.load(spark, tables_dir, tables.SOURCE_FILES), tables.load_readings(spark, tables_dir)
    )


def run_column_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return column_missing_profile(tables.load_readings(spark, tables_dir))


def run_time_form_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return time_form_profile(tables.load_readings(spark, tables_dir))


def run_top_conditions_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_conditions_per_month(load_clean(spark, tables_dir))


def run_reading_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_conflicts(load_clean(spark, tables_dir))


def run_monthly_wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_wind_rose(load_clean(spark, tables_dir))


def run_station_local_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = load_typed(spark, tables_dir, keep_raw_time=True)
    return station_local_daily(clean_observations(typed, carry=["raw_formatted_date"]))
