"""Reading-level time series per station: pressure tendency, an hourly as-of
grid, gap filling by interpolation, and precipitation spells.

Each plan first reduces readings to one row per station-instant (a partial
aggregate), then evaluates its time-bounded look-back or look-ahead with a
window over (station, time slice) plus a halo — see ``operators.timeslice`` —
and joins the result back to the rows on (station, instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import utc_hour
from ..operators.resample import mode_smallest
from ..operators.timeslice import MICROS_PER_HOUR, seen_so_far, slice_scan, sliced_window, with_halo
from .cleaning import deduplicate_readings, load_clean, load_typed, shared

MINUTE_US = 60_000_000


def pressure_tendency(
    clean: DataFrame,
    min_lag_us: int = 180 * MINUTE_US,
    max_lag_us: int = 210 * MINUTE_US,
    slice_hours: int = 24,
) -> DataFrame:
    """Pressure change of each reading from the station's latest instant in [t-3h30, t-3h]."""
    rows = clean.where(F.col("pressure_millibars").isNotNull())
    instants = rows.groupBy("station_id", "formatted_date").agg(F.avg("pressure_millibars").alias("_p"))
    # Each instant also looks from its own time less the smallest lag.
    looks = instants.select(
        "station_id",
        F.timestamp_micros(F.unix_micros("formatted_date") - F.lit(min_lag_us)).alias("_at"),
        F.lit(None).cast("double").alias("_p"),
        F.col("formatted_date").alias("_for"),
    )
    seen = instants.select("station_id", F.col("formatted_date").alias("_at"), "_p", F.lit(None).cast("timestamp").alias("_for"))
    reach_us = max_lag_us - min_lag_us
    frame = seen_so_far(["station_id"])
    seen_us = F.when(F.col("_for").isNull(), F.col("_us"))
    ref = (
        with_halo(seen.unionByName(looks), "_at", lookback_us=reach_us, slice_hours=slice_hours)
        .select("station_id", "_for", "_us", "_home", F.max(seen_us).over(frame).alias("_ref_us"), F.max_by("_p", seen_us).over(frame).alias("_ref_p"))
        .where(F.col("_home") & F.col("_for").isNotNull())
    )
    recent = F.col("_us") - F.col("_ref_us") <= reach_us
    ref = ref.select(
        "station_id",
        F.col("_for").alias("formatted_date"),
        F.when(recent, F.timestamp_micros("_ref_us")).alias("ref_time"),
        F.when(recent, F.col("_ref_p")).alias("ref_pressure"),
    )
    out = rows.join(ref, ["station_id", "formatted_date"], "inner")
    return out.select(
        "src_file_id",
        "src_line_no",
        "station_id",
        "formatted_date",
        "pressure_millibars",
        "ref_time",
        "ref_pressure",
        (F.col("pressure_millibars") - F.col("ref_pressure")).alias("tendency"),
    )


def hourly_grid_asof(clean: DataFrame, max_age_us: int = 2 * MICROS_PER_HOUR, slice_hours: int = 24) -> DataFrame:
    """Each station on a whole-hour UTC grid with the latest temperature in (h - 2h, h]."""
    instants = clean.groupBy("station_id", "formatted_date").agg(F.avg("temperature_c").alias("_t"))
    bounds = instants.groupBy("station_id").agg(
        utc_hour(F.min("formatted_date")).alias("_lo"), utc_hour(F.max("formatted_date")).alias("_hi")
    )
    grid = bounds.select(
        "station_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("formatted_date")
    ).select("station_id", "formatted_date", F.lit(None).cast("double").alias("_t"), F.lit(True).alias("_is_grid"))
    obs = instants.withColumn("_is_grid", F.lit(False))
    both = with_halo(grid.unionByName(obs), "formatted_date", lookback_us=max_age_us, slice_hours=slice_hours)
    frame = seen_so_far(["station_id"])
    obs_us = F.when(~F.col("_is_grid"), F.col("_us"))
    looked = both.select(
        "station_id",
        "formatted_date",
        "_us",
        "_home",
        "_is_grid",
        F.max(obs_us).over(frame).alias("_src_us"),
        F.max_by(F.when(~F.col("_is_grid"), F.col("_t")), obs_us).over(frame).alias("temperature_c"),
    ).where(F.col("_home") & F.col("_is_grid"))
    recent = F.col("_us") - F.col("_src_us") < max_age_us
    return looked.select(
        "station_id",
        F.col("formatted_date").alias("hour"),
        F.when(recent, F.timestamp_micros("_src_us")).alias("source_time"),
        F.when(recent, F.col("temperature_c")).alias("temperature_c"),
    )


def temperature_gap_fill(dedup: DataFrame, reach_us: int = 3 * MICROS_PER_HOUR, slice_hours: int = 24) -> DataFrame:
    """Linear interpolation in time of missing temperatures between known neighbours within 3 h."""
    timed = dedup.where(F.col("formatted_date").isNotNull())
    known = (
        timed.where(F.col("temperature_c").isNotNull())
        .groupBy("station_id", "formatted_date")
        .agg(F.avg("temperature_c").alias("_v"))
        .withColumn("_is_target", F.lit(False))
    )
    targets = (
        timed.where(F.col("temperature_c").isNull())
        .select("station_id", "formatted_date")
        .distinct()
        .select("station_id", "formatted_date", F.lit(None).cast("double").alias("_v"), F.lit(True).alias("_is_target"))
    )
    both = with_halo(known.unionByName(targets), "formatted_date", lookback_us=reach_us, lookahead_us=reach_us,
                     slice_hours=slice_hours)
    known_us = F.when(~F.col("_is_target"), F.col("_us"))
    known_v = F.when(~F.col("_is_target"), F.col("_v"))
    # Both frames only grow: the later side is scanned from the end of the slice.
    before = sliced_window(["station_id"]).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("station_id", "_slice").orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, -1)
    looked = both.select(
        "station_id",
        "formatted_date",
        "_us",
        "_home",
        "_is_target",
        F.max(known_us).over(before).alias("_p_us"),
        F.max_by(known_v, known_us).over(before).alias("_p_v"),
        F.min(known_us).over(after).alias("_n_us"),
        F.min_by(known_v, known_us).over(after).alias("_n_v"),
    ).where(F.col("_home") & F.col("_is_target"))
    frac = (F.col("_us") - F.col("_p_us")) / (F.col("_n_us") - F.col("_p_us"))
    near = (F.col("_us") - F.col("_p_us") <= reach_us) & (F.col("_n_us") - F.col("_us") <= reach_us)
    value = F.col("_p_v") + (F.col("_n_v") - F.col("_p_v")) * frac
    filled = looked.select("station_id", "formatted_date", F.when(near, value).alias("filled_temperature_c"))
    rows = timed.where(F.col("temperature_c").isNull()).select("first_file_id", "first_line_no", "station_id", "formatted_date")
    return rows.join(filled, ["station_id", "formatted_date"], "inner").select(
        "first_file_id", "first_line_no", "station_id", "formatted_date", "filled_temperature_c"
    )


def precip_spells(clean: DataFrame, max_gap_us: int = 3 * MICROS_PER_HOUR, slice_hours: int = 24) -> DataFrame:
    """Maximal runs of wet instants (no dry instant between, no gap above 3 h)."""
    instants = clean.groupBy("station_id", "formatted_date").agg(
        (F.count("precip_type") > 0).alias("_wet")
    )
    sliced = with_halo(instants, "formatted_date", lookback_us=max_gap_us, slice_hours=slice_hours)
    w = sliced_window(["station_id"])
    flagged = sliced.select(
        "station_id",
        "formatted_date",
        "_us",
        "_slice",
        "_home",
        "_wet",
        F.lag("_us").over(w).alias("_prev_us"),
        F.lag("_wet").over(w).alias("_prev_wet"),
    ).where(F.col("_home"))
    starts = flagged.withColumn(
        "_start",
        F.col("_wet")
        & (
            F.col("_prev_us").isNull()
            | ~F.col("_prev_wet")
            | ((F.col("_us") - F.col("_prev_us")) > F.lit(max_gap_us))
        ),
    )
    scanned = slice_scan(starts, ["station_id"], F.when(F.col("_start"), F.col("_us")), "_spell_us")
    wet = scanned.where(F.col("_wet")).select("station_id", "formatted_date", "_us", "_spell_us")
    spans = wet.groupBy("station_id", "_spell_us").agg(
        F.max("_us").alias("_end_us"), F.count(F.lit(1)).alias("wet_instants")
    )
    typed_rows = clean.where(F.col("precip_type").isNotNull()).select("station_id", "formatted_date", "precip_type")
    types = (
        typed_rows.join(wet.select("station_id", "formatted_date", "_spell_us"), ["station_id", "formatted_date"], "inner")
        .groupBy("station_id", "_spell_us")
        .agg(mode_smallest("precip_type").alias("main_type"))
    )
    return spans.join(types, ["station_id", "_spell_us"], "left").select(
        "station_id",
        F.timestamp_micros("_spell_us").alias("spell_start"),
        F.timestamp_micros("_end_us").alias("spell_end"),
        "wet_instants",
        "main_type",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def run_pressure_tendency_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pressure_tendency(load_clean(spark, tables_dir, materialise=True))


def run_hourly_grid_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_grid_asof(load_clean(spark, tables_dir, materialise=True))


def run_temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_gap_fill(shared(deduplicate_readings(load_typed(spark, tables_dir))))


def run_precip_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precip_spells(load_clean(spark, tables_dir, materialise=True))
