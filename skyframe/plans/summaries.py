"""Approximate and robust summaries: per-group quantiles, distinct instants,
frequent sky conditions, and sigma-clipped monthly means.

The approximate ones use Spark's mergeable sketches (Greenwald-Khanna
quantile summaries, HyperLogLog++), which are combined map-side, so a group of
any size is summarised without being gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import utc_day, utc_month
from .cleaning import load_clean, shared
from .stations import normalised_condition

QUANTILES = [0.5, 0.9, 0.99]


def approx_station_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 of temperature and wind per station and month.

    ``percentile_approx`` returns a value of the group whose rank is within
    n / accuracy of the target rank.
    """
    agg = clean.groupBy("station_id", utc_month("formatted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature_c", QUANTILES, accuracy).alias("_t"),
        F.percentile_approx("wind_speed_kmh", QUANTILES, accuracy).alias("_w"),
    )
    return agg.select(
        "station_id",
        "month",
        "readings",
        *[F.col("_t")[i].alias(f"temp_p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
        *[F.col("_w")[i].alias(f"wind_p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def approx_daily_distinct_instants(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (station, instant) pairs per UTC day."""
    agg = clean.groupBy(utc_day("formatted_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.struct("station_id", "formatted_date"), rsd).alias("_est"),
    )
    return agg.select("day", "readings", F.least(F.col("_est"), F.col("readings")).alias("distinct_instants"))


def condition_heavy_hitters(clean: DataFrame, share: float = 0.045) -> DataFrame:
    """Conditions holding at least ``share`` of a month's rows with a condition.

    Counts are combined map-side per (month, condition), so the per-month
    totals and the threshold need no sketch: the listed counts are exact,
    which is within any error bound, and the 4.5% cut sits between the
    must-list (5%) and must-not-list (4%) shares.
    """
    cond = clean.select(utc_month("formatted_date").alias("month"), normalised_condition("summary").alias("condition"))
    counts = (
        cond.where(F.col("condition").isNotNull() & (F.col("condition") != ""))
        .groupBy("month", "condition")
        .agg(F.count(F.lit(1)).alias("est_readings"))
    )
    totals = counts.groupBy("month").agg(F.sum("est_readings").alias("_n"))
    return (
        counts.join(totals, "month", "inner")
        .where(F.col("est_readings") >= F.col("_n") * F.lit(share))
        .select("month", "condition", "est_readings")
    )


def sigma_clipped_monthly_means(clean: DataFrame, k: float = 3.0) -> DataFrame:
    """Mean and population std of temperature per station-month after repeated k-sigma clipping.

    Equal values are clipped together, so the passes run over one row per
    (station, month, distinct value) with its multiplicity. A month from which a pass
    removes nothing is settled; only the kept values of the others go into the next pass.
    """
    keys = ["station_id", "month"]
    of_month = Window.partitionBy(*keys)
    values = clean.groupBy("station_id", utc_month("formatted_date").alias("month"), F.col("temperature_c").alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    values, settled = values.withColumn("_all", F.sum("n").over(of_month)), []
    while True:
        kept = F.sum("n").over(of_month)
        # Population std from deviations about the mean (two passes, for accuracy).
        marked = (
            values.withColumn("_m", F.sum(F.col("v") * F.col("n")).over(of_month) / kept)
            .withColumn("_s", F.sqrt(F.sum(F.pow(F.col("v") - F.col("_m"), 2) * F.col("n")).over(of_month) / kept))
            .withColumn("_drop", F.coalesce(F.abs(F.col("v") - F.col("_m")) > F.lit(k) * F.col("_s"), F.lit(False)))
            .withColumn("_open", F.max("_drop").over(of_month))
        )
        marked = shared(marked)
        settled.append(marked.where("NOT _open"))
        values = marked.where("_open AND NOT _drop").select(*keys, "v", "n", "_all")
        if values.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).groupBy(*keys).agg(
        F.sum("n").alias("kept"), (F.first("_all") - F.sum("n")).alias("removed"), F.first("_m").alias("mean_c"), F.first("_s").alias("std_c")
    )


def run_approx_station_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_station_quantiles(load_clean(spark, tables_dir))


def run_approx_daily_distinct_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_instants(load_clean(spark, tables_dir))


def run_approx_condition_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_heavy_hitters(load_clean(spark, tables_dir))


def run_sigma_clipped_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sigma_clipped_monthly_means(load_clean(spark, tables_dir))

