"""What each delivery did to the tables: the monthly table as every daily run saw it, and the weight of single archives.

Both work on distinct readings with a summary of where their copies came from, then on one small row per month and day
or per archive and day. No past run is computed again, and no archive is taken out and put back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import utc_day, utc_month
from ..sources.readings import CONTENT_COLUMNS
from .cleaning import complete_readings, load_typed, shared
from .weather import MONTHLY_MEANS

DAY_MEANS = [  # measure, its mean over the whole day, its mean without one archive
    ("temperature_c", "avg_temperature_c", "temperature_without_c"),
    ("humidity", "avg_humidity", "humidity_without"),
    ("wind_speed_kmh", "avg_wind_speed_kmh", "wind_without_kmh"),
]


def monthly_run_history(typed: DataFrame) -> DataFrame:
    """The monthly means and mode each daily run would have computed, for the months that run changed.

    A run sees the lines ingested up to the end of its UTC day. A reading enters the months on the day its first copy
    arrived, so each month's counts and sums per run day are added up along the days. The running mode needs no counts
    per text and day: a text's count only ever grows, so the largest count reached by any text so far is the largest
    one now, and the smallest text that reached it is the mode.
    """
    first = complete_readings(typed).groupBy(*CONTENT_COLUMNS).agg(F.min(utc_day("ingested_at")).alias("run_day"))
    arrived = first.withColumn("month", utc_month("formatted_date"))
    measures = [m for m, _ in MONTHLY_MEANS]
    by_text = arrived.groupBy("month", "run_day", "precip_type").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(m).alias(f"n_{m}") for m in measures], *[F.sum(m).alias(m) for m in measures]
    )
    of_text = Window.partitionBy("month", "precip_type").orderBy("run_day")
    reached = by_text.withColumn("reached", F.struct((-F.sum("n").over(of_text)).alias("rank"), "precip_type"))
    totals = ["n", *measures, *[f"n_{m}" for m in measures]]
    by_day = shared(reached).groupBy("month", "run_day").agg(
        *[F.sum(c).alias(c) for c in totals], F.min(F.when(F.col("precip_type").isNotNull(), F.col("reached"))).alias("reached")
    )
    of_month = Window.partitionBy("month").orderBy("run_day")
    so_far = by_day.select(
        "run_day", "month", *[F.sum(c).over(of_month).alias(c) for c in totals], F.min("reached").over(of_month).alias("reached")
    )
    return so_far.select(
        "run_day",
        "month",
        F.col("n").alias("reading_count"),
        *[F.try_divide(m, f"n_{m}").alias(mean) for m, mean in MONTHLY_MEANS],
        F.col("reached.precip_type").alias("mode_precip_type"),
    )


def archive_day_influence(typed: DataFrame) -> DataFrame:
    """How each UTC day's means move when one archive's own readings are left out.

    An archive owns a reading when no other archive holds a copy. The mean of the rest adds up the archives before it
    and those after it, instead of taking its own sum away: a faulty value of 1e20 would leave nothing of the others'
    sum. Readings without an owner are one more member of the day, which is never left out.
    """
    distinct = complete_readings(typed).groupBy(*CONTENT_COLUMNS).agg(
        F.min("file_id").alias("file_id"), F.max("file_id").alias("_last")
    )
    owned = distinct.withColumn("file_id", F.when(F.col("file_id") == F.col("_last"), F.col("file_id")))
    sums = owned.groupBy(utc_day("formatted_date").alias("day"), "file_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m, _, _ in DAY_MEANS]
    )

    def both_sides(column: str) -> F.Column:
        sides = (Window.partitionBy("day").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                 for order in (F.asc_nulls_first("file_id"), F.desc_nulls_last("file_id")))
        before, after = (F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)
        return before + after

    members = sums.select(
        "*", both_sides("n").alias("rest"), *[both_sides(m).alias(f"rest_{m}") for m, _, _ in DAY_MEANS]
    )
    return members.where("file_id IS NOT NULL").select(
        "file_id",
        "day",
        F.col("n").alias("sole_readings"),
        (F.col("n") + F.col("rest")).alias("day_readings"),
        *[((F.col(m) + F.col(f"rest_{m}")) / (F.col("n") + F.col("rest"))).alias(mean) for m, mean, _ in DAY_MEANS],
        *[F.when(F.col("rest") > 0, F.try_divide(f"rest_{m}", "rest")).alias(without) for m, _, without in DAY_MEANS],
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def run_monthly_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_run_history(load_typed(spark, tables_dir))


def run_archive_day_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_day_influence(load_typed(spark, tables_dir))
