"""The station-month store: preview, upsert and incremental refresh.

The store holds one row per (station_id, month) with that month's aggregates
and the time the row was written. Fresh aggregates are merged by key: fresh
keys replace their store rows, other store rows stay untouched. A merge is an
anti join plus a union, published as a new store version together with the
ingest watermark it covers (see ``sources.sinks``), so a merge stopped at any
point leaves the previous store and watermark visible, and a rerun resumes
from the recorded watermark without losing or repeating keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import utc_month
from ..session import job_path, utc_session
from ..sources import tables
from ..sources.readings import typed_readings
from ..sources.sinks import publish, read_published
from .cleaning import clean_observations, load_clean
from .weather import MONTHLY_MEANS, station_monthly_weather

KEYS = ["station_id", "month"]
VALUE_COLUMNS = ["reading_count"] + [o for _, o in MONTHLY_MEANS] + ["mode_precip_type"]
STORE_COLUMNS = KEYS + VALUE_COLUMNS + ["loaded_at"]
STORE_TABLE = "station_month_store"
PROGRESS_TABLE = "ingest_progress"


def fresh_aggregates(clean: DataFrame) -> DataFrame:
    """Store-shaped aggregates (without loaded_at) per station and month."""
    return station_monthly_weather(clean).select(*KEYS, *VALUE_COLUMNS)


def _close(a: Column, b: Column, rel: float) -> Column:
    both_null = a.isNull() & b.isNull()
    near = (a.isNotNull() & b.isNotNull()) & (
        (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    )
    return both_null | near


def change_preview(fresh: DataFrame, store: DataFrame, rel: float = 1e-9) -> DataFrame:
    """What a merge of ``fresh`` into ``store`` would do, key by key."""
    f = fresh.select(*KEYS, *[F.col(c).alias(f"f_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_f"))
    s = store.select(*KEYS, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_s"))
    j = f.join(s, KEYS, "full_outer")
    same = F.col("f_reading_count").eqNullSafe(F.col("s_reading_count")) & F.col("f_mode_precip_type").eqNullSafe(
        F.col("s_mode_precip_type")
    )
    for _, c in MONTHLY_MEANS:
        same = same & _close(F.col(f"f_{c}"), F.col(f"s_{c}"), rel)
    change = (
        F.when(F.col("_s").isNull(), F.lit("insert"))
        .when(F.col("_f").isNull(), F.lit("store_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return j.select(
        *KEYS,
        change.alias("change"),
        F.col("f_reading_count").alias("fresh_count"),
        F.col("s_reading_count").alias("stored_count"),
        (F.col("f_avg_temperature_c") - F.col("s_avg_temperature_c")).alias("temp_delta"),
    )


def upsert(store: DataFrame, fresh: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Store rows of untouched keys, plus every fresh row stamped ``loaded_at``
    (default: the time the merge runs)."""
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    stamped = fresh.select(*KEYS, *VALUE_COLUMNS, stamp.cast("timestamp").alias("loaded_at"))
    untouched = store.select(*STORE_COLUMNS).join(fresh.select(*KEYS), KEYS, "left_anti")
    return untouched.unionByName(stamped)


def current_store(spark: SparkSession, root: str, seed: DataFrame) -> DataFrame:
    """The latest published store under ``root``, or ``seed`` before the first merge."""
    published = read_published(spark, root, STORE_TABLE)
    return seed.select(*STORE_COLUMNS) if published is None else published.select(*STORE_COLUMNS)


def merge_into_store(spark: SparkSession, root: str, seed: DataFrame, fresh: DataFrame, extra=None) -> DataFrame:
    """Upsert ``fresh`` into the store under ``root`` and publish the new version."""
    merged = upsert(current_store(spark, root, seed), fresh)
    frames = {STORE_TABLE: merged}
    frames.update(extra or {})
    publish(spark, root, frames)
    return read_published(spark, root, STORE_TABLE)


def recorded_watermark(spark: SparkSession, root: str) -> str | None:
    """The highest ingest time already merged, as UTC text, or None."""
    progress = read_published(spark, root, PROGRESS_TABLE)
    if progress is None:
        return None
    row = progress.select(F.date_format("max_ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()
    return None if row is None else row["m"]


def incremental_refresh(
    spark: SparkSession,
    root: str,
    raw: DataFrame,
    source_files: DataFrame,
    seed: DataFrame,
    since: str,
) -> DataFrame:
    """Recompute only the station-months touched by lines ingested after the watermark.

    The first run takes lines with ingested_at >= ``since`` (UTC text such as
    '2024-07-01 00:00:00'); later runs take lines from the recorded watermark on.
    Lines at the watermark itself are taken again, because another archive may
    have landed with the same ingest time; replacing a key twice changes nothing. Touched station-months are recomputed from all
    their lines (old and new), restricting the deduplicating shuffle to those
    station-months only.
    """
    utc_session(spark)
    typed = typed_readings(raw, source_files)
    new = typed.where(F.col("ingested_at") >= F.to_timestamp(F.lit(recorded_watermark(spark, root) or since)))
    touched = new.where(F.col("formatted_date").isNotNull()).select("station_id", utc_month("formatted_date").alias("month")).distinct()
    affected = typed.withColumn("month", utc_month("formatted_date")).join(touched, KEYS, "left_semi").drop("month")
    fresh = fresh_aggregates(clean_observations(affected))
    progress = new.agg(F.max("ingested_at").alias("max_ingested_at")).checkpoint(eager=True)
    if progress.first()["max_ingested_at"] is None:
        return current_store(spark, root, seed)
    return merge_into_store(spark, root, seed, fresh, extra={PROGRESS_TABLE: progress})


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def store_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job keeps its copy of the store for one landed table set."""
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return job_path(spark, "stores", job, tag)


def _seed(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.STATION_MONTH_STORE)


def run_store_change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_preview(fresh_aggregates(load_clean(spark, tables_dir)), _seed(spark, tables_dir))


def run_station_monthly_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    fresh = fresh_aggregates(load_clean(spark, tables_dir))
    root = store_root(spark, tables_dir, "station_monthly_merge")
    return merge_into_store(spark, root, _seed(spark, tables_dir), fresh)


INCREMENTAL_SINCE = "2024-07-01 00:00:00"


def run_station_monthly_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    root = store_root(spark, tables_dir, "station_monthly_incremental")
    return incremental_refresh(
        spark,
        root,
        tables.load_readings(spark, tables_dir),
        tables.load(spark, tables_dir, tables.SOURCE_FILES),
        _seed(spark, tables_dir),
        INCREMENTAL_SINCE,
    )
