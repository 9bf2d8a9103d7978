"""Structured Streaming jobs over the raw readings stream.

Every job is restartable: stream progress lives in the query checkpoint, and
output goes either to Spark's exactly-once file sink, or through
``foreachBatch`` into tables whose commits are keyed by the micro-batch id, so
a batch replayed after a stop is recognised and skipped (see
``sources.sinks.append_batch``).

State: deduplication keeps one key per distinct reading; hourly, sliding and
session aggregates keep one entry per window. Jobs that must accept rows of any
lateness keep that state without a watermark by design; the daily job with a
two-day watermark bounds it and drops rows behind the watermark.

Each ``start_*`` function takes the raw stream and returns a started query;
``trigger`` defaults to processing everything available, then stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.predicates import above, outside
from ..functions.timeparse import hours_between, utc_month
from ..operators.dedup import first_copies, null_safe_equal_on
from ..operators.timeslice import MICROS_PER_HOUR, sliced_window, with_halo
from ..plans.cleaning import clean_observations, complete_readings
from ..plans.store import current_store, fresh_aggregates, upsert
from ..sources.readings import CONTENT_COLUMNS, SOURCE_ORDER, TYPED_COLUMNS, typed_readings
from ..sources.sinks import (
    append_batch,
    committed_batch,
    latest_per_key,
    publish,
    read_appended,
    read_published,
)

AVAILABLE_NOW = {"availableNow": True}


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def _batch_key(epoch: int) -> str:
    return f"batch-{epoch}"


# ---------------------------------------------------------------------------
# Typed ingest
# ---------------------------------------------------------------------------


def start_typed_ingest(raw: DataFrame, source_files: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every typed line to a Parquet table, exactly once across restarts."""
    typed = typed_readings(raw, source_files).select(*TYPED_COLUMNS)
    writer = typed.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


# ---------------------------------------------------------------------------
# First-arrival deduplication and alerts
# ---------------------------------------------------------------------------

DISTINCT_TABLE = "distinct_readings"
ALERT_TABLE = "alerts"


def _day_key() -> F.Column:
    """(station, UTC day) bucket of a content; a missing time gets its own bucket."""
    return F.coalesce(F.to_date("formatted_date"), F.lit("0001-01-01").cast("date"))


def _new_contents(spark: SparkSession, batch_firsts: DataFrame, root: str, table: str) -> DataFrame:
    """Batch contents not emitted before.

    Equal contents share station and UTC day, so only emitted contents of the
    (station, day) keys the batch touches take part in the anti join: the
    batch's key set is small and broadcast by adaptive execution, so the
    emitted history is filtered while it is scanned instead of being shuffled.
    """
    seen = read_appended(spark, root, table)
    if seen is None:
        return batch_firsts
    keys = batch_firsts.select("station_id", _day_key().alias("_k")).distinct()
    seen_keys = (
        seen.select(*CONTENT_COLUMNS)
        .withColumn("_k", _day_key())
        .join(keys, ["station_id", "_k"], "left_semi")
        .drop("_k")
    )
    return batch_firsts.join(seen_keys, null_safe_equal_on(batch_firsts, seen_keys, CONTENT_COLUMNS), "left_anti")


def start_first_arrivals(raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, trigger=None):
    """Emit each distinct reading once, with the position of its earliest copy.

    Within a batch, copies collapse to their earliest position (a partial
    aggregate); contents already emitted by earlier batches are removed by an
    anti join against the emitted table. The stream arrives in ingest order,
    so the first batch holding a content holds its earliest copy.
    """
    typed = typed_readings(raw, source_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if committed_batch(spark, root, key):
            return
        firsts = first_copies(batch, CONTENT_COLUMNS, SOURCE_ORDER, count_col=None)
        new = _new_contents(spark, firsts, root, DISTINCT_TABLE).select(
            *CONTENT_COLUMNS, "first_file_id", "first_line_no", F.col("first_ingested_at")
        )
        append_batch(spark, root, {DISTINCT_TABLE: new}, key)

    writer = typed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def alert_kind() -> F.Column:
    wind = above("wind_speed_kmh", 100)
    temp = outside("temperature_c", -50, 50)
    return F.when(wind & temp, "both").when(wind, "wind").when(temp, "temperature")


def start_threshold_alerts(raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, trigger=None):
    """One alert per distinct clean reading crossing a wind or temperature threshold.

    Whether a reading alerts depends only on its content, so the alerts table
    itself is the set of alerting contents already seen.
    """
    typed = complete_readings(typed_readings(raw, source_files))

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if committed_batch(spark, root, key):
            return
        firsts = first_copies(batch, CONTENT_COLUMNS, SOURCE_ORDER, count_col=None).withColumn("alert", alert_kind())
        alerting = firsts.where(F.col("alert").isNotNull())
        new = _new_contents(spark, alerting, root, ALERT_TABLE)
        append_batch(spark, root, {ALERT_TABLE: new}, key)

    writer = typed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = read_appended(spark, root, ALERT_TABLE)
    return alerts.select(
        F.col("first_file_id").alias("src_file_id"),
        F.col("first_line_no").alias("src_line_no"),
        "station_id",
        "formatted_date",
        "alert",
        "temperature_c",
        "wind_speed_kmh",
    )


# ---------------------------------------------------------------------------
# Windowed aggregates
# ---------------------------------------------------------------------------

HOURLY_TABLE = "hourly_means"
HOUR_PARTS_TABLE = "sliding_24h_hours"
SLIDING_TABLE = "sliding_24h"
SESSION_TABLE = "precip_sessions"


def _distinct_clean(raw: DataFrame, source_files: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming distinct complete readings; 0.0 and -0.0 are one value.

    State: one key per content, with a ``watermark`` only of those not behind it.
    """
    typed = complete_readings(typed_readings(raw, source_files))
    if watermark:
        typed = typed.withWatermark("formatted_date", watermark)
    measures = {name: F.col(name) + F.lit(0.0) for name, kind in typed.dtypes if kind == "double"}
    return typed.withColumns(measures).dropDuplicates(CONTENT_COLUMNS)


def _append_updates(root: str, table: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        append_batch(batch.sparkSession, root, {table: batch.withColumn("_batch", F.lit(epoch))}, _batch_key(epoch))

    return handle


def start_hourly_means(raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, trigger=None):
    """Tumbling one-hour event-time windows per station, updated as late rows arrive."""
    agg = _distinct_clean(raw, source_files).groupBy("station_id", F.window("formatted_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )
    out = agg.select(
        "station_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "readings",
        "avg_temperature_c",
        "avg_wind_speed_kmh",
    )
    writer = out.writeStream.outputMode("update").foreachBatch(_append_updates(root, HOURLY_TABLE))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def sliding_windows(hours: DataFrame, width: int = 24, slice_hours: int = 7 * 24) -> DataFrame:
    """Windows of ``width`` hours starting every whole hour, put together from hourly parts.

    ``hours`` has one row per station and ``hour`` with a reading. ``_batch`` of a
    window is the latest one of its hours.
    """
    reach_us = (width - 1) * MICROS_PER_HOUR
    one_day, one_hour = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 HOUR")
    first_day = F.date_trunc("day", F.col("hour") - F.expr(f"INTERVAL {width - 1} HOURS"))
    spans = hours.select("station_id", first_day.alias("_from"), F.date_trunc("day", "hour").alias("_to")).distinct()
    days = spans.select("station_id", F.explode(F.sequence("_from", "_to", one_day)).alias("_day")).distinct()
    starts = days.select(
        "station_id", F.explode(F.sequence(F.col("_day"), F.col("_day") + one_day - one_hour, one_hour)).alias("hour")
    )
    grid = hours.unionByName(starts, allowMissingColumns=True).groupBy("station_id", "hour").agg(
        *[F.max(c).alias(c) for c in ("readings", "temperature_sum", "max_wind_speed_kmh", "_batch")]
    )
    frame = sliced_window(["station_id"]).rangeBetween(0, reach_us)
    windows = with_halo(grid, "hour", lookahead_us=reach_us, slice_hours=slice_hours).select(
        "station_id",
        F.col("hour").alias("window_start"),
        F.sum("readings").over(frame).alias("readings"),
        (F.sum("temperature_sum").over(frame) / F.sum("readings").over(frame)).alias("avg_temperature_c"),
        F.max("max_wind_speed_kmh").over(frame).alias("max_wind_speed_kmh"),
        F.max("_batch").over(frame).alias("_batch"),
        "_home",
    )
    return windows.where(F.col("_home") & F.col("readings").isNotNull()).drop("_home")


def start_sliding_24h(raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, trigger=None):
    """24-hour windows starting every whole hour, per station, updated as rows arrive.

    A reading counts in 24 windows, so the stream keeps sums per hour. Each batch
    writes the hours it changed, and the windows that hold one of them.
    """
    agg = _distinct_clean(raw, source_files).groupBy("station_id", F.window("formatted_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
    )
    out = agg.select("station_id", F.col("window.start").alias("hour"), "readings", "temperature_sum", "max_wind_speed_kmh")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if committed_batch(spark, root, key):
            return
        changed = batch.withColumn("_batch", F.lit(epoch)).persist()
        try:
            hours = changed
            earlier = read_appended(spark, root, HOUR_PARTS_TABLE)
            if earlier is not None:
                # Windows that hold a changed hour reach into the days beside it.
                near = changed.select("station_id", F.explode(F.array(*[F.date_add("hour", n) for n in (-1, 0, 1)])).alias("_day")).distinct()
                beside = earlier.withColumn("_day", F.to_date("hour")).join(near, ["station_id", "_day"], "left_semi").drop("_day")
                hours = latest_per_key(beside.unionByName(changed).withColumn("_last", F.col("_batch")), ["station_id", "hour"], "_last")
            windows = sliding_windows(hours).where(F.col("_batch") == epoch)
            append_batch(spark, root, {HOUR_PARTS_TABLE: changed, SLIDING_TABLE: windows}, key)
        finally:
            changed.unpersist()

    writer = out.writeStream.outputMode("update").foreachBatch(handle)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_latest(spark: SparkSession, root: str, table: str, keys) -> DataFrame:
    """Current value of every window: the last update written for its key."""
    return latest_per_key(read_appended(spark, root, table), keys, "_batch")


def start_precip_sessions(raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, trigger=None):
    """Session windows of wet readings per station, closing after a gap above 3 hours.

    A late row can merge two sessions into one, so the full session table is
    emitted each trigger (complete mode) and published as a new version.
    """
    wet = _distinct_clean(raw, source_files).where(F.col("precip_type").isNotNull())
    agg = wet.groupBy("station_id", F.session_window("formatted_date", "3 hours")).agg(
        F.min("formatted_date").alias("session_start"),
        F.max("formatted_date").alias("session_end"),
        F.count(F.lit(1)).alias("wet_rows"),
    )
    out = agg.select("station_id", "session_start", "session_end", "wet_rows")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if not committed_batch(spark, root, key):
            publish(spark, root, {SESSION_TABLE: batch}, batch_key=key)

    writer = out.writeStream.outputMode("complete").foreachBatch(handle)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def start_watermark_daily_means(
    raw: DataFrame, source_files: DataFrame, out: str, checkpoint: str, watermark: str = "2 days", trigger=None
):
    """Per-station UTC-day means of distinct readings with an event-time watermark.

    Rows whose day is older than the watermark (latest event time seen minus
    two days) are dropped as too late; a day is written once, when the
    watermark passes its end, to an append-only Parquet table.
    """
    rows = _distinct_clean(raw, source_files, watermark)
    agg = rows.groupBy("station_id", F.window("formatted_date", "1 day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )
    result = agg.select(
        "station_id",
        F.to_date(F.col("window.start")).alias("day"),
        "readings",
        "avg_temperature_c",
        "avg_humidity",
        "avg_wind_speed_kmh",
    )
    writer = result.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


# ---------------------------------------------------------------------------
# Routing by lateness
# ---------------------------------------------------------------------------

ROUTES = ["main", "late", "invalid"]


def start_late_quarantine(
    raw: DataFrame, source_files: DataFrame, root: str, checkpoint: str, late_hours: float = 48.0, trigger=None
):
    """Route each typed line to the main, late or invalid table by its delay."""
    typed = typed_readings(raw, source_files)
    delay = hours_between("ingested_at", "formatted_date")
    routed = typed.select(
        "file_id",
        "line_no",
        "station_id",
        "formatted_date",
        "ingested_at",
        delay.alias("delay_hours"),
        F.when(F.col("formatted_date").isNull(), "invalid").when(delay > F.lit(late_hours), "late").otherwise("main").alias(
            "route"
        ),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if committed_batch(spark, root, key):
            return
        staged = batch.persist()
        try:
            frames = {f"{r}_readings": staged.where(F.col("route") == r) for r in ROUTES}
            append_batch(spark, root, frames, key)
        finally:
            staged.unpersist()

    writer = routed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    schema = (
        "file_id bigint, line_no bigint, station_id bigint, formatted_date timestamp, ingested_at timestamp, "
        "delay_hours double, route string"
    )
    parts = [read_appended(spark, root, f"{r}_readings", schema) for r in ROUTES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Store upkeep
# ---------------------------------------------------------------------------

HISTORY_TABLE = "typed_history"
STORE_TABLE = "station_month_store"


def start_monthly_upsert(
    raw: DataFrame, source_files: DataFrame, seed_store: DataFrame, root: str, checkpoint: str, trigger=None
):
    """Merge every batch's touched station-months into the store.

    Each batch appends its typed lines to the job's history and recomputes the
    station-months it touches from the whole history of those station-months,
    then publishes the batch's history and the merged store in one commit
    keyed by the batch id, so a replayed batch neither double counts nor
    loses a key.
    """
    typed = typed_readings(raw, source_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(epoch)
        if committed_batch(spark, root, key):
            return
        staged = batch.persist()
        try:
            touched = (
                staged.where(F.col("formatted_date").isNotNull())
                .select("station_id", utc_month("formatted_date").alias("month"))
                .distinct()
            )
            history = read_appended(spark, root, HISTORY_TABLE)
            rows = staged if history is None else history.unionByName(staged)
            affected = rows.withColumn("month", utc_month("formatted_date")).join(
                touched, ["station_id", "month"], "left_semi"
            ).drop("month")
            fresh = fresh_aggregates(clean_observations(affected))
            merged = upsert(current_store(spark, root, seed_store), fresh)
            publish(spark, root, {HISTORY_TABLE: staged, STORE_TABLE: merged}, batch_key=key)
        finally:
            staged.unpersist()

    writer = typed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_store(spark: SparkSession, root: str, seed_store: DataFrame) -> DataFrame:
    published = read_published(spark, root, STORE_TABLE)
    return current_store(spark, root, seed_store) if published is None else published
