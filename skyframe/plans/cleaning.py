"""From raw lines to the clean observation set both output tables share.

    raw lines ─semi join manifest─► typed ─► dedup by content ─► drop incomplete ─► clean

A reading's *content* is everything but where it came from: station, UTC
instant, the two texts and the measures. Two lines with the same content are
one reading, whichever archive they came from; the surviving copy is the first
in source order (ingest time, archive, line). Rows lacking a time or a required
measure are removed; removed rows are kept aside with their reason by
``reading_quarantine`` rather than lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.predicates import all_present
from ..functions.timeparse import parse_utc, time_form
from ..operators.dedup import first_copies, null_safe_equal_on
from ..session import job_path, shared_dir, utc_session
from ..sources import tables
from ..sources.manifest import archive_member_check as _member_check
from ..sources.manifest import latest_deliveries, require_ingestable
from ..sources.readings import (
    CONTENT_COLUMNS,
    REQUIRED_MEASURES,
    SOURCE_ORDER,
    TYPED_COLUMNS,
    typed_readings,
)
from ..sources.sinks import publish, read_published

CLEAN_COLUMNS = CONTENT_COLUMNS + ["src_file_id", "src_line_no"]


def deduplicate_readings(typed: DataFrame) -> DataFrame:
    """One row per distinct content with its copy count and first source position."""
    out = first_copies(typed, CONTENT_COLUMNS, SOURCE_ORDER, count_col="copies")
    return out.select(*CONTENT_COLUMNS, "copies", "first_file_id", "first_line_no")


def complete_readings(df: DataFrame) -> DataFrame:
    """Rows having an observation time and every required measure.

    The typed values pass through ``inline``, which makes the filter read them.
    Without it the filter moves below the typing and types its columns again.
    """
    typed = df.select(F.inline(F.array(F.struct(*df.columns))))
    return typed.where(all_present("formatted_date", *REQUIRED_MEASURES))


def clean_observations(typed: DataFrame, carry=()) -> DataFrame:
    """Distinct, complete readings with the source position of their first copy.

    The completeness filter only reads content columns, so it is applied before
    the deduplicating shuffle (same result, less data moved). ``carry`` columns
    of the typed rows (such as the raw time text) are taken from the first copy.
    """
    out = first_copies(complete_readings(typed), CONTENT_COLUMNS, SOURCE_ORDER, carry=carry, count_col=None)
    extra = [F.col(f"first_{c}").alias(c) for c in carry]
    return out.select(
        *CONTENT_COLUMNS,
        F.col("first_file_id").alias("src_file_id"),
        F.col("first_line_no").alias("src_line_no"),
        *extra,
    )


def reading_quarantine(typed_with_raw: DataFrame) -> DataFrame:
    """Every typed row cleaning removes, with its reason.

    Rows that are not the earliest copy of their content are 'duplicate'; the
    earliest copy is 'no_time' or 'missing_measure' when incomplete. Exact
    copies of one line are counted per (content, position) map-side, joined to
    the first position of their content, and re-expanded to one row each.
    """
    position = ["ingested_at", "file_id", "line_no"]
    per_position = typed_with_raw.groupBy(*CONTENT_COLUMNS, *position, "raw_formatted_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    firsts = first_copies(typed_with_raw, CONTENT_COLUMNS, SOURCE_ORDER, count_col=None, prefix="_first_")
    joined = per_position.join(firsts, null_safe_equal_on(per_position, firsts, CONTENT_COLUMNS), "inner")
    is_first = (
        (per_position["ingested_at"] == F.col("_first_ingested_at"))
        & (per_position["file_id"] == F.col("_first_file_id"))
        & (per_position["line_no"] == F.col("_first_line_no"))
    )
    incomplete_reason = (
        F.when(per_position["formatted_date"].isNull(), F.lit("no_time"))
        .when(~all_present(*[per_position[c] for c in REQUIRED_MEASURES]), F.lit("missing_measure"))
    )
    dup_count = F.col("_n") - F.when(is_first, F.lit(1)).otherwise(F.lit(0))
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), dup_count.cast("int")),
        F.when(is_first & incomplete_reason.isNotNull(), F.array(incomplete_reason)).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return joined.select(
        per_position["file_id"],
        per_position["line_no"],
        per_position["ingested_at"],
        F.col("raw_formatted_date"),
        F.explode(reasons).alias("reason"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables
# ---------------------------------------------------------------------------


def shared(df: DataFrame) -> DataFrame:
    """Materialise an intermediate that several branches of one plan read.

    Without it each branch re-plans its own scan and deduplicating shuffle
    (a filter pushed below the aggregate makes the exchanges differ, so they
    are not reused). A reliable checkpoint in the shared folder is written
    once, read by every branch, and also cuts the lineage, so a lost executor
    never recomputes the raw scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def load_typed(spark: SparkSession, tables_dir: str, keep_raw_time: bool = False) -> DataFrame:
    utc_session(spark)
    raw = tables.load_readings(spark, tables_dir)
    files = tables.load(spark, tables_dir, tables.SOURCE_FILES)
    return typed_readings(raw, files, keep_raw_time=keep_raw_time)


def load_clean(spark: SparkSession, tables_dir: str, materialise: bool = False) -> DataFrame:
    clean = clean_observations(load_typed(spark, tables_dir))
    return shared(clean) if materialise else clean


def _published(df: DataFrame, name: str) -> DataFrame:
    """``df`` as the new version of the published table ``name``, read back."""
    spark = df.sparkSession
    publish(spark, job_path(spark, "published"), {name: df})
    return read_published(spark, job_path(spark, "published"), name)


def run_archive_member_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member status of every landed archive."""
    checked = _member_check(tables.load(spark, tables_dir, tables.SOURCE_FILES))
    require_ingestable(checked)
    return checked


def run_typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of archives holding the expected member, repeats kept."""
    return load_typed(spark, tables_dir).select(*TYPED_COLUMNS)


def run_parse_observation_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line's time text with its written form and UTC instant."""
    utc_session(spark)
    raw = tables.load_readings(spark, tables_dir)
    return raw.select(
        "file_id",
        "line_no",
        "formatted_date",
        time_form("formatted_date").alias("form"),
        parse_utc("formatted_date").alias("observed_at"),
    )


def run_deduplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed readings with copy counts and first positions."""
    return deduplicate_readings(load_typed(spark, tables_dir))


def run_clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean observation set."""
    return load_clean(spark, tables_dir)


def run_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by cleaning, with the reason, also published as the quarantine table."""
    removed = reading_quarantine(shared(load_typed(spark, tables_dir, keep_raw_time=True)))
    return _published(removed, "reading_quarantine")


def run_latest_delivery_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of the latest delivery of every archive period, published in place of the earlier typed table."""
    utc_session(spark)
    raw = tables.load_readings(spark, tables_dir)
    files = tables.load(spark, tables_dir, tables.SOURCE_FILES)
    latest = raw.join(latest_deliveries(files), "file_id", "left_semi")
    return _published(typed_readings(latest, files).select(*TYPED_COLUMNS), "typed_readings")
