"""Typing of raw reading lines under a declared schema.

Raw lines keep every CSV field as text. Typing matches columns by name (never by
position), parses the observation time to a UTC instant, turns the measures
into doubles and maps missing-value tokens to NULL in every field. Only lines of
archives holding the expected CSV member are kept.

The same function types a batch table and a stream: it is a projection plus a
semi join against the manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import clean_text, to_double
from ..functions.timeparse import parse_utc
from .manifest import EXPECTED_MEMBER, ingestable_files

KEY_COLUMNS = ["file_id", "line_no", "station_id", "ingested_at"]
TEXT_COLUMNS = ["summary", "precip_type"]
MEASURE_COLUMNS = [
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
]
# Measures a clean reading must have.
REQUIRED_MEASURES = ["temperature_c", "apparent_temperature_c", "humidity", "wind_speed_kmh"]

TYPED_COLUMNS = KEY_COLUMNS + ["formatted_date"] + TEXT_COLUMNS + MEASURE_COLUMNS
# What makes two readings the same reading: everything but where it came from.
CONTENT_COLUMNS = ["station_id", "formatted_date"] + TEXT_COLUMNS + MEASURE_COLUMNS
# Source order: ingest time, then archive, then line.
SOURCE_ORDER = ["ingested_at", "file_id", "line_no"]


def type_columns(raw: DataFrame, keep_raw_time: bool = False, carry: Sequence[Column | str] = ()) -> DataFrame:
    """Typed projection of raw lines, without the manifest filter; ``carry`` columns go along unchanged."""
    cols = [
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        parse_utc(F.col("formatted_date")).alias("formatted_date"),
    ]
    cols += [clean_text(F.col(c)).alias(c) for c in TEXT_COLUMNS]
    cols += [to_double(F.col(c), c).alias(c) for c in MEASURE_COLUMNS]
    if keep_raw_time:
        cols.append(F.col("formatted_date").alias("raw_formatted_date"))
    return raw.select(*cols, *carry)


def typed_readings(
    raw: DataFrame,
    source_files: DataFrame,
    expected_member: str = EXPECTED_MEMBER,
    keep_raw_time: bool = False,
) -> DataFrame:
    """Lines of archives with the expected member, typed; repeats kept.

    The manifest side of the semi join is left to adaptive execution: it is
    broadcast when its runtime size is under the broadcast threshold, and
    shuffled otherwise.
    """
    kept = raw.join(ingestable_files(source_files, expected_member), "file_id", "left_semi")
    return type_columns(kept, keep_raw_time=keep_raw_time)
