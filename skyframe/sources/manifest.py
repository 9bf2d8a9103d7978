"""The archive manifest: which landed archives can be ingested, and which
delivery of an archive period is current.

Each landed zip archive holds one station's UTC day as a single CSV member.
Before ingest every archive is checked for the expected member; archives
without it contribute no lines. When a period is re-sent, the latest delivery
replaces the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPECTED_MEMBER = "observations.csv"

STATUS_OK = "ok"
STATUS_NO_MEMBER = "no_member"
STATUS_WRONG_MEMBER = "wrong_member"


def archive_member_check(source_files: DataFrame, expected_member: str = EXPECTED_MEMBER) -> DataFrame:
    """One row per archive with its member status (exact, case-sensitive match)."""
    member = F.col("member_name")
    status = (
        F.when(member.isNull(), F.lit(STATUS_NO_MEMBER))
        .when(member == F.lit(expected_member), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_WRONG_MEMBER))
    )
    return source_files.select("file_id", "station_id", "archive_path", "member_name", status.alias("status"))


def require_ingestable(checked: DataFrame) -> int:
    """Fail like the extract step when nothing can be ingested; return the ok count.

    Raises ``FileNotFoundError('Zip file not found')`` when the manifest lists no
    archive, and ``FileNotFoundError('CSV file not found')`` when no archive holds
    the expected member. One small aggregate reaches the driver.
    """
    row = checked.agg(
        F.count(F.lit(1)).alias("archives"),
        F.count_if(F.col("status") == F.lit(STATUS_OK)).alias("ok"),
    ).first()
    if row["archives"] == 0:
        raise FileNotFoundError("Zip file not found")
    if row["ok"] == 0:
        raise FileNotFoundError("CSV file not found")
    return int(row["ok"])


def ingestable_files(source_files: DataFrame, expected_member: str = EXPECTED_MEMBER) -> DataFrame:
    """file_id of every archive holding the expected member."""
    return source_files.where(F.col("member_name") == F.lit(expected_member)).select("file_id")


def archive_period(archive_path) -> F.Column:
    """The period of an archive: the third '/'-separated segment of its path."""
    col = F.col(archive_path) if isinstance(archive_path, str) else archive_path
    return F.split(col, "/").getItem(2)


def latest_deliveries(source_files: DataFrame, expected_member: str = EXPECTED_MEMBER) -> DataFrame:
    """file_id of the latest delivery of every (station, period).

    Latest means greatest landed_at, ties to the greater file_id. Computed as a
    grouped max over a struct, so a period re-sent many times is combined
    map-side instead of being ranked in one task.
    """
    ok = source_files.where(F.col("member_name") == F.lit(expected_member))
    latest = ok.groupBy("station_id", archive_period("archive_path").alias("period")).agg(
        F.max(F.struct("landed_at", "file_id")).alias("_latest")
    )
    return latest.select(F.col("_latest.file_id").alias("file_id"))
