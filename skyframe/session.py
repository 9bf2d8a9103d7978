"""Session settings every job relies on, and the shared folder jobs write to.

All bucket boundaries (UTC day, UTC month, UTC hour) are computed with
``date_trunc`` / ``to_date``, which follow the session time zone, and zone-less
observation times are read as UTC. Each job therefore pins the session zone to
UTC before it builds a plan.

Durable output (published tables, stream checkpoints, lineage cuts) lives under
the folder the cluster names in ``spark.checkpoint.dir``. Jobs read that setting
from the session; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Spark setting that removes a query's shuffle files when the query ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run a block under other session settings, and put the earlier ones back."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder already set on the context with
    ``setCheckpointDir``; raises when neither names one, rather than guessing a
    local path.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for durable job output"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared folder, e.g. ``job_path(spark, "store")``."""
    return "/".join([shared_dir(spark), "skyframe", *parts])


def new_run_id() -> str:
    """A unique, time-free id for one attempt of a job."""
    return uuid.uuid4().hex
