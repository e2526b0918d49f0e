"""Session helpers: UTC semantics and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All calendar buckets in this library (days, weeks, months) are UTC buckets, so every job calls
    this before it reads data.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Let Spark hand rows to Python steps in batches of about 4 MB, unless the session has a limit of its own.

    By default a batch may have 64 MB, which whole texts soon fill, and every running task holds several copies of it.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "4m")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their output tables and streaming checkpoints below it, so that any executor (and a
    restarted driver) sees the same files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/metricframe/{label}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table that every run of its job replaces, below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/metricframe/tables/{name}"
