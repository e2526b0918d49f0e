"""Sinks: materialise tables, replacing the previous version or only the partitions written."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricframe.operators.quality import observe_nulls, require_no_nulls
from metricframe.sources.builds import Build, publish, read_tables


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, path: str, *, partition_by: list[str] | None = None, required: Sequence[str] = ()) -> str:
    """Write ``df`` as the new version of the table at ``path`` and return the version's own path.

    :func:`read_current` finds it once it is complete. A run that fails leaves the version before it in
    place, and readers of that one aren't disturbed. So does a null in one of the ``required`` columns:
    nulls are counted during the write, and the version only becomes current if there are none.
    """
    version = _write_tested(df, path, partition_by, required)
    _publish_version(df, version, path)
    return version


def _write_tested(df: DataFrame, path: str, partition_by: list[str] | None, required: Sequence[str]) -> str:
    version = f"{path.rstrip('/')}/version=v{time.time_ns():020d}"
    if required:
        watched, seen = observe_nulls(df, required)
        write_parquet(watched, version, partition_by=partition_by)
        require_no_nulls(seen, path.rstrip("/").rsplit("/", 1)[-1])
    else:
        write_parquet(df, version, partition_by=partition_by)
    return version


def _publish_version(df: DataFrame, version: str, path: str) -> None:
    publish(df.sparkSession, path, Build({"table": [version.rsplit("/", 1)[-1]]}, {"table": df.schema}))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_version`, also if it has no rows."""
    return read_tables(spark, path)["table"]


def write_together(tables: dict[str, DataFrame], root: str, required: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Write a new version of each table below ``root``, then let them all become current at once.

    Returns the versions' paths; :func:`metricframe.sources.read_tables` reads the build. ``required`` names
    columns by table; a null in any of them leaves all tables as they were.
    """
    folders = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    paths = {name: _write_tested(df, folders[name], None, (required or {}).get(name, ())) for name, df in tables.items()}
    for name, df in tables.items():
        _publish_version(df, paths[name], folders[name])
    publish_versions({name: df.schema for name, df in tables.items()}, paths, root, next(iter(tables.values())).sparkSession)
    return paths


def publish_versions(schemas: dict[str, StructType], paths: dict[str, str], root: str, spark: SparkSession) -> None:
    """Let versions that were written below ``root`` become current at once."""
    start = len(root.rstrip("/")) + 1
    publish(spark, root, Build({name: [p[start:]] for name, p in paths.items()}, schemas))


def save_clustered(df: DataFrame, name: str, by: list[str], buckets: int, path: str) -> None:
    """Save ``df`` as the catalog table ``name``, clustered into ``buckets`` by the columns ``by``.

    Reports that group or join on these columns read the table without a shuffle. The files go to ``path``, a new
    folder for each save; rows of one bucket meet in one task, so there is one file per bucket.
    """
    (df.repartition(buckets, *by).write.mode("overwrite").option("path", path)
       .bucketBy(buckets, *by).sortBy(*by).saveAsTable(name))


def write_daily_partitions(df: DataFrame, path: str, *, season_col: str = "season",
                           day_col: str = "day") -> None:
    """Write by season and day; only the (season, day) partitions present in ``df`` are replaced.

    Dynamic partition overwrite is set on the write itself, so other jobs sharing the session keep
    their own overwrite mode. A day with no rows in ``df`` is left as it was. A day's rows meet in one
    task, large days in a few, so the number of files follows the days and not the tasks.
    """
    (df.hint("rebalance", season_col, day_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy")
       .partitionBy(season_col, day_col)
       .parquet(path))


def write_tenant_partitions(df: DataFrame, path: str, tenant_col: str) -> None:
    """Write a multi-tenant table partitioned by tenant, so one tenant's reads prune the rest."""
    write_parquet(df, path, partition_by=[tenant_col])
