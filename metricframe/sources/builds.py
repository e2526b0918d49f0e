"""Builds: several tables that change together.

A build is one small record that names the files of each of its tables. The record is written last and
as a single file, so readers see all tables of one build or all of the one before, also if a run dies
between two tables or a table is half written. Files are never changed once a build names them.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "name string, paths array<string>, schema string, note string"


@dataclass
class Build:
    """Paths (relative to the build's folder) and schema of each table, and a note of the writer's own."""

    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    note: str = ""


def publish(spark: SparkSession, root: str, build: Build) -> None:
    """Make ``build`` the current one of ``root``. One writer at a time may publish to a folder."""
    rows = [(name, paths, build.schemas[name].json(), build.note) for name, paths in build.paths.items()] or [(None, [], None, build.note)]
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.parquet(f"{root.rstrip('/')}/_builds/build=b{time.time_ns():020d}")


def current_build(spark: SparkSession, root: str) -> Build:
    """The newest complete build of ``root``; one without tables if there is none."""
    try:
        builds = spark.read.schema(f"{_RECORD}, build string").parquet(f"{root.rstrip('/')}/_builds")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return Build()
    newest = builds.agg(F.max("build")).first()[0]
    rows = builds.filter(F.col("build") == newest).collect() if newest else []  # a row per table
    named = [r for r in rows if r["name"] is not None]
    return Build({r["name"]: list(r["paths"]) for r in named}, {r["name"]: StructType.fromJson(json.loads(r["schema"])) for r in named},
                 rows[0]["note"] if rows else "")


def read_tables(spark: SparkSession, root: str, build: Build | None = None) -> dict[str, DataFrame]:
    """All tables of a build (default: the current one)."""
    build = build or current_build(spark, root)
    return {name: read_paths(spark, root, paths, build.schemas[name]) for name, paths in build.paths.items()}


def read_paths(spark: SparkSession, root: str, paths: list[str], schema: StructType) -> DataFrame:
    """Files of a build as one table; no paths give an empty one."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root.rstrip('/')}/{p}" for p in paths))
