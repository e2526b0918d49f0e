"""A streamed event store that stays readable: small files of each month are merged while the stream goes on.

The store's files are named by builds (see :mod:`metricframe.sources.builds`), a table per month. A batch adds
files and compaction puts few in place of many; both write new files first and then publish the new list, so
a reader always sees every event once, and a stop at any point leaves the list as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metricframe.sources.builds import Build, current_build, publish, read_paths

_UNDATED = "none"


def _written(rows: DataFrame, store: str, months: list[str]) -> dict[str, str]:
    """Write ``rows`` by ``month`` to a folder of its own; a month's rows meet in few files."""
    folder = f"data/{uuid.uuid4().hex}"
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{store}/{folder}")
    return {m: f"{folder}/month={m}" for m in months}


def add_events(batch: DataFrame, store: str, batch_id: int, key: str = "id", time: str = "timestamp") -> None:
    """Add the events of a micro-batch whose key isn't stored yet. A batch that was already added changes nothing.

    Events with equal keys must agree in their time; only the months in the batch are compared with.
    """
    spark = batch.sparkSession
    build = current_build(spark, store)
    if build.note and batch_id <= int(build.note):
        return
    dated = batch.dropDuplicates([key]).withColumn("month", F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(_UNDATED)))
    months = [r["month"] for r in dated.select("month").distinct().collect()]
    paths = [p for m in months for p in build.paths.get(m, [])]
    new = dated.join(read_paths(spark, store, paths, batch.schema).select(key), key, "left_anti").checkpoint()
    added = _written(new, store, [r["month"] for r in new.select("month").distinct().collect()])
    for month, path in added.items():
        build.paths.setdefault(month, []).append(path)
        build.schemas[month] = batch.schema
    build.note = str(batch_id)
    publish(spark, store, build)


def compact(spark: SparkSession, store: str, above: int = 1) -> list[str]:
    """Merge the files of every month that was added to more than ``above`` times; returns these months."""
    build = current_build(spark, store)
    crowded = {m: paths for m, paths in build.paths.items() if len(paths) > above}
    if crowded:
        schema = build.schemas[next(iter(crowded))]
        rows = read_paths(spark, store, [p for paths in crowded.values() for p in paths], schema)
        month = F.coalesce(F.date_format("timestamp", "yyyy-MM"), F.lit(_UNDATED))
        merged = _written(rows.withColumn("month", month), store, list(crowded))
        build.paths.update({m: [path] for m, path in merged.items()})
        publish(spark, store, build)
    return sorted(crowded)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All events stored so far, each once."""
    build = current_build(spark, store)
    return read_paths(spark, store, [p for paths in build.paths.values() for p in paths], next(iter(build.schemas.values())))


def run_event_store(spark: SparkSession, source: str, store: str, schema: StructType, *, files_per_batch: int = 100,
                    compact_every: int = 10) -> StreamingQuery:
    """Load the Parquet files landing in ``source`` into ``store`` and process what is available.

    After every ``compact_every`` batches, months with as many additions are merged. The checkpoint and the store's own note of
    its last batch make a restart go on where the last run stopped.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        add_events(batch, store, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, store, above=compact_every - 1)

    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
                 .writeStream.foreachBatch(process).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start())


def store_by_month(events: DataFrame) -> DataFrame:
    """Events, users and the first and last time of every month."""
    return events.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))
