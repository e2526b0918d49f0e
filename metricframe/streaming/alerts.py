"""Powder alerts for watched sites as grid issues stream in, revisions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metricframe.functions import time_bucket
from metricframe.streaming.state import append_partitions, overwrite_partitions, read_or_empty

CELL_SCHEMA = "observed_at date, layer string, row int, col int, value double, issued_at timestamp"


def _process(state_dir: str, watched: DataFrame, threshold: float, grain: str = "month"):
    ledger, current = f"{state_dir}/ledger", f"{state_dir}/current"
    ledger_schema = StructType.fromDDL(CELL_SCHEMA).add("bucket", "date")
    cells = watched.select("row", "col").distinct()
    key = ["observed_at", "row", "col", "issued_at"]

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.filter(F.col("layer") == "daily").join(F.broadcast(cells), ["row", "col"], "left_semi")
                     .dropDuplicates(key).withColumn("bucket", time_bucket("observed_at", grain)))
        buckets = rows.select("bucket").distinct()
        seen = read_or_empty(spark, ledger, ledger_schema).join(F.broadcast(buckets), "bucket", "left_semi")
        append_partitions(rows.join(seen.select(*key), key, "left_anti"), ledger, "bucket")
        log = spark.read.schema(ledger_schema).parquet(ledger).join(F.broadcast(buckets), "bucket", "left_semi")
        latest = log.groupBy("bucket", "observed_at", "row", "col").agg(
            F.max_by("value", "issued_at").alias("snowfall_24h"))
        per_site = latest.join(F.broadcast(watched), ["row", "col"]).select(
            "bucket", "NAME", "observed_at", "snowfall_24h", (F.col("snowfall_24h") >= threshold).alias("alert"))
        overwrite_partitions(per_site.repartition("bucket"), current, "bucket")

    return process


def run_powder_alert_stream(spark: SparkSession, source: str, state_dir: str, watched: DataFrame,
                            threshold: float = 6.0, max_files_per_trigger: int | None = None,
                            grain: str = "month") -> StreamingQuery:
    """Start the alert stream over cell files landing in ``source``.

    ``watched`` holds (NAME, row, col) of the watched sites: a short fixed list, broadcast into every
    batch, so only the watched cells' daily rows are kept. Each batch appends those rows to a ledger
    partitioned by ``grain`` of the observation date (skipping rows already logged, so a replayed
    batch adds nothing), then recomputes the latest issue per cell and day for the partitions it
    touched and replaces them in ``<state_dir>/current``. A later revision below the threshold therefore clears an earlier
    alert. The query checkpoint lets a restart resume where the last run stopped.
    """
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(_process(state_dir, watched, threshold, grain))
                  .option("checkpointLocation", f"{state_dir}/checkpoint")
                  .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{state_dir}/current").filter(F.col("alert"))
                 .select("NAME", "observed_at", "snowfall_24h"))
