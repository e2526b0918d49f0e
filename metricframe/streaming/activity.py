"""Daily activity counts over an event feed, as a restartable Structured Streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metricframe.functions import time_bucket
from metricframe.operators.measures import count_distinct, count_distinct_if, count_if
from metricframe.streaming.state import append_partitions, overwrite_partitions, read_or_empty


def daily_activity_counts(events: DataFrame, day: str = "day", ids_distinct: bool = False) -> DataFrame:
    """Per day: distinct ids, distinct users, distinct comment and story ids.

    With ``ids_distinct`` (each id appears once, as in the ledger) the id counts are plain counts,
    leaving one distinct aggregate, so Spark does not expand every row once per distinct count.
    """
    if ids_distinct:
        return events.groupBy(day).agg(
            F.count(F.lit(1)).alias("events"),
            count_distinct("user_id").alias("users"),
            count_if(F.col("type") == "comment").alias("comments"),
            count_if(F.col("type") == "story").alias("stories"))
    return events.groupBy(day).agg(
        count_distinct("id").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct_if("id", F.col("type") == "comment").alias("comments"),
        count_distinct_if("id", F.col("type") == "story").alias("stories"))


def _process(state_dir: str, schema: StructType, grain: str = "month"):
    ledger, output = f"{state_dir}/ledger", f"{state_dir}/daily"
    ledger_schema = StructType(list(schema.fields)).add("day", "date").add("bucket", "date")

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.dropDuplicates(["id"]).withColumn("day", F.to_date("timestamp"))
                     .withColumn("bucket", time_bucket("day", grain)))
        buckets = rows.select("bucket").distinct()
        seen = (read_or_empty(spark, ledger, ledger_schema)
                .join(F.broadcast(buckets), "bucket", "left_semi").select("id"))
        append_partitions(rows.join(seen, "id", "left_anti"), ledger, "bucket")
        touched = spark.read.schema(ledger_schema).parquet(ledger).join(F.broadcast(buckets), "bucket", "left_semi")
        counts = daily_activity_counts(touched, ids_distinct=True).withColumn("bucket", time_bucket("day", grain))
        overwrite_partitions(counts.repartition("bucket"), output, "bucket")

    return process


def run_daily_activity_stream(spark: SparkSession, source: str, state_dir: str, schema: StructType | str,
                              max_files_per_trigger: int | None = None, grain: str = "month") -> StreamingQuery:
    """Start the stream over the Parquet files landing in ``source`` and process what is available.

    State lives in ``state_dir`` on shared storage:

    * ``ledger``: every distinct event once, appended per batch and partitioned by ``grain`` (day,
      month or year of the event). A batch anti-joins its ids against the ledger partitions it
      touches, so copies arriving in different batches count once, and a batch replayed after a
      failure finds its own committed rows and writes only what is missing.
    * ``daily``: the result, one row per day; the partitions a batch touched are recounted from the
      ledger and replaced with dynamic partition overwrite.

    The grain trades recount size against directory count: ``day`` recounts the least for a live feed
    that touches the last day or two, ``month`` (the default) keeps the directories a batch writes
    bounded (12 a year) even when events arrive in any order. No event is dropped as late. The query
    checkpoint records finished batches, so a restart resumes where the last run stopped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(_process(state_dir, schema, grain))
                  .option("checkpointLocation", f"{state_dir}/checkpoint")
                  .trigger(availableNow=True).start())


def read_daily_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/daily").select("day", "events", "users", "comments", "stories")
