"""Idempotent incremental merge: insert the rows of a batch whose key is not yet in a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricframe.streaming.state import overwrite_partitions, read_or_empty


#: Partition of rows without a time.
_NO_MONTH = "none"


def merge_new_keys(batch: DataFrame, target: str, key: Sequence[str], batch_id: str, time_col: str,
                   batch_col: str = "batch_id", month_col: str = "event_month") -> None:
    """Insert-if-absent of ``batch`` into the table at ``target`` keyed by ``key``.

    Rows already present are left as they are; the batch keeps one row per key. Rows of one key must
    agree in ``time_col``: the target is partitioned by its month, and only the months in the batch are
    compared with. The new rows are written as the batch's own partitions with dynamic overwrite, and
    the comparison ignores those, so rerunning a batch, or rerunning it after a failed attempt,
    rewrites the same rows and changes nothing else. The anti-join shuffles on the key only.
    """
    spark = batch.sparkSession
    dated = batch.withColumn(month_col, F.coalesce(F.date_format(time_col, "yyyy-MM"), F.lit(_NO_MONTH)))
    months = [r[0] for r in dated.select(month_col).distinct().collect()]
    schema = StructType([*batch.schema.fields, StructField(batch_col, StringType()), StructField(month_col, StringType())])
    existing = read_or_empty(spark, target, schema).filter(F.col(month_col).isin(months) & (F.col(batch_col) != F.lit(batch_id)))
    new = dated.dropDuplicates(list(key)).join(existing.select(*key), list(key), "left_anti")
    overwrite_partitions(new.withColumn(batch_col, F.lit(batch_id)), target, batch_col, month_col)


def read_merged(batch: DataFrame, target: str) -> DataFrame:
    """The merged table with the columns of ``batch``."""
    return batch.sparkSession.read.parquet(target).select(*batch.columns)
