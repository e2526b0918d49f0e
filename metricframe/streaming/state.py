"""Helpers for state tables kept as partitioned Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace only the partitions of ``cols`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def append_partitions(df: DataFrame, path: str, col: str) -> None:
    """Append ``df`` partitioned by ``col``; rows of one value meet in few files, large ones are split."""
    df.hint("rebalance", col).write.mode("append").partitionBy(col).parquet(path)
