"""Sorting, top-k and leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(keys: Sequence[tuple[str, bool]]) -> list[Column]:
    """(column, descending) pairs to sort expressions; nulls always last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys]


def top_k(df: DataFrame, keys: Sequence[tuple[str, bool]], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``keys`` order with a 1-based ``rank``.

    The limit is applied as a top-k (each task keeps k rows), then the k survivors are numbered, so
    the numbering window sees at most k rows.
    """
    order = sort_keys(keys)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def arg_max(df: DataFrame, key: str, score: str) -> DataFrame:
    """The entity with the highest single ``score``, ties to the smallest key (one row)."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(1)


def share_of_listed(df: DataFrame, m: str, name: str) -> DataFrame:
    """Share of the listed (already limited) rows' total."""
    return df.withColumn(name, F.try_divide(F.col(m).cast("double"),
                                            F.sum(F.col(m)).over(Window.partitionBy()).cast("double")))
