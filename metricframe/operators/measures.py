"""Measures: named aggregate Columns and the grouping that applies them.

A measure set is a ``dict[str, Column]``; grouping by different dimensions re-evaluates every
measure from rows, so ratios and distinct counts are right at every grain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aggregate(df: DataFrame, by: Sequence[str | Column], measures: Mapping[str, Column]) -> DataFrame:
    """Group by any number of dimensions (none gives one row) and compute named measures."""
    aggs = [m.alias(name) for name, m in measures.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def row_count() -> Column:
    return F.count(F.lit(1))


def count_distinct(c: Column | str) -> Column:
    """Exact distinct count of non-null values."""
    return F.count_distinct(_col(c))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` under a condition (CASE without ELSE: null when nothing qualifies)."""
    return F.sum(F.when(cond, _col(value)))


def count_distinct_if(c: Column | str, cond: Column) -> Column:
    """Distinct entities meeting a condition."""
    return F.count_distinct(F.when(cond, _col(c)))


def mean_flag(cond: Column, *, null_as_false: bool = True) -> Column:
    """Share of rows where ``cond`` holds, as a double (1.0/0.0 averaged)."""
    flag = F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
    if not null_as_false:
        flag = F.when(cond.isNull(), F.lit(None).cast("double")).otherwise(flag)
    return F.avg(flag)


def weighted_sum(value: Column | str, weight: Column | str) -> Column:
    return F.sum(_col(value) * _col(weight))


def first_in_order(c: Column | str, order: Column | str) -> Column:
    """First non-null value of ``c`` in ``order`` within the group; null when all are null.

    ``min_by`` skips rows whose ordering value is null, so nulls of ``c`` are masked out of the
    ordering rather than filtered from the group.
    """
    c = _col(c)
    return F.min_by(c, F.when(c.isNotNull(), _col(order)))


def value_at_first(c: Column | str, order: Column | str) -> Column:
    """Value of ``c`` on the group's row with the smallest ``order`` (null values included)."""
    return F.min_by(_col(c), _col(order))


def collapse_to_parent(df: DataFrame, keys: Sequence[str], *, sums: Mapping[str, Column] = {},
                       carry_first: Sequence[str] = (), carry_head: Sequence[str] = (),
                       order: str) -> DataFrame:
    """Roll lines up to one header row per ``keys``: summed measures, ``carry_head`` columns from the
    line with the lowest ``order`` and ``carry_first`` columns as the first non-null in ``order``.

    One hash aggregation with map-side partial aggregation; no window over lines.
    """
    aggs = [v.alias(k) for k, v in sums.items()]
    aggs += [value_at_first(c, order).alias(c) for c in carry_head]
    aggs += [first_in_order(c, order).alias(c) for c in carry_first]
    return df.groupBy(*keys).agg(*aggs)
