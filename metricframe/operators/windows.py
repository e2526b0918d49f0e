"""Window calculations over aggregated rows (periods, categories), plus per-key reductions.

``w`` is ``Window.partitionBy(series).orderBy(axis)``. A window with no partition runs in one task,
so use these only after aggregation; shares of a whole result use a scalar subquery instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricframe.functions.numeric import safe_divide


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def difference(m: Column | str, w: WindowSpec, k: int = 1) -> Column:
    """Change from ``k`` rows earlier; null for the first ``k`` rows."""
    m = _col(m)
    return m - F.lag(m, k).over(w)


def percent_change(m: Column | str, w: WindowSpec, k: int = 1) -> Column:
    """Relative change as a fraction; null when the earlier value is null or 0."""
    m = _col(m)
    prev = F.lag(m, k).over(w)
    return safe_divide(m - prev, prev)


def rolling_sum(m: Column | str, w: WindowSpec, n: int) -> Column:
    """Sum over the current row and the ``n - 1`` before it (short at the start)."""
    return F.sum(_col(m)).over(w.rowsBetween(1 - n, 0))


def rolling_average(m: Column | str, w: WindowSpec, n: int) -> Column:
    return F.avg(_col(m).cast("double")).over(w.rowsBetween(1 - n, 0))


def running_total(m: Column | str, w: WindowSpec) -> Column:
    return F.sum(_col(m)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def percent_of_total(df: DataFrame, m: str, name: str = "share") -> DataFrame:
    """Each row's share of the column total. The total is a scalar subquery evaluated once, so no
    single-partition window is needed however many rows there are."""
    total = df.select(F.sum(F.col(m)).cast("double")).scalar()
    return df.withColumn(name, safe_divide(F.col(m), total))


def column_percent_total(m: Column | str, by: Sequence[str]) -> Column:
    """Cell over the sum of its column (the rows sharing ``by``)."""
    return safe_divide(_col(m), F.sum(_col(m)).over(Window.partitionBy(*by)))


def column_percent_max(m: Column | str, by: Sequence[str]) -> Column:
    """Cell over the maximum of its column: funnel conversion against the largest stage."""
    return safe_divide(_col(m), F.max(_col(m)).over(Window.partitionBy(*by)))


def row_percent_max(m: Column | str, by: Sequence[str]) -> Column:
    """Cell over the maximum of its row: cohort heat maps."""
    return column_percent_max(m, by)


def latest_per_key(df: DataFrame, key: Sequence[str], time: str, value: Sequence[str]) -> DataFrame:
    """Latest values per entity: one aggregation with ``max_by`` (no window over all rows)."""
    return df.groupBy(*key).agg(F.max(time).alias(time),
                                *[F.max_by(F.col(v), F.col(time)).alias(v) for v in value])


def average_duplicates(df: DataFrame, key: Sequence[str], cols: Sequence[str],
                       carry: Sequence[str] = ()) -> DataFrame:
    """Merge duplicate records by averaging ``cols``; ``carry`` columns are equal within a key."""
    return df.groupBy(*key).agg(*[F.first(c).alias(c) for c in carry],
                                *[F.avg(c).alias(c) for c in cols])
