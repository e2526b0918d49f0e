"""Data-quality checks: uniqueness and not-null tests, and a gate that fails a build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str], count: str = "occurrences") -> DataFrame:
    """Keys (with no null part) carried by more than one row, with their row count."""
    keyed = df.filter(_all_not_null(cols))
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))
                 .filter(F.col(count) > 1))


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_not_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count of every column (empty strings and arrays are not null) and the row count, in one
    pass over the table."""
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)",
                             "_rows as row_count")


class CheckFailed(RuntimeError):
    """A data test failed, so nothing was written."""


def require_empty(checks: Mapping[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` if any check has a row. Each check reads at most one row."""
    failed = [name for name, df in checks.items() if not df.isEmpty()]
    if failed:
        raise CheckFailed("data tests failed: " + ", ".join(failed))


def observe_nulls(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, Observation]:
    """``df``, and its counts of rows and of nulls in ``cols``, taken while it is written; no scan of their own.

    The counts can be read (``rows`` and ``nulls in <column>``) once the returned table was written.
    """
    seen = Observation()
    nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls in {c}") for c in cols]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), seen


def require_no_nulls(seen: Observation, table: str) -> None:
    """Raise :class:`CheckFailed` if nulls were counted in a column that :func:`observe_nulls` watched."""
    failed = [f"{table}: {n} of {seen.get['rows']} rows have {what}" for what, n in seen.get.items() if what != "rows" and n]
    if failed:
        raise CheckFailed("data tests failed: " + ", ".join(failed))
