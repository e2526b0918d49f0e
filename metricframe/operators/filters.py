"""Predicates: value lists with null as an ordinary member, half-open ranges, relative bounds and
filter scopes (dashboard, section and view filters combined into one conjunction)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.time import relative_bound


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def values_in(c: Column | str, values: Iterable[object]) -> Column:
    """Keep listed values; a listed ``None`` keeps nulls, otherwise nulls are dropped."""
    c = _col(c)
    values = list(values)
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if len(present) != len(values):
        cond = c.isNull() | cond
    return F.coalesce(cond, F.lit(False))


def values_not_in(c: Column | str, values: Iterable[object]) -> Column:
    """Drop listed values; nulls are dropped only when ``None`` is listed (plain ``NOT IN`` with a
    null would drop every row)."""
    c = _col(c)
    values = list(values)
    present = [v for v in values if v is not None]
    cond = ~c.isin(present) if present else F.lit(True)
    if len(present) != len(values):
        return c.isNotNull() & F.coalesce(cond, F.lit(True))
    return c.isNull() | cond


def in_range(c: Column | str, lo: object | None = None, hi: object | None = None) -> Column:
    """Half-open range ``[lo, hi)``; a missing bound is open."""
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def relative_range(c: Column | str, as_of: dt.date | dt.datetime,
                   lo: tuple[int, str, bool] | tuple[int, str] | None = None,
                   hi: tuple[int, str, bool] | tuple[int, str] | None = None) -> Column:
    """Range with bounds given as ``(offset, unit[, start_of_period])`` relative to ``as_of``.

    Bounds are folded to literals on the driver, so the predicate is pushed into the scan.
    """
    def bound(spec):
        if spec is None:
            return None
        offset, unit, *rest = spec
        return relative_bound(as_of, offset, unit, bool(rest[0]) if rest else False)
    return in_range(c, bound(lo), bound(hi))


def all_of(*conds: Column | None) -> Column:
    """AND of the given predicates; ``None`` (a filter with no value) does nothing."""
    out = F.lit(True)
    for c in conds:
        if c is not None:
            out = out & c
    return out


def filter_scopes(df: DataFrame, shared: Sequence[Column | None] = (), own: Sequence[Column | None] = (),
                  ignore_shared: bool = False) -> DataFrame:
    """Apply dashboard-wide (``shared``) and view (``own``) filters in one ``filter``; a view can opt
    out of the shared ones."""
    conds = list(own) if ignore_shared else list(shared) + list(own)
    return df.filter(all_of(*conds))
