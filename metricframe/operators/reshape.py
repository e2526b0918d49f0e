"""Reshaping: subtotals, pivots, measures as series, gap filling and grouping by array element."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtotals(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
              level: str = "level") -> DataFrame:
    """Rows for every prefix of the ``by`` hierarchy, down to a grand total; ``level`` counts the
    rolled-up dimensions (0 = full detail). Measures are recomputed from rows at each level."""
    lvl = sum((F.grouping(c) for c in by[1:]), F.grouping(by[0]))
    return (df.rollup(*by)
              .agg(*[m.alias(n) for n, m in measures.items()], lvl.cast("int").alias(level)))


def pivot(df: DataFrame, rows: Sequence[str], col: str | Column, keys: Mapping[str, object],
          measures: Mapping[str, Column], *, zero_fill: Sequence[str] = ()) -> DataFrame:
    """Cross-tab: one column per (key label, measure), named ``<label>_<measure>`` (just
    ``<label>`` for a single measure). ``keys`` maps a column label to the value it stands for
    (``None`` matches null). Rows with other values add to no cell, but every row group present
    still gets its row. Columns in ``zero_fill`` (counts) read 0 for an empty cell instead of null.

    Keys are passed explicitly, so Spark does not run an extra job to discover them and the width is
    bounded.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = None
    for name, value in keys.items():
        match = c.isNull() if value is None else (c == F.lit(value))
        label = F.when(match, F.lit(name)) if label is None else label.when(match, F.lit(name))
    labelled = df.withColumn("_pivot_label", label)
    aggs = [m.alias(n) for n, m in measures.items()]
    out = labelled.groupBy(*rows).pivot("_pivot_label", list(keys)).agg(*aggs)
    if len(aggs) == 1:
        only = next(iter(measures))
        out = out.select(*rows, *[F.col(k).alias(f"{k}_{only}") for k in keys])
    for name in zero_fill:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))
    return out


def measures_as_series(df: DataFrame, ids: Sequence[str], measures: Sequence[str], *,
                       name: str = "measure", value: str = "value") -> DataFrame:
    """Turn several measure columns into (measure, value) rows."""
    return df.unpivot(list(ids), list(measures), name, value)


def date_spine(start: Column, end: Column, step: str) -> Column:
    """Every bucket start from ``start`` to ``end`` inclusive, stepping by an interval literal such as
    ``'1 day'``, ``'7 days'`` or ``'1 month'``."""
    return F.explode(F.sequence(start, end, F.expr(f"INTERVAL {step}")))


def fill_missing(counts: DataFrame, axis: str, step: str, *, series: Sequence[str] = (),
                 zero: Sequence[str] = (), start: object | None = None, end: object | None = None
                 ) -> DataFrame:
    """Show empty periods: one row per axis bucket from the first to the last present (or the given
    ``start``/``end``) and per series value present, with ``zero`` columns 0 and other measures null.

    ``counts`` must already be aggregated (one row per bucket and series). The spine is generated
    from one aggregated row (bucket bounds plus the set of series values), so it costs buckets times
    series and never touches fact rows. Series keys match null-safely.
    """
    aggs = [F.min(axis).alias("_lo"), F.max(axis).alias("_hi")]
    if series:
        aggs.append(F.collect_set(F.struct(*series)).alias("_series"))
    bounds = counts.agg(*aggs)
    lo = F.lit(start) if start is not None else F.col("_lo")
    hi = F.lit(end) if end is not None else F.col("_hi")
    extra = ["_series"] if series else []
    spine = bounds.select(date_spine(F.to_date(lo), F.to_date(hi), step).alias(axis), *extra)
    if series:
        spine = (spine.select(axis, F.explode("_series").alias("_s"))
                      .select(axis, *[F.col(f"_s.{c}").alias(c) for c in series]))
    keys = [axis, *series]
    right = counts.select(*[F.col(k).alias(f"_fill_{k}") for k in keys],
                          *[c for c in counts.columns if c not in keys])
    cond = [spine[axis] == right[f"_fill_{axis}"]]
    cond += [spine[s].eqNullSafe(right[f"_fill_{s}"]) for s in series]
    out = spine.join(right, cond, "left").drop(*[f"_fill_{k}" for k in keys])
    for z in zero:
        out = out.withColumn(z, F.coalesce(F.col(z), F.lit(0).cast("long")))
    return out


def group_by_element(df: DataFrame, array: Column | str, element: str, by: Sequence[str],
                     measures: Mapping[str, Column]) -> DataFrame:
    """Group by each element of an array: a row contributes its full values to every element it
    lists (so groups can sum past the total); an empty array contributes nothing."""
    a = F.col(array) if isinstance(array, str) else array
    exploded = df.withColumn(element, F.explode(a))
    return exploded.groupBy(element, *by).agg(*[m.alias(n) for n, m in measures.items()])
