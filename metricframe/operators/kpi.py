"""KPI tiles: scalars, fixed-length period series, totals, last-period change and goals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions.time import relative_bound, time_bucket


def kpi_value(df: DataFrame, measures: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """One filtered row of measures."""
    if cond is not None:
        df = df.filter(cond)
    return df.agg(*[m.alias(n) for n, m in measures.items()])


def period_window(as_of: dt.date, grain: str, n: int, partial: bool = False) -> tuple[dt.date, dt.date]:
    """[start, end) of the last ``n`` periods: ending with the period holding ``as_of`` when
    ``partial``, else with the one before it."""
    current = relative_bound(as_of, 0, grain, True).date()
    end = relative_bound(current, 1, grain, True).date() if partial else current
    start = relative_bound(end, -n, grain, True).date()
    return start, end


def period_starts(spark: SparkSession, start: dt.date, end: dt.date, grain: str) -> DataFrame:
    """The bucket start dates in [start, end) as a small DataFrame (one row per period)."""
    out, cur = [], start
    while cur < end:
        out.append((cur,))
        cur = relative_bound(cur, 1, grain, True).date()
    return spark.createDataFrame(out, "period date")


def kpi_series(df: DataFrame, time_col: str, grain: str, n: int, as_of: dt.date,
               measures: Mapping[str, Column], *, period: str = "period", partial: bool = False,
               zero: tuple[str, ...] = ()) -> DataFrame:
    """Exactly ``n`` rows, one per period; measures of empty periods are null (``zero`` ones 0).

    The time filter is on the raw column with literal bounds, so Parquet row groups outside the
    window are skipped.
    """
    spark = df.sparkSession
    start, end = period_window(as_of, grain, n, partial)
    lo, hi = _bound_literals(df, time_col, start, end)
    rows = df.filter((F.col(time_col) >= lo) & (F.col(time_col) < hi))
    agg = rows.groupBy(time_bucket(time_col, grain).alias(period)).agg(
        *[m.alias(k) for k, m in measures.items()])
    out = period_starts(spark, start, end, grain).withColumnRenamed("period", period).join(agg, period, "left")
    for z in zero:
        out = out.withColumn(z, F.coalesce(F.col(z), F.lit(0).cast("long")))
    return out


def kpi_total(df: DataFrame, time_col: str, grain: str, n: int, as_of: dt.date,
              measures: Mapping[str, Column], *, period: str = "period", partial: bool = False,
              zero: tuple[str, ...] = ()) -> DataFrame:
    """The series of :func:`kpi_series` plus one row with a null period holding the measures over the
    whole range (a distinct count over the range, not a sum of periods)."""
    series = kpi_series(df, time_col, grain, n, as_of, measures, period=period, partial=partial, zero=zero)
    start, end = period_window(as_of, grain, n, partial)
    lo, hi = _bound_literals(df, time_col, start, end)
    total = (df.filter((F.col(time_col) >= lo) & (F.col(time_col) < hi))
               .agg(*[m.alias(k) for k, m in measures.items()])
               .select(F.lit(None).cast("date").alias(period), *measures))
    return series.unionByName(total)


def kpi_last_period(series: DataFrame, period: str, measure: str) -> DataFrame:
    """The last period's value, the one before and the change (series rows are few)."""
    w = Window.orderBy(period)
    out = (series.withColumn("previous", F.lag(measure).over(w))
                 .withColumn("change", F.col(measure) - F.col("previous")))
    return out.orderBy(F.col(period).desc()).limit(1)


def kpi_goal(series: DataFrame, measure: str, target: float, op: str = "gte") -> DataFrame:
    """Add a constant ``goal`` and whether the measure meets it."""
    ops = {"gte": lambda a, b: a >= b, "gt": lambda a, b: a > b,
           "lte": lambda a, b: a <= b, "lt": lambda a, b: a < b}
    goal = F.lit(float(target))
    return series.withColumn("goal", goal).withColumn("meets_goal", ops[op](F.col(measure), goal))


def window_filter(df: DataFrame, time_col: str, start: dt.date, end: dt.date) -> Column:
    """``start <= time_col < end`` with literals in the column's own type, so Parquet can skip row
    groups. Apply it to the raw table, before any de-duplication: a filter above an aggregate on
    another key cannot be pushed below it."""
    lo, hi = _bound_literals(df, time_col, start, end)
    return (F.col(time_col) >= lo) & (F.col(time_col) < hi)


def _bound_literals(df: DataFrame, time_col: str, start: dt.date, end: dt.date) -> tuple[Column, Column]:
    """Literal bounds in the column's own type (date, timestamp or timestamp without zone)."""
    dtype = dict(df.dtypes)[time_col]
    if dtype == "date":
        return F.lit(start), F.lit(end)
    cast = "timestamp_ntz" if dtype == "timestamp_ntz" else "timestamp"
    return (F.lit(dt.datetime.combine(start, dt.time())).cast(cast),
            F.lit(dt.datetime.combine(end, dt.time())).cast(cast))
