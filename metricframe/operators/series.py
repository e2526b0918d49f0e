"""Series selection: top-N breakouts with Other, listed groups, and trellis facets.

Ranking runs over the whole filtered input on aggregated rows; the kept keys (at most N) are
broadcast back to the fact rows, which are relabelled before the final aggregation. Non-additive
measures (distinct counts, means) are therefore recomputed for Other, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_keys(df: DataFrame, col: str, score: Column, n: int, *, ties_descending: bool = False
             ) -> DataFrame:
    """The ``n`` values of ``col`` (null is a value) with the largest ``score``; ties by value
    ascending (or descending), nulls last. At most ``n`` rows, with ``_rank`` from 1."""
    tie = F.col(col).desc_nulls_last() if ties_descending else F.col(col).asc_nulls_last()
    ranked = df.groupBy(col).agg(score.alias("_score"))
    return ranked.orderBy(F.col("_score").desc_nulls_last(), tie).limit(n)


def breakout_top_n(df: DataFrame, col: str, score: Column, n: int, *, series: str = "series",
                   other: str | None = "Other", ties_descending: bool = False) -> DataFrame:
    """Label each row with its ``series``: the value of ``col`` if among the top ``n`` by ``score``,
    else ``other`` with ``is_other`` true. ``other=None`` drops the rest instead."""
    return _breakout(df, col, top_keys(df, col, score, n, ties_descending=ties_descending), series, other)


def _breakout(df: DataFrame, col: str, kept: DataFrame, series: str, other: str | None) -> DataFrame:
    """Label rows by whether their value of ``col`` is in ``kept``, a table of top keys."""
    kept = F.broadcast(kept.select(F.col(col).alias("_kept_key"), F.lit(True).alias("_kept")))
    joined = df.join(kept, df[col].eqNullSafe(kept["_kept_key"]), "left").drop("_kept_key")
    if other is None:
        return (joined.filter(F.col("_kept").isNotNull())
                .withColumn(series, F.col(col).cast("string"))
                .withColumn("is_other", F.lit(False)).drop("_kept"))
    is_other = F.col("_kept").isNull()
    return (joined.withColumn(series, F.when(is_other, F.lit(other)).otherwise(F.col(col).cast("string")))
            .withColumn("is_other", is_other).drop("_kept"))


def breakout_groups(df: DataFrame, col: str | Column, keys: Sequence[object], *, series: str = "series",
                    other: str | None = "Other") -> DataFrame:
    """Keep listed values of ``col`` as series (null may be listed); the rest become ``other`` or are
    dropped when ``other`` is None."""
    c = F.col(col) if isinstance(col, str) else col
    present = [k for k in keys if k is not None]
    listed = c.isin(present) if present else F.lit(False)
    if len(present) != len(keys):
        listed = c.isNull() | listed
    listed = F.coalesce(listed, F.lit(False))
    if other is None:
        return df.filter(listed).withColumn(series, c.cast("string"))
    return (df.withColumn(series, F.when(listed, c.cast("string")).otherwise(F.lit(other)))
            .withColumn("is_other", ~listed))


def trellis(df: DataFrame, facet: str, facet_score: Column, facet_n: int, series_col: str,
            series_score: Column, series_n: int, *, other: str | None = None) -> DataFrame:
    """A facet axis and a series axis, each ranked on its own over the whole input.

    Both rankings are taken from ``df`` before either axis drops rows.
    """
    out = _breakout(df, facet, top_keys(df, facet, facet_score, facet_n), "facet", other).drop("is_other")
    out = _breakout(out, series_col, top_keys(df, series_col, series_score, series_n), "series", other)
    return out.drop("is_other") if other is None else out
