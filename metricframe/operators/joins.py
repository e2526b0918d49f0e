"""Joins: many-to-one lookups, existence flags, grid sampling and restriction to a leader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, fk: str, pk: str, columns: Sequence[str],
           prefix: str | None = None) -> DataFrame:
    """Left-join a dimension on its unique key so its ``columns`` can be grouped, filtered and
    measured at the fact's grain. Unmatched facts keep nulls. Columns are renamed ``<prefix>__c``
    when a prefix is given.

    The dimension is not broadcast by hint: dimensions here grow with the data, so the choice is
    left to adaptive execution, which broadcasts only when the runtime size is under the threshold.
    """
    names = {c: (f"{prefix}__{c}" if prefix else c) for c in columns}
    key = f"_lookup_{pk}"
    right = dim.select(F.col(pk).alias(key), *[F.col(c).alias(n) for c, n in names.items()])
    return fact.join(right, fact[fk] == right[key], "left").drop(key)


def exists_flag(df: DataFrame, other: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add a boolean ``name``: whether a row of ``other`` has the same keys (a correlated EXISTS).

    ``other`` is reduced to distinct keys first, so rows are never duplicated.
    """
    keys = other.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(keys, list(on), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def grid_cell(lon: Column | str, lat: Column | str, x0: float, y0: float, dx: float, dy: float
              ) -> tuple[Column, Column]:
    """North-up grid indices of a point: ``col = floor((lon - x0) / dx)``, ``row = floor((y0 - lat) / dy)``,
    in exact decimal so points on a cell edge fall in the right cell."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    dec = "decimal(20,8)"
    col = F.floor((lon.cast(dec) - F.lit(str(x0)).cast(dec)) / F.lit(str(dx)).cast(dec)).cast("int")
    row = F.floor((F.lit(str(y0)).cast(dec) - lat.cast(dec)) / F.lit(str(dy)).cast(dec)).cast("int")
    return row, col


def sample_grid(points: DataFrame, cells: DataFrame, *, lon: str = "long", lat: str = "lat",
                x0: float, y0: float, dx: float, dy: float) -> DataFrame:
    """Give every point the cell rows (any day, layer) of the grid cell containing it.

    An equi-join on (row, col): no per-point raster reads, and cells stay distributed by their own
    partitioning. Points outside the exported cells get no rows.
    """
    row, col = grid_cell(lon, lat, x0, y0, dx, dy)
    located = points.withColumn("row", row).withColumn("col", col)
    return located.join(cells, ["row", "col"], "inner")


def filter_to_leader(df: DataFrame, leader: DataFrame, key: str) -> DataFrame:
    """Restrict ``df`` to the entity (or entities) in ``leader``, which holds a bounded number of
    keys (a top-k result), so it is broadcast."""
    return df.join(F.broadcast(leader.select(key)), key, "left_semi")
