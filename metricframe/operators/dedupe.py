"""Removing repeated export rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    The shuffle is on the key itself, which spreads evenly even when another column (a user, a
    provider) is hot. Select the needed columns first: unused columns are pruned from the shuffle.
    """
    return df.dropDuplicates(list(keys))
