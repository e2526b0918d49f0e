"""Array expressions over nested columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_pluck(c: Column | str, field: str, sep: str | None = None) -> Column:
    """Map an array of structs to one field of each element, optionally joined by ``sep``."""
    c = F.col(c) if isinstance(c, str) else c
    values = F.transform(c, lambda x: x[field])
    return F.array_join(values, sep) if sep is not None else values


def array_lookup(c: Column | str, mapping: Mapping[str, Sequence[str]]) -> Column:
    """Map each element through ``mapping`` to a list and take the sorted distinct union.

    Unknown elements map to nothing (not null), an empty array stays empty and a null array stays
    null. The mapping is a literal map, so the lookup runs inside codegen.
    """
    c = F.col(c) if isinstance(c, str) else c
    pairs: list[Column] = []
    for key, values in mapping.items():
        pairs.append(F.lit(key))
        pairs.append(F.array(*[F.lit(v) for v in values]).cast("array<string>"))
    lookup = F.create_map(*pairs)
    empty = F.array().cast("array<string>")
    mapped = F.transform(c, lambda x: F.coalesce(F.try_element_at(lookup, x), empty))
    return F.array_sort(F.array_distinct(F.flatten(mapped)))
