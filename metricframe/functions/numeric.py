"""Numeric expressions: safe division and exact fixed-width bins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column) -> Column:
    """Floating-point ratio; a zero or null denominator gives null instead of an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def numeric_bin(c: Column | str, width: float | str | Decimal, *, scale: int = 3) -> Column:
    """Fixed-width bin label ``floor(c / width) * width`` computed in exact decimal.

    The double is first taken at its shortest decimal form, so 0.3 with width 0.1 lands in bin 0.3
    (in binary floating point it would land in 0.2). Bins start at zero, are closed on the left and
    are labelled by their lower edge.
    """
    c = F.col(c) if isinstance(c, str) else c
    w = Decimal(str(width))
    exact = c.cast("decimal(30,12)")
    return (F.floor(exact / F.lit(w)) * F.lit(w)).cast(f"decimal(18,{scale})")
