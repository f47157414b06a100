"""Rounding and null-aware arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(col: Column | str) -> Column:
    """Numbers, also when sent as text such as ``"12.7"``; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def nan_to_null(col: Column | str) -> Column:
    """NaN as NULL, widened to double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def round_float32(col: Column | str, digits: int = 1) -> Column:
    """Round a float32 value half to even on its exact binary value, as Python's
    ``round`` does: widen to double first, then round."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast("double"), digits)


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, digits)
