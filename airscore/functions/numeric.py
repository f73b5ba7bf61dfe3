"""Numeric helpers: half-to-even rounding and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even.

    Scales by 10**places and takes the nearest even integer (``rint``), the
    rule array libraries use, so 0.125 becomes 0.12 and 1.015 becomes 1.01.
    Spark's ``bround`` rounds the shortest decimal text instead and would give
    1.02 for the second.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c) -> Column:
    """Turn NaN into null so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c, is_double: bool = True) -> Column:
    """True when a value is null, or NaN for a double column."""
    c = _col(c)
    if is_double:
        return c.isNull() | F.isnan(c)
    return c.isNull()
