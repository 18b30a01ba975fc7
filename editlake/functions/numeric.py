"""Rounding and ratio helpers.

Ratios are computed in doubles and divided with ``try_divide`` so that a zero
divisor yields null instead of an error.  Rounding scales, rounds half away
from zero and scales back, which matches the usual SQL engines on the binary
value of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if digits is None else round_half_away(value, digits)


def percent(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num * 100.0 / den`` (multiplied first), null on a zero divisor."""
    value = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return value if digits is None else round_half_away(value, digits)
