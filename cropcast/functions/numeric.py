"""Exact decimal rounding of doubles and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.functions.text import _col

# Veltkamp splitting constant 2**27 + 1: splits a double into two halves whose
# products with a small integer are exact.
_SPLITTER = 134217729.0


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, half to even on its exact binary value.

    ``x * 10**scale`` is itself rounded, so a value just below a midpoint
    (2.675 is really 2.67499999...) can land exactly on ``.5``.  The rounding
    error of that product is recovered exactly (Dekker's product) and decides
    such cases; true midpoints such as 0.125 go to the even neighbour.  Only
    double arithmetic is used, so the expression stays in generated code.
    """
    x = _col(c)
    factor = float(10 ** scale)
    y = x * F.lit(factor)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(factor) - y) + lo * F.lit(factor)
    floor_y = F.floor(y).cast("double")
    is_tie = (y - floor_y) == F.lit(0.5)
    tie_choice = (
        F.when(err > 0, floor_y + 1.0)
        .when(err < 0, floor_y)
        .otherwise(F.rint(y))
    )
    scaled = F.when(is_tie, tie_choice).otherwise(F.rint(y))
    return F.when(x.isNull() | F.isnan(x), x).otherwise(scaled / F.lit(factor))
