"""Numeric column helpers: rounding, safe division, tolerance tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round half to even on the decimal value; ``-0.0`` comes out as ``0.0``."""
    return F.bround(col_(c), digits) + F.lit(0.0)


def safe_div(num, den) -> Column:
    """``num / den``, NULL when ``den`` is NULL or zero (never an error or infinity)."""
    return F.try_divide(col_(num), col_(den))


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def sum_or_zero(c) -> Column:
    """Sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))


def sum_non_null(*cols) -> Column:
    """Sum of the non-NULL arguments; NULL only when all are NULL."""
    cols = [col_(c) for c in cols]
    any_present = F.lit(False)
    total = F.lit(0.0)
    for c in cols:
        any_present = any_present | c.isNotNull()
        total = total + F.coalesce(c, F.lit(0.0))
    return F.when(any_present, total)


REL_TOLERANCE = 0.015
ABS_TOLERANCE = 0.5
ZERO_TOLERANCE = 1e-6


def close(a, b, rel: float = REL_TOLERANCE, abs_: float = ABS_TOLERANCE) -> Column:
    """Claim ``a`` agrees with fact ``b``.

    False when either is NULL; against a zero fact the claim must be within
    1e-6 of zero; otherwise within ``rel`` relative or ``abs_`` absolute.
    """
    a, b = col_(a), col_(b)
    diff = F.abs(a - b)
    ok = F.when(
        b == 0, F.abs(a) < ZERO_TOLERANCE
    ).otherwise((diff / F.abs(b) <= rel) | (diff <= abs_))
    return F.when(a.isNull() | b.isNull(), F.lit(False)).otherwise(ok)
