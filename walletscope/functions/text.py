"""Text column helpers: name normalisation, amount formatting, date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_, round_half_even

# Any run of white space or Unicode space separators (the non-breaking space included).
WHITESPACE_RUN = r"[\s\p{Z}]+"


def fold_name(c) -> Column:
    """Lower-case, collapse white-space runs (non-breaking too) to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), WHITESPACE_RUN, " "))


def parse_year_end(c) -> Column:
    """Parse year-end text such as ``31 March 2025``; NULL when it does not parse."""
    return F.try_to_date(col_(c), "d MMMM yyyy")


def format_rand(c, with_trillion: bool = True, missing: str = "n/a") -> Column:
    """Money in millions as short rand text: ``R5.0m``, ``R3.5bn``, ``R1.25 trillion``.

    Rounds half-even before formatting; negatives keep the sign after ``R``.
    """
    v = col_(c)
    a = F.abs(v)
    fmt_m = F.concat(F.lit("R"), F.format_string("%.1f", round_half_even(v, 1)), F.lit("m"))
    fmt_bn = F.concat(F.lit("R"), F.format_string("%.1f", round_half_even(v / 1000.0, 1)), F.lit("bn"))
    fmt_tn = F.concat(
        F.lit("R"), F.format_string("%.2f", round_half_even(v / 1_000_000.0, 2)), F.lit(" trillion")
    )
    out = F.when(v.isNull(), F.lit(missing))
    if with_trillion:
        out = out.when(a >= 1_000_000, fmt_tn)
    return out.when(a >= 1000, fmt_bn).otherwise(fmt_m)
