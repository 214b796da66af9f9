"""Column-expression helpers built from Spark's own functions (no Python UDFs)."""

from .numeric import (
    close,
    nan_to_null,
    round_half_even,
    safe_div,
    sum_non_null,
    sum_or_zero,
)
from .text import fold_name, format_rand, parse_year_end

__all__ = [
    "close",
    "nan_to_null",
    "round_half_even",
    "safe_div",
    "sum_non_null",
    "sum_or_zero",
    "fold_name",
    "format_rand",
    "parse_year_end",
]
