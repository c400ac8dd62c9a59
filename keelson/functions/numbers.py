"""Numeric column functions: strict text-to-number reads, ratios, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import strip_edges

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  Spark's own cast is looser: it reads
# '5f' as 5.0 and 'NaN' as NaN, which a fee column must reject.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def text_to_double(c: Column | str) -> Column:
    """The text as a double when, edges stripped, it is a decimal number; else null."""
    s = strip_edges(c)
    return F.when(is_decimal_text(s), s.try_cast("double"))


def round_half_even_2(x: Column) -> Column:
    """Two decimals the way NumPy rounds: scale by 100, round half to even, unscale."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator to two decimals; a zero or null divisor gives 0.0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return round_half_even_2(F.coalesce(ratio, F.lit(0.0)))


def greater_flag(a: Column, b: Column, inclusive: bool = False) -> Column:
    """'y' when a > b (or a >= b when inclusive), else 'n'; a null side gives 'n'."""
    test = a >= b if inclusive else a > b
    return F.when(test, F.lit("y")).otherwise(F.lit("n"))
