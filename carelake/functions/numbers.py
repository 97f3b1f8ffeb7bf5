"""Numeric coercion and rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import WHITESPACE

# Optional sign, ASCII digits with optional fraction (or a bare fraction), optional exponent; white space around them.
DECIMAL_TEXT = rf"\A[{WHITESPACE}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[{WHITESPACE}]*\z"


def safe_float(c: Column) -> Column:
    """Numeric text to DOUBLE; anything that is not plain decimal syntax gives NULL.

    The syntax guard matters: a bare cast would also accept 'NaN', 'Infinity'
    and suffixes such as '1d'.
    """
    return F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double")


def round_half_even(c: Column, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` decimals, ties to even, on its exact binary value.

    ``format_number`` formats with Java's DecimalFormat, which rounds half-even on
    the exact value of the double; the grouping separators are then removed.
    Infinite values and NaN stay as they are.
    """
    finite = F.abs(c) < F.lit(float("inf"))
    return F.when(finite, F.regexp_replace(F.format_number(c, digits), ",", "").try_cast("double")).otherwise(c)


def round_half_up(c: Column, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` decimals, ties away from zero, on its exact value.

    Spark's ``round`` decides ties on the shortest decimal text of a double, so it
    turns 1.005 (really 1.00499999...) into 1.01. Exact ties are the doubles whose
    value times 2^(digits+1) is an odd integer; there ``round`` is right, and
    elsewhere half-even and half-up agree on the exact value.
    """
    scaled = c * F.lit(float(2 ** (digits + 1)))
    exact_tie = F.pmod(scaled, F.lit(2.0)) == F.lit(1.0)
    return F.when(exact_tie, F.round(c, digits)).otherwise(round_half_even(c, digits))


def ratio_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole in DOUBLE; NULL when the whole is zero."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
