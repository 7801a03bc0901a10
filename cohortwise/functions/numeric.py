"""Column expressions for numeric cleaning and rounding.

All functions return native Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits with an optional
# fraction, optional exponent. Anything else (words, full-width digits,
# "inf", "NaN") is not a number for grade parsing.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_non_finite(c) -> Column:
    """NaN, +infinity and -infinity become null; finite values pass through."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def coerce_numeric(c) -> Column:
    """Parse text as a finite decimal number; anything else becomes null.

    Leading and trailing white space is removed first. Out-of-range values are
    kept; the result is never NaN or infinite.
    """
    s = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
    parsed = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return null_non_finite(parsed)


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, on the scaled double.

    ``F.round`` rounds half up; this matches the usual numeric-library
    rounding of the scaled value.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip01(c) -> Column:
    """Clip to [0, 1]; null stays null."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)
