"""Coordinate parsing: decimal text, NaN and infinities, placeholders to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burrow.functions.text import strip_ws

# Decimal floating-point text: optional sign, digits with an optional point, optional
# exponent; or nan / inf / infinity in any case.
DECIMAL_TEXT = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# Magnitudes below this are placeholders for "no coordinate".
ZERO_EPSILON = 1e-10


def parse_decimal_text(c: Column) -> Column:
    """Parse decimal text to double; null when unreadable (``''``, ``n/a``, ``1d``, hex)."""
    s = strip_ws(c)
    signed_nan = s.rlike(r"^[+-](?i:nan)$")  # the cast reads NaN without a sign only
    return F.when(signed_nan, F.lit(float("nan"))).when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def drop_near_zero(x: Column) -> Column:
    """Null a coordinate whose magnitude is below 1e-10; NaN and out-of-range values stay."""
    return F.when(x.isNotNull() & ~(F.abs(x) < F.lit(ZERO_EPSILON)), x)


def clean_coordinate_text(c: Column) -> Column:
    return drop_near_zero(parse_decimal_text(c))
