"""Guards for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinite values, and null for null input.

    One comparison is enough because Spark orders NaN above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [low, high]. Null and NaN map to `high`, so replace them first."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def is_probability(price_col: str) -> Column:
    """Check whether a price is in [0, 1]. Vendors sometimes quote percentages instead."""
    return F.col(price_col).between(0.0, 1.0)
