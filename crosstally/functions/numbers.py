"""Numeric column expressions for amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Amounts above this are outliers.
OUTLIER_LIMIT = 1_000_000


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, infinite or NaN (which Spark orders above infinity)."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def is_plausible(value: Column) -> Column:
    """Return whether an amount is suitable for model training: positive and not an outlier."""
    return (value > 0) & (value <= OUTLIER_LIMIT)


def round_reported(value: Column) -> Column:
    """Round half away from zero to two decimal places.

    Rounding to six places first removes the order-dependent floating-point error of a
    distributed sum, so a mean of 1.005 is reported as 1.01 regardless of partitioning.
    """
    return F.round(F.round(value, 6), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
