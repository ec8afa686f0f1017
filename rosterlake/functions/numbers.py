"""Rounding, ratios and totals that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point error from summation order.
EPSILON = 1e-9
COMPARISON_PLACES = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, places: int) -> Column:
    """Round half to even by scaling, rounding and rescaling in double precision.

    This matches the published reports. It rounds 1.015 to 1.01, whereas ``round`` and
    ``bround`` use decimal arithmetic and return 1.02.
    """
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale


def round_aggregate(value: Column | str, places: int) -> Column:
    """Round a sum or mean half to even, independent of summation order.

    Means of low-precision decimals often fall on a rounding tie, where the last bit determines the
    result. Removing floating-point noise first makes it deterministic across runs and partitionings.
    """
    denoised = F.rint(as_column(value) * 10.0**COMPARISON_PLACES)
    return F.rint(denoised / 10.0 ** (COMPARISON_PLACES - places)) / 10.0**places


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point noise does not affect ties or thresholds."""
    return round_half_even(value, COMPARISON_PLACES)


def snap_to_zero(value: Column | str) -> Column:
    """Replace values with a magnitude below ``EPSILON`` with zero."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(as_column(value))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def total(value: Column | str) -> Column:
    """Sum a column, returning zero for groups with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
