"""Correlation and linear regression aggregates.

Both measures must be non-null in every input row. Unlike ``corr``, which raises in ANSI mode,
these aggregates return null when a constant measure makes the result undefined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.numbers import round_for_comparison, snap_to_zero

# Distinct-count sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def varies(measure: str, *, ignore_noise: bool = False) -> Column:
    """Check whether a measure is non-constant. For means, use ``ignore_noise`` to round first."""
    min_value = F.min(measure)
    max_value = F.max(measure)
    return (
        round_for_comparison(min_value) < round_for_comparison(max_value)
        if ignore_noise
        else min_value < max_value
    )


def correlation(x: str, y: str, *, ignore_noise: bool = False) -> Column:
    """Compute the Pearson correlation, or null if either measure is constant."""
    both_vary = varies(x, ignore_noise=ignore_noise) & varies(
        y, ignore_noise=ignore_noise
    )
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, snap_to_zero(pearson))


def slope(x: str, y: str) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(varies(x), snap_to_zero(F.regr_slope(y, x)))


def intercept(x: str, y: str) -> Column:
    """Compute the least-squares intercept of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(varies(x), snap_to_zero(F.regr_intercept(y, x)))
