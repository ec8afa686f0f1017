"""Consecutive integer month indexes for gaps-and-islands queries and window frames."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.numbers import as_column


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to the number of months since January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_index_to_date(month_index: Column | str) -> Column:
    """Convert an index from ``to_month_index`` to the first day of that month."""
    month_index = as_column(month_index)
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def monthly_window(*partition_keys: str) -> WindowSpec:
    """Build a per-key window ordered by ``year_month``, with range frames in calendar months.

    Aggregate to one row per key and month first, so that window partition size is bounded by
    the number of months regardless of the input row count.
    """
    return Window.partitionBy(*partition_keys).orderBy(to_month_index("year_month"))
