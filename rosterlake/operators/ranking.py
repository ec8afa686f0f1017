"""Exact ranks and medians for groups too large for a single task.

A window over a whole group, like Spark's ``median``, shuffles the group into one task. Here each
group is split into range buckets. A bucket's offset is the cumulative row count of the preceding
buckets, so values are only sorted within a bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.keyed import drop_nulls

# Each bucket is 0.4% wider than the previous one. Near 30,000 it spans about 12,000 cent values.
_BUCKETS_PER_LOG_UNIT = 256


def magnitude_bucket(value_col: str) -> Column:
    """Return a log-scale bucket number that is non-decreasing in the value.

    Bucketing needs no sampling, so row assignment is deterministic across task retries.
    """
    return F.rint(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rows_before``, each row's offset within its group, and ``group_size``.

    ``bucket`` must be non-decreasing along ``order_by``, which must have no ties. Each row counts
    as ``weight`` rows. Null keys are grouped like any other value.
    """
    bucketed = df.withColumns(
        {"_band": bucket, "_rows": F.lit(1) if weight is None else weight}
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(*order_by)
    ranked = bucketed.withColumn("_before", _rows_before(bucket_window))
    return (
        join_null_safe(
            ranked, _bucket_offsets(bucketed, keys), [*keys, "_band"], "inner"
        )
        .withColumn("rows_before", F.col("_band_start") + F.col("_before"))
        .drop("_band", "_rows", "_before", "_band_start", "_band_rows")
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``ties``, ``rows_before`` and ``group_size`` for each group and distinct value."""
    value_counts = (
        drop_nulls(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
    )
    return with_positions(
        value_counts, keys, magnitude_bucket(value_col), [value_col], F.col("ties")
    )


def median_of_positions(
    positions: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` from the output of ``value_positions``."""
    return (
        positions.filter(_contains_median("rows_before", "ties"))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, averaging the middle pair. All-null groups are omitted.

    The first pass only counts rows per bucket. The second keeps the one or two middle buckets, so
    very few values are shuffled.
    """
    bucketed = drop_nulls(df, value_col).select(
        *keys,
        value_col,
        magnitude_bucket(value_col).alias("_band"),
        F.lit(1).alias("_rows"),
    )
    median_buckets = _bucket_offsets(bucketed, keys).filter(
        _contains_median("_band_start", "_band_rows")
    )
    value_counts = (
        join_null_safe(bucketed, median_buckets, [*keys, "_band"], "inner")
        .groupBy(*keys, value_col, "_band_start", "group_size")
        .agg(F.count("*").alias("_rows"))
    )
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    rows_before = F.min("_band_start").over(value_window) + _rows_before(value_window)
    positions = value_counts.withColumns(
        {"rows_before": rows_before, "ties": F.col("_rows")}
    )
    return median_of_positions(positions, keys, value_col)


def _bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    offset_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_band",
            F.col("_rows").alias("_band_rows"),
            _rows_before(offset_window).alias("_band_start"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )


def _rows_before(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_rows").over(cumulative_window) - F.col("_rows")


def _contains_median(offset_col: str, size_col: str) -> Column:
    """Check whether the row range with this offset and size includes a middle row of the group."""
    return F.expr(
        f"2 * {offset_col} <= group_size AND 2 * ({offset_col} + {size_col}) >= group_size"
    )
