"""Leave-one-out sums for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_null_safe

_NUM_BUCKETS = 1024


def with_leave_one_out_sums(
    df: DataFrame, keys: Sequence[str], id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``other_<value>`` columns holding the group sum excluding the current row.

    Subtracting a very large value from the group total would cause catastrophic cancellation.
    Instead, sum the preceding and following rows within a hash bucket, then add the preceding and
    following buckets. ``id_col`` must be unique within each group. ``df`` is read twice.
    """
    bucket_keys = [*keys, "_piece"]
    df = df.withColumn("_piece", F.pmod(F.hash(id_col), F.lit(_NUM_BUCKETS)))
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    other_bucket_sums = bucket_totals.select(
        *bucket_keys,
        *(
            _sum_excluding_current_row(name, keys, "_piece").alias(f"_far_{name}")
            for name in value_cols
        ),
    )
    within_bucket_sums = df.withColumns(
        {
            f"other_{name}": _sum_excluding_current_row(name, bucket_keys, id_col)
            for name in value_cols
        }
    )
    return (
        join_null_safe(within_bucket_sums, other_bucket_sums, bucket_keys, "inner")
        .withColumns(
            {
                f"other_{name}": F.expr(f"other_{name} + _far_{name}")
                for name in value_cols
            }
        )
        .drop("_piece", *(f"_far_{name}" for name in value_cols))
    )


def _sum_excluding_current_row(
    value_col: str, keys: Sequence[str], order_col: str
) -> Column:
    def sum_preceding(sort_order: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(sort_order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))

    return sum_preceding(F.asc(order_col)) + sum_preceding(F.desc(order_col))
