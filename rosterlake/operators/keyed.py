"""Helpers for grouping, ranking, deduplicating and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def group_by_non_null(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null."""
    return drop_nulls(df, *keys).groupBy(*keys)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in a new ``place`` column.

    Spark applies the limit both before and after the shuffle, so each map task emits at most
    ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row without filling its nulls from other rows."""
    rank_col = unique_column_name("place", df)
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} = 1").drop(rank_col)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1 in a new ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return ``name``, appending underscores until it collides with no column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
