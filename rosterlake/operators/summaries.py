"""Shared report helpers: grand totals, monthly gap filling and small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.functions.months import (
    month_index_to_date,
    to_month_index,
    monthly_window,
)


def aggregate_with_grand_total(
    df: DataFrame, group_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by non-null ``group_col`` and add a grand total with a null key, in one pass.

    An all-null placeholder row ensures the grand total exists even for empty input. Aggregates
    must therefore ignore nulls: count a column, not ``*``.
    """
    placeholder = df.sparkSession.range(1).select(
        F.lit(None).cast("string").alias(group_col)
    )
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .rollup(group_col)
        .agg(F.grouping_id().alias("_overall"), *aggregates)
        .where(f"_overall = 1 OR {group_col} IS NOT NULL")
        .drop("_overall")
    )


def fill_missing_months(
    monthly: DataFrame, key: str, through: Column | None = None
) -> DataFrame:
    """Zero-fill missing months in a DataFrame with one row per key and ``year_month``.

    Each key's series extends to the month of the date ``through``, or by default to its last
    observed month. The added ``reported`` column is false for filled rows.
    """
    month_index = to_month_index("year_month")
    end_month = month_index if through is None else to_month_index(through)
    fill_end = F.coalesce(F.lead(month_index).over(monthly_window(key)) - 1, end_month)
    measures = [name for name in monthly.columns if name not in (key, "year_month")]
    return (
        monthly.withColumn("_last_filled", fill_end)
        .select(
            "*",
            F.posexplode(F.sequence(month_index, "_last_filled")).alias(
                "_step", "_month"
            ),
        )
        .withColumn("year_month", month_index_to_date("_month"))
        .selectExpr(
            key,
            "year_month",
            "_step = 0 AS reported",
            *(f"if(_step = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted coefficients, using Arrow.

    A plain list would be sent through Python workers, which Spark would have to start first.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
