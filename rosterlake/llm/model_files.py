"""Save and load a trained model's arrays as a single-row Parquet table for use by other jobs."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: Collection) -> None:
    """Write each array as a column. Fails if ``path`` exists."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in arrays.items()
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, pa.Array]:
    """Load the arrays written by ``save_arrays``, preserving their order."""
    table = spark.read.parquet(path).toArrow()
    return {name: table[name].combine_chunks().flatten() for name in table.column_names}
