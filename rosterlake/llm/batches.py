"""Limit the size of the Arrow batches that transfer text between Spark and Python."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import store

# By default a batch holds 10,000 texts, and each task keeps several copies off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for jobs that run inside the ``with`` block."""
    return temporary_settings(spark, _SMALL_BATCH_CONF)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each job's shuffle files when it ends. Use for steps whose results are persisted."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_CONF)


def store_in_batches(df: DataFrame) -> DataFrame:
    """Call ``store`` with small Arrow batches, for DataFrames that process text in Python."""
    with limit_arrow_batch_size(df.sparkSession):
        return store(df)
