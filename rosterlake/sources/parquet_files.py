"""Parquet table I/O and streaming reads from landing folders."""

from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.errors import MissingColumnsError, MissingTableError
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.layouts import SCHEMAS


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back, to avoid recomputing ``df`` downstream."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_declared(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the declared schema of ``table``, failing if a column is missing."""
    df = read_as_found(spark, path, table)
    declared_schema = _get_declared_schema(table)
    if df.schema == declared_schema:
        return df
    return spark.read.schema(declared_schema).parquet(path)


def read_as_found(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the inferred schema, failing if a declared column of ``table`` is missing.

    An explicit schema would fill that column with nulls. An empty folder yields an empty table.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return spark.read.schema(_get_declared_schema(table)).parquet(path)
        raise
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in _get_declared_schema(table).names if name not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of ``table``.

    Fails if the existing files are missing a declared column.
    """
    if not Folder(spark, path).exists():
        raise MissingTableError(f"The landing folder of {table} is missing: {path}")
    read_as_found(spark, path, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@cache
def _get_declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])
