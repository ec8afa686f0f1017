"""Table statistics computed from the written files, to verify a refresh independently."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from rosterlake.concurrency import run_concurrently
from rosterlake.functions.parsing import quote_identifier
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.plans.refresh import RefreshResult
from rosterlake.sources.layer import FORMATS, Layer

_SCHEMA = (
    "layer STRING, table_name STRING, file_format STRING, "
    "row_count BIGINT, column_count INT, null_cells BIGINT"
)


def build_inventory(
    spark: SparkSession,
    layer_dirs: Mapping[str, str],
    results: Iterable[RefreshResult],
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Return row, column and null counts for each refreshed table and file format.

    ``layer_dirs`` maps layer names to directories. A table's counts should match across formats.
    """
    layers = {name: Layer(spark, root) for name, root in layer_dirs.items()}

    def collect_stats(result: RefreshResult, file_format: str) -> tuple:
        df = layers[result.layer].read(result.table_name, file_format)
        null_count_expr = " + ".join(
            f"int({quote_identifier(name)} IS NULL)" for name in df.columns
        )
        [(row_count, null_cells)] = df.selectExpr(
            "count(*)", f"sum({null_count_expr})"
        ).collect()
        stats = row_count, len(df.columns), null_cells or 0
        return result.layer, result.table_name, file_format, *stats

    tasks = [partial(collect_stats, *args) for args in product(results, formats)]
    return create_local_dataframe(spark, run_concurrently(spark, tasks), _SCHEMA)
