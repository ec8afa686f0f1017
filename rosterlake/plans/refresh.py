"""Load raw CSV exports into staging, then build the star schema and views from the staged tables.

Each table is stored with a fingerprint of its input files. With ``resume=True``, complete tables
with unchanged inputs are skipped, so an interrupted refresh continues where it left off.
Rewriting a table changes its files, which invalidates all downstream tables.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from rosterlake.concurrency import run_concurrently
from rosterlake.errors import MalformedExportError
from rosterlake.operators.joins import shuffle_reuse
from rosterlake.plans.catalog import ANALYTICS_TABLES, FACT_TABLE, TableSpec
from rosterlake.sources.csv_files import read_export
from rosterlake.sources.filesystem import Folder, fingerprint
from rosterlake.sources.layer import Layer
from rosterlake.sources.layouts import EXPORTS
from rosterlake.staging.tables import stage

logger = logging.getLogger(__name__)

STAGING = "staging"
ANALYTICS = "analytics"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of refreshing one table."""

    layer: str
    table_name: str
    row_count: int
    rebuilt: bool


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    analytics_dir: str,
    as_of: date | None = None,
    *,
    resume: bool = False,
    single_line: Collection[str] = (),
) -> list[RefreshResult]:
    """Rebuild both layers from the five CSV exports. ``as_of`` defaults to today."""
    staging_results = refresh_staging(
        spark, raw_dir, staging_dir, as_of, resume=resume, single_line=single_line
    )
    return staging_results + refresh_analytics(
        spark, staging_dir, analytics_dir, resume=resume
    )


def refresh_staging(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    as_of: date | None = None,
    *,
    resume: bool = False,
    tables: Sequence[str] = tuple(EXPORTS),
    single_line: Collection[str] = (),
) -> list[RefreshResult]:
    """Stage each ``<raw_dir>/<table>.csv`` as Parquet and CSV.

    All exports are validated before anything is written, so a missing file or column, an unclosed
    quote or an oversized record leaves the layer unchanged. ``single_line`` lists the exports
    with no embedded line breaks, whose files can be split across tasks. With ``resume``, an
    unchanged export is skipped if its staged table is complete.
    """
    as_of = as_of or date.today()
    raw = Folder(spark, raw_dir)
    staging = Layer(spark, staging_dir)

    def prepare_write(table: str) -> Callable[[], RefreshResult]:
        path = raw.path(f"{table}.csv")
        built_from = {"export": fingerprint(spark, path), "as_of": as_of.isoformat()}
        if resume and staging.is_current(table, built_from):
            return partial(
                _build_refresh_result, staging, STAGING, table, rebuilt=False
            )
        export = read_export(
            spark, path, EXPORTS[table], single_line=table in single_line
        )
        build = partial(stage, table, export, as_of)
        return partial(
            _refresh_table, staging, STAGING, table, build, built_from, resume
        )

    write_tasks = run_concurrently(
        spark, [partial(prepare_write, table) for table in tables]
    )
    return run_concurrently(spark, write_tasks)


def stage_valid_exports(
    spark: SparkSession, raw_dir: str, staging_dir: str, as_of: date | None = None
) -> dict[str, dict[str, str]]:
    """Stage each export independently. A malformed export is rejected and its table left unchanged.

    Returns the error for each rejected file, grouped by table. Successfully staged tables map to
    an empty dict.
    """

    def try_stage(table: str) -> dict[str, str]:
        try:
            refresh_staging(spark, raw_dir, staging_dir, as_of, tables=[table])
        except MalformedExportError as exc:
            logger.warning("Refused the %s export: %s", table, exc)
            return exc.faults
        return {}

    return dict(
        zip(
            EXPORTS,
            run_concurrently(spark, [partial(try_stage, table) for table in EXPORTS]),
        )
    )


def refresh_analytics(
    spark: SparkSession,
    staging_dir: str,
    analytics_dir: str,
    *,
    resume: bool = False,
    tables: Sequence[str] = tuple(ANALYTICS_TABLES),
) -> list[RefreshResult]:
    """Build the dimensions, fact table and views from the staged Parquet files.

    The fact table is built and written once; its seven views read back only the columns they need.
    """
    staging = Layer(spark, staging_dir)
    analytics = Layer(spark, analytics_dir)
    inputs = read_staging(spark, staging_dir)
    digests = run_concurrently(
        spark, [partial(fingerprint, spark, staging.path(n)) for n in inputs]
    )
    fingerprints = dict(zip(inputs, digests))

    def refresh(table: TableSpec) -> RefreshResult:
        build = partial(table.build, *(inputs[name] for name in table.inputs))
        built_from = {name: fingerprints[name] for name in table.inputs}
        return _refresh_table(
            analytics, ANALYTICS, table.name, build, built_from, resume, table.order
        )

    def refresh_all(specs: Iterable[TableSpec]) -> list[RefreshResult]:
        return run_concurrently(spark, [partial(refresh, table) for table in specs])

    selected = [ANALYTICS_TABLES[name] for name in tables]
    fact_views = [table for table in selected if FACT_TABLE in table.inputs]
    with shuffle_reuse(spark):
        results = refresh_all(table for table in selected if table not in fact_views)
    if fact_views:
        inputs[FACT_TABLE] = analytics.read(FACT_TABLE)
        fingerprints[FACT_TABLE] = fingerprint(spark, analytics.path(FACT_TABLE))
        results += refresh_all(fact_views)
    return results


def read_staging(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    """Read the five staged tables, keyed by name. Fails if any is missing or partially written."""
    staging = Layer(spark, staging_dir)
    return {table: staging.read(table) for table in EXPORTS}


def _refresh_table(
    layer: Layer,
    layer_name: str,
    table: str,
    build: Callable[[], DataFrame],
    built_from: dict[str, str],
    resume: bool,
    order: Sequence[Column] = (),
) -> RefreshResult:
    needs_rebuild = not (resume and layer.is_current(table, built_from))
    if needs_rebuild:
        layer.publish(table, build(), order, built_from)
    return _build_refresh_result(layer, layer_name, table, needs_rebuild)


def _build_refresh_result(
    layer: Layer, layer_name: str, table: str, rebuilt: bool
) -> RefreshResult:
    row_count = layer.read(table).count()
    logger.info(
        "%s %s has %d rows", "New" if rebuilt else "Unchanged", table, row_count
    )
    return RefreshResult(layer_name, table, row_count, rebuilt)
