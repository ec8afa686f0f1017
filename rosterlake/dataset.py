"""Expose a directory of raw exports and feeds as lazily loaded input tables for queries."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.concurrency import run_concurrently
from rosterlake.errors import MissingTableError
from rosterlake.plans.catalog import ANALYTICS_TABLES, FACT_TABLE
from rosterlake.sources.csv_files import read_export
from rosterlake.sources.filesystem import Folder, fingerprint
from rosterlake.sources.layer import Layer
from rosterlake.sources.layouts import EXPORTS
from rosterlake.sources.parquet_files import read_as_found, read_declared
from rosterlake.staging.tables import deduplicate_by_id, stage, with_tenure
from rosterlake.warehouse.star import fact_employee_monthly

# Extraction date of the 2022-2024 exports, used as the default as-of date for queries.
EXPORT_DATE = date(2025, 1, 1)

# Last date covered by the incremental feeds that followed those exports.
FEEDS_END_DATE = date(2025, 3, 31)

DEFAULT_SEED = 42


class Dataset:
    """Reader for tables under ``root``, stored as ``<name>.parquet`` or ``<name>.csv`` (exports).

    Parquet is read with the declared schemas, or with the file schemas if ``keep_unknown_columns``
    is set. ``root`` may also be a staging layer, which avoids reparsing the exports and enables
    predicate pushdown. In both cases, tenure is computed up to ``as_of``. If ``root`` or
    ``analytics_dir`` contains the analytics layer, its fact table is reused when up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date = EXPORT_DATE,
        *,
        keep_unknown_columns: bool = False,
        analytics_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.as_of = as_of
        self._keep_unknown_columns = keep_unknown_columns
        self._folder = Folder(spark, root)
        self._layer = Layer(spark, root)
        self._analytics = Layer(spark, analytics_dir) if analytics_dir else self._layer

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without applying staging transformations."""
        if self._layer.has(table):
            raise MissingTableError(
                f"{self._folder.uri} holds {table} only in staged form"
            )
        if self._folder.has(f"{table}.parquet"):
            read_parquet = (
                read_as_found if self._keep_unknown_columns else read_declared
            )
            return read_parquet(
                self.spark, self._folder.path(f"{table}.parquet"), table
            )
        if table in EXPORTS and self._folder.has(f"{table}.csv"):
            return read_export(
                self.spark, self._folder.path(f"{table}.csv"), EXPORTS[table]
            )
        raise MissingTableError(f"The table {table} is missing from {self._folder.uri}")

    def staged(self, table: str) -> DataFrame:
        """Read an export from the staging layer if present, otherwise stage it from raw data."""
        if self._layer.has(table):
            staged_df = self._layer.read(table)
            return (
                with_tenure(staged_df, self.as_of)
                if table == "employees"
                else staged_df
            )
        return stage(table, self.raw(table), self.as_of)

    def all_staged(
        self, tables: Sequence[str] = tuple(EXPORTS)
    ) -> dict[str, DataFrame]:
        """Load staged exports concurrently, keyed by table name. Defaults to all five."""
        staged_dfs = run_concurrently(
            self.spark, [partial(self.staged, table) for table in tables]
        )
        return dict(zip(tables, staged_dfs))

    @cached_property
    def employees(self) -> DataFrame:
        """Staged employees, including rows with duplicate or null ids."""
        return self.staged("employees")

    @cached_property
    def roster(self) -> DataFrame:
        """Staged employees, deduplicated by ``employee_id``."""
        return deduplicate_by_id(self.employees, "employee_id")

    @cached_property
    def store_list(self) -> DataFrame:
        """Staged stores, deduplicated by ``store_id``."""
        return deduplicate_by_id(self.staged("stores"), "store_id")

    @cached_property
    def reviews(self) -> DataFrame:
        """Staged monthly performance reviews."""
        return self.staged("monthly_performance")

    @cached_property
    def kpis(self) -> DataFrame:
        """Staged role KPIs."""
        return self.staged("role_kpis")

    @cached_property
    def outcomes(self) -> DataFrame:
        """Staged business outcomes."""
        return self.staged("business_outcomes")

    @cached_property
    def fact(self) -> DataFrame:
        """The employee-month fact table, recomputed if the published one is missing or stale."""
        source_dfs = self.reviews, self.kpis, self.employees
        if self._has_current_fact():
            return self._analytics.read(FACT_TABLE)
        return fact_employee_monthly(*source_dfs)

    @cached_property
    def changes(self) -> DataFrame:
        """The HR system's change log."""
        return self.raw("employee_changes")

    @cached_property
    def corrections(self) -> DataFrame:
        """Raw corrections: late-arriving, amended and withdrawn reviews."""
        return self.raw("performance_corrections")

    @cached_property
    def uploads(self) -> DataFrame:
        """CSV files uploaded by the sites, one file per row."""
        return self.raw("upload_files")

    def _has_current_fact(self) -> bool:
        inputs = ANALYTICS_TABLES[FACT_TABLE].inputs
        if not (self._analytics.has(FACT_TABLE) and all(map(self._layer.has, inputs))):
            return False
        fingerprints = {
            table: fingerprint(self.spark, self._layer.path(table)) for table in inputs
        }
        return self._analytics.is_current(FACT_TABLE, fingerprints)
