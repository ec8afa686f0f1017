"""Merge late-arriving, amended and withdrawn reviews into tables partitioned by month."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.concurrency import run_concurrently
from rosterlake.operators.joins import prefilter_by_keys_any_size, shuffle_reuse
from rosterlake.operators.keyed import first_per_key, drop_nulls
from rosterlake.sources.stored_tables import BY_MONTH, StoredTable, unsorted_writes
from rosterlake.sources.workspace import cached
from rosterlake.staging.tables import stage_monthly_performance
from rosterlake.warehouse.star import FACT_COLUMNS, REVIEW_KEY, with_kpis_and_employee

_PROVENANCE_COLUMNS = ("correction_id", "received_at", "withdrawn")


class CorrectedReviews:
    """Staged reviews, updated incrementally from the corrections feed.

    For each employee and month, the latest correction by ``received_at`` (ties broken by highest
    id) replaces all earlier rows. Each row records its source correction, and withdrawn reviews
    are kept as tombstones. Data and provenance are therefore committed atomically, so batches are
    idempotent and may arrive out of order.

    Corrections with a null employee id or an unparseable month are written to ``quarantine``.
    """

    _has_balanced_rows = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(spark, f"{root}/rows", BY_MONTH)
        self.quarantine = StoredTable(spark, f"{root}/quarantine", "year(received_at)")

    def start_from(self, reviews_df: DataFrame) -> None:
        """Initialize the table with the uncorrected reviews if it does not exist."""
        if not self.table.exists():
            uncorrected_df = reviews_df.selectExpr(
                "*",
                "bigint(NULL) AS correction_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
                "false AS withdrawn",
            )
            initial_df = self._rows_for(uncorrected_df, months=None)
            self.table.replace(initial_df, balanced=self._has_balanced_rows)

    def apply(self, corrections_df: DataFrame) -> list[int]:
        """Merge a batch of raw corrections and return the rewritten partitions as ``yyyymm``."""
        staged_df = stage_monthly_performance(
            corrections_df.withColumn("raw", F.struct("*"))
        )
        invalid_df = staged_df.filter(
            "employee_id IS NULL OR year_month IS NULL"
        ).select("raw.*")
        valid_df = drop_nulls(staged_df, *REVIEW_KEY).drop("raw")
        jobs = [partial(self._merge, valid_df), partial(self._set_aside, invalid_df)]
        with shuffle_reuse(self.table.spark), unsorted_writes(self.table.spark):
            return run_concurrently(self.table.spark, jobs)[0]

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read current rows, excluding tombstones. ``correction_id`` is null if never corrected."""
        return (
            self.table.read(months)
            .filter("NOT withdrawn")
            .drop("received_at", "withdrawn")
        )

    def _rows_for(
        self, reviews_df: DataFrame, months: Sequence[int] | None
    ) -> DataFrame:
        """Build the rows to store for these reviews. ``months``, if given, must cover them all."""
        return reviews_df

    def _merge(self, corrections_df: DataFrame) -> list[int]:
        with cached(self._news_in(corrections_df)) as pending_df:
            months = self.table.partitions_of(pending_df)
            if months:
                tombstones_df = pending_df.filter("withdrawn").select(
                    *REVIEW_KEY, *_PROVENANCE_COLUMNS
                )
                upserts_df = self._rows_for(pending_df.filter("NOT withdrawn"), months)
                upserts_df = upserts_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
                self.table.upsert(upserts_df, REVIEW_KEY, months, replacing=pending_df)
        return months

    def _news_in(self, corrections_df: DataFrame) -> DataFrame:
        """Return the latest correction per review, unless already applied or superseded."""
        target_df = self.table.read(self.table.partitions_of(corrections_df))
        applied_df = drop_nulls(target_df, "correction_id").select(
            *REVIEW_KEY, *_PROVENANCE_COLUMNS, F.lit(True).alias("applied")
        )
        candidates_df = corrections_df.unionByName(applied_df, allowMissingColumns=True)
        sort_order = [
            F.desc("received_at"),
            F.desc("correction_id"),
            F.desc_nulls_last("applied"),
        ]
        return (
            first_per_key(candidates_df, REVIEW_KEY, sort_order)
            .filter("applied IS NULL")
            .drop("applied")
        )

    def _set_aside(self, invalid_df: DataFrame) -> None:
        self.quarantine.create(invalid_df.schema)
        if years := self.quarantine.partitions_of(invalid_df):
            deduplicated_df = invalid_df.dropDuplicates(["correction_id"])
            self.quarantine.upsert(deduplicated_df, ["correction_id"], years)


class CorrectedFact(CorrectedReviews):
    """The employee-month fact table, updated incrementally from the corrections feed.

    Only corrected reviews are rejoined, and only to the KPIs for their months. To support this,
    ``kpis`` is snapshotted and partitioned by month at initialization. Later KPIs are ignored.
    """

    _has_balanced_rows = True

    def __init__(
        self, spark: SparkSession, root: str, kpis: DataFrame, employees: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self._kpis = kpis
        self._employees = employees
        self.kpis_by_month = StoredTable(spark, f"{root}/kpis", BY_MONTH)

    def start_from(self, reviews_df: DataFrame) -> None:
        """Initialize the uncorrected fact table and the KPI snapshot if they do not exist."""
        jobs = [
            partial(super().start_from, reviews_df),
            partial(self.kpis_by_month.fill_once, self._kpis, balanced=True),
        ]
        with shuffle_reuse(self.table.spark), unsorted_writes(self.table.spark):
            run_concurrently(self.table.spark, jobs)

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the current fact rows."""
        return super().read(months).drop("correction_id")

    def _rows_for(
        self, reviews_df: DataFrame, months: Sequence[int] | None
    ) -> DataFrame:
        kpis = self._kpis
        if months is not None:
            kpis = prefilter_by_keys_any_size(
                self.kpis_by_month.read(months), reviews_df, REVIEW_KEY
            )
        fact_df = with_kpis_and_employee(reviews_df, kpis, self._employees)
        return fact_df.select(*FACT_COLUMNS, *_PROVENANCE_COLUMNS)
