"""Build the employee-month fact table from separate review and KPI streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.joins import prefilter_by_keys_any_size, shuffle_reuse
from rosterlake.sources.stored_tables import (
    BY_MONTH,
    AppendTable,
    StoredTable,
    month_partition_filter,
    unsorted_writes,
)
from rosterlake.sources.workspace import cached
from rosterlake.staging.tables import stage_monthly_performance, stage_role_kpis
from rosterlake.streaming.live_table import LiveTable
from rosterlake.warehouse.star import (
    FACT_COLUMNS,
    FACT_KPI_COLUMNS,
    REVIEW_KEY,
    join_by_employee,
    with_employee,
)


class LiveFact(LiveTable):
    """Maintain ``fact_employee_monthly`` from ``monthly_performance`` and ``role_kpis`` streams.

    Spark's stream-stream outer join requires a watermark, which would drop late KPI rows, so the
    fact is stored in two tables instead. Reviews matched to a KPI row are final and go to an
    append-only table. Unmatched reviews are partitioned by month with null KPI columns, and are
    deleted when their KPIs arrive. A micro-batch never rewrites a matched row.
    """

    caches_batches = False

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame) -> None:
        super().__init__(spark, root)
        self._employees = employees
        self._arrivals = AppendTable(spark, f"{root}/arrivals", index_by=BY_MONTH)
        self._paired = AppendTable(spark, f"{root}/paired")
        self._waiting = StoredTable(spark, f"{root}/waiting", BY_MONTH)

    def read(self) -> DataFrame:
        # Unmatched reviews are committed last, so their batch ID gives a consistent snapshot.
        unmatched_df, batch_id = self._waiting.snapshot()
        return self._paired.read(through=batch_id).unionByName(unmatched_df)

    def _updates(self, reviews_df: DataFrame, kpis_df: DataFrame) -> DataFrame:
        reviews_df = stage_monthly_performance(reviews_df).withColumn(
            "is_review", F.lit(True)
        )
        kpis_df = stage_role_kpis(kpis_df).withColumn("is_review", F.lit(False))
        return reviews_df.unionByName(kpis_df, allowMissingColumns=True)

    def _create(self, empty_batch_df: DataFrame) -> None:
        self._arrivals.create(empty_batch_df.schema)
        enriched_df = with_employee(
            empty_batch_df, self._employees, skewed_like=empty_batch_df
        )
        schema = enriched_df.select(*FACT_COLUMNS).schema
        self._paired.create(schema)
        self._waiting.create(schema)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._waiting.batch_id:
            return
        self._arrivals.append(batch_df, batch_id)
        batch_df = self._arrivals.read(through=batch_id, after=batch_id - 1)
        months = self._arrivals.latest_partitions()
        history_df = self._arrivals.read(through=batch_id - 1, holding=months).filter(
            month_partition_filter(months)
        )
        with (
            shuffle_reuse(self.spark),
            unsorted_writes(self.spark),
            cached(self._news(batch_df, history_df)) as changes_df,
        ):
            self._paired.append(
                changes_df.filter("is_paired").select(*FACT_COLUMNS), batch_id
            )
            unmatched_df = changes_df.filter("NOT is_paired").select(*FACT_COLUMNS)
            matched_keys_df = (
                changes_df.filter("NOT is_new").select(*REVIEW_KEY).distinct()
            )
            self._waiting.upsert(
                unmatched_df,
                REVIEW_KEY,
                months,
                replacing=matched_keys_df,
                batch_id=batch_id,
            )

    def _news(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return fact rows for matches where either side is new, and for new unmatched reviews."""
        reviews_df = _union_with_join_candidates(
            _reviews(batch_df), _reviews(history_df), _kpis(batch_df), "is_new"
        )
        kpis_df = _union_with_join_candidates(
            _kpis(batch_df), _kpis(history_df), _reviews(batch_df), "has_new_kpis"
        )
        is_changed = "is_new OR has_new_kpis"
        all_reviews_df = _reviews(batch_df.unionByName(history_df))
        joined_df = join_by_employee(
            reviews_df, kpis_df, self._employees, is_changed, skewed_like=all_reviews_df
        )
        is_paired = F.isnotnull("has_new_kpis").alias("is_paired")
        return joined_df.filter(is_changed).select(*FACT_COLUMNS, "is_new", is_paired)


def _union_with_join_candidates(
    new_df: DataFrame, history_df: DataFrame, other_df: DataFrame, flag_column: str
) -> DataFrame:
    """Union new rows with historical rows that may join to ``other_df``, flagging the new ones."""
    candidates_df = prefilter_by_keys_any_size(
        history_df, other_df, REVIEW_KEY
    ).withColumn(flag_column, F.lit(False))
    return new_df.withColumn(flag_column, F.lit(True)).unionByName(candidates_df)


def _reviews(df: DataFrame) -> DataFrame:
    return df.filter("is_review").drop("is_review", *FACT_KPI_COLUMNS)


def _kpis(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_review").select(*REVIEW_KEY, *FACT_KPI_COLUMNS)
