"""Streaming jobs that maintain monthly ratings and promotion scores from reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.measures import (
    PROMOTION_WEIGHTS,
    partial_mean_aggs,
    merge_partial_means,
)
from rosterlake.history.corrections import CorrectedReviews
from rosterlake.operators.joins import join_null_safe, prefilter_by_keys
from rosterlake.operators.keyed import group_by_non_null
from rosterlake.sources.stored_tables import (
    BY_MONTH,
    StoredTable,
    hash_partition_expr,
    month_partition_filter,
)
from rosterlake.sources.workspace import cached
from rosterlake.staging.tables import stage_monthly_performance
from rosterlake.streaming.live_table import LiveTable
from rosterlake.warehouse.star import REVIEW_KEY, with_kpis_and_employee
from rosterlake.warehouse.views import promotion_counts, score_candidates

_COUNT_COLUMNS = ("total_promotions", "months_observed")
_SUM_COUNT_COLUMNS = tuple(
    f"{name}_{suffix}" for name in PROMOTION_WEIGHTS for suffix in ("sum", "count")
)


class LiveMonthlyRatings(LiveTable):
    """Mean rating per month before and after applying a stream of ``performance_corrections``.

    The original ``reviews`` are stored on startup, partitioned by month, alongside the
    deduplicated corrections. Each micro-batch reads and recomputes only the months it contains.
    """

    def __init__(self, spark: SparkSession, root: str, reviews: DataFrame) -> None:
        super().__init__(spark, root)
        self._reviews = reviews
        self._originals = StoredTable(spark, f"{root}/originals", BY_MONTH)
        self._months = StoredTable(spark, f"{root}/months")
        self.corrections = CorrectedReviews(spark, f"{root}/corrections")

    def read(self) -> DataFrame:
        return self._months.read()

    def _updates(self, corrections: DataFrame) -> DataFrame:
        return corrections

    def _create(self, empty_batch: DataFrame) -> None:
        self._originals.fill_once(
            self._reviews.select(*REVIEW_KEY, "performance_rating")
        )
        if not self._months.exists():
            self.corrections.start_from(self._reviews.limit(0))
            self._months.replace(
                _restate_monthly_ratings(self._reviews, self.corrections.table.read())
            )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.corrections.apply(batch)
        # Recompute every month in the batch, even if unchanged: a replayed batch changes no
        # corrections, but its first attempt may have failed before this point.
        months = self.corrections.table.partitions_of(stage_monthly_performance(batch))
        restated = _restate_monthly_ratings(
            self._originals.read(months), self.corrections.table.read(months)
        )
        self._months.replace(
            self._months.read()
            .filter(~month_partition_filter(months))
            .unionByName(restated)
        )


class LivePromotionScores(LiveTable):
    """``promotion_candidates``, updated incrementally from a stream of ``monthly_performance``.

    The table stores the sum and count for each mean, so a micro-batch is joined only with the
    KPIs for its own months and merged into the stored totals. To support this, ``kpis`` is
    stored on startup, partitioned by month.
    """

    def __init__(
        self, spark: SparkSession, root: str, kpis: DataFrame, employees: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self._kpis = kpis
        self._employees = employees
        self._kpis_by_month = StoredTable(spark, f"{root}/kpis", BY_MONTH)
        self._scores = StoredTable(
            spark, f"{root}/scores", hash_partition_expr(spark, "employee_id")
        )

    def read(self) -> DataFrame:
        return self._scores.read().drop(*_SUM_COUNT_COLUMNS)

    def _updates(self, reviews: DataFrame) -> DataFrame:
        return stage_monthly_performance(reviews).select(
            *REVIEW_KEY, "performance_rating", "employee_satisfaction", "promotion_flag"
        )

    def _create(self, empty_batch: DataFrame) -> None:
        self._kpis_by_month.fill_once(self._kpis)
        self._scores.create(self._scored(self._totals(empty_batch, self._kpis)).schema)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._scores.batch_id:
            return
        months, buckets = batch.agg(
            F.collect_set(F.expr(BY_MONTH)), F.collect_set(self._scores.partition)
        ).first()
        kpis = prefilter_by_keys(self._kpis_by_month.read(months), batch, REVIEW_KEY)
        with cached(self._totals(batch, kpis)) as batch_totals:
            keys = ["employee_id"]
            existing_scores = join_null_safe(
                self._scores.read(buckets), batch_totals.select(keys), keys, "left_semi"
            )
            # Deduplicate: an id with several employee rows has a score row for each, with equal totals.
            updated_scores = self._scored(
                existing_scores.select(batch_totals.columns)
                .distinct()
                .unionByName(batch_totals)
            )
            self._scores.upsert(
                updated_scores, keys, buckets, replacing=batch_totals, batch_id=batch_id
            )

    def _totals(self, reviews: DataFrame, kpis: DataFrame) -> DataFrame:
        return group_by_non_null(
            with_kpis_and_employee(reviews, kpis, self._employees), "employee_id"
        ).agg(*promotion_counts(), *partial_mean_aggs(*PROMOTION_WEIGHTS))

    def _scored(self, totals: DataFrame) -> DataFrame:
        employee_metrics = totals.groupBy("employee_id").agg(
            *merge_partial_means(*PROMOTION_WEIGHTS),
            *(
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, *_SUM_COUNT_COLUMNS)
            ),
        )
        return score_candidates(employee_metrics, self._employees)


def _restate_monthly_ratings(reviews: DataFrame, corrections: DataFrame) -> DataFrame:
    """Aggregate ratings per month, before and after applying the given corrections."""
    corrected_keys = corrections.select(*REVIEW_KEY, F.lit(True).alias("replaced"))
    original_ratings = reviews.join(
        corrected_keys, list(REVIEW_KEY), "left"
    ).selectExpr(
        "year_month",
        "performance_rating AS before",
        "if(replaced, NULL, performance_rating) AS after",
        "false AS corrected",
    )
    corrected_ratings = corrections.filter("NOT withdrawn").selectExpr(
        "year_month",
        "double(NULL) AS before",
        "performance_rating AS after",
        "true AS corrected",
    )
    return group_by_non_null(
        original_ratings.unionByName(corrected_ratings), "year_month"
    ).agg(
        F.count("before").alias("ratings_before"),
        F.avg("before").alias("avg_before"),
        F.count("after").alias("ratings_after"),
        F.avg("after").alias("avg_after"),
        F.count_if("corrected").alias("corrected_rows"),
    )
