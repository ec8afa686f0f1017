"""Employee job history as a type 2 slowly changing dimension (SCD2), with point-in-time joins."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import SAMPLE_FRACTION, join_salted
from rosterlake.operators.keyed import first_per_key
from rosterlake.sources.stored_tables import (
    RETAINED_VERSIONS,
    StoredTable,
    hash_partition_expr,
)
from rosterlake.sources.workspace import cached

# Job attributes in the change log, holding the values after each change.
JOB_COLUMNS = (
    "department",
    "job_role",
    "job_level",
    "base_salary_annual",
    "store_id",
    "manager_id",
)
_CHANGE_COLUMNS = (
    "employee_id",
    "effective_date",
    "recorded_at",
    "change_id",
    "change_type",
    *JOB_COLUMNS,
)

IS_ERASURE = "change_type = 'erase'"


def change_precedence_order() -> list[Column]:
    """Return the sort order that ranks changes: erasures first, then the most recent."""
    sort_keys = (IS_ERASURE, "effective_date", "recorded_at", "change_id")
    return [F.desc(F.expr(key)) for key in sort_keys]


def job_history(changes: DataFrame) -> DataFrame:
    """Return one row per version of an employee's job, valid over ``[valid_from, valid_to)``.

    No-op changes do not create a version. Erased employees are excluded.
    """
    return _build_job_versions(_build_timeline(changes))


def join_reviews_to_job_history(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each review to the job version in effect on the last day of its month.

    Versions that do not cover a month-end are dropped, and the rest are joined on employee and
    year. Each review is therefore compared with at most twelve versions, however often the
    employee's record changed. Years outside the reviews' typical range are clamped, so that
    mistyped years do not cause a row explosion.
    """
    year_bounds = F.percentile_approx(F.year("year_month"), [0.01, 0.99])
    min_year, max_year = reviews.sample(SAMPLE_FRACTION, seed=0).agg(
        year_bounds
    ).first()[0] or (0, 0)

    def clamp_year(date_col: str) -> Column:
        return F.greatest(
            F.least(F.year(date_col), F.lit(max_year + 1)), F.lit(min_year - 1)
        )

    versions = (
        history.withColumn("_first", F.trunc("valid_from", "month"))
        .withColumn("_last", F.add_months(F.trunc("valid_to", "month"), -1))
        .filter("_last IS NULL OR _first <= _last")
        .withColumn(
            "_period", F.explode(F.sequence(clamp_year("_first"), clamp_year("_last")))
        )
        .drop("valid_to", "is_current")
    )
    reviews = reviews.withColumn("_period", clamp_year("year_month"))
    range_condition = "year_month BETWEEN _first AND coalesce(_last, year_month)"
    joined = join_salted(
        reviews, versions, ["employee_id", "_period"], "left", range_condition
    )
    return joined.drop("_period", "_first", "_last")


class StoredJobHistory:
    """A persisted ``job_history`` table that merges change log batches in any order.

    Each day's highest-precedence change is stored even if it is a no-op, because a backdated
    change can later turn it into a version. Erased employees retain only the erasure record.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.table = StoredTable(
            spark,
            root,
            hash_partition_expr(spark, "employee_id", buckets),
            kept_versions,
        )

    def merge(self, changes: DataFrame) -> None:
        """Rebuild the timelines of the employees in the batch and upsert those that changed.

        Previous rows of erased employees remain in old files until ``table.purge()`` is called.
        """
        if not self.table.exists():
            self.table.replace(_build_timeline(changes))
            return
        key = ["employee_id"]
        stored = self.table.read(self.table.partitions_of(changes))
        existing = stored.join(changes.select(key).distinct(), key, "left_semi")
        combined = existing.select(*_CHANGE_COLUMNS).unionByName(
            changes.select(*_CHANGE_COLUMNS)
        )
        with cached(_build_timeline(combined)) as rebuilt:
            changed_keys = rebuilt.subtract(existing.select(rebuilt.columns)).select(
                key
            )
            with cached(rebuilt.join(changed_keys, key, "left_semi")) as updates:
                erasure_flags = updates.groupBy(self.table.partition).agg(
                    F.expr(f"bool_or({IS_ERASURE})")
                )
                if buckets := dict(erasure_flags.collect()):
                    to_purge = [
                        bucket for bucket, has_erasure in buckets.items() if has_erasure
                    ]
                    self.table.upsert(updates, key, sorted(buckets), to_purge=to_purge)

    def read(self) -> DataFrame:
        return _build_job_versions(self.table.read())


def _build_timeline(changes: DataFrame) -> DataFrame:
    """Deduplicate to one change per employee and day; ``opens`` flags the start of a version."""
    daily_changes = first_per_key(
        changes.select(*_CHANGE_COLUMNS),
        ["employee_id", "effective_date"],
        change_precedence_order(),
    )
    # One row per day keeps each window partition bounded. Sorting in descending order lets a
    # running minimum find the start of the next version.
    desc_window = Window.partitionBy("employee_id").orderBy(F.desc("effective_date"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    is_erasure = F.expr(IS_ERASURE)
    state = F.struct(*JOB_COLUMNS, F.expr("change_type <> 'exit' AS is_active"))
    has_changed = ~state.eqNullSafe(F.lead(state).over(desc_window))
    return (
        daily_changes.withColumns(
            {
                "opens": has_changed & ~is_erasure,
                "erased": F.bool_or(is_erasure).over(full_window),
            }
        )
        .filter(is_erasure | ~F.col("erased"))
        .withColumn(
            "valid_to",
            F.min(F.expr("if(opens, effective_date, NULL)")).over(future_window),
        )
        .drop("erased")
    )


def _build_job_versions(timeline: DataFrame) -> DataFrame:
    return timeline.filter("opens").selectExpr(
        "employee_id",
        "effective_date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *JOB_COLUMNS,
        "change_type <> 'exit' AS is_active",
    )
