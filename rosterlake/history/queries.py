"""Apply the feeds in a data directory to stored tables.

Tables are written under ``output_dir``, which defaults to a new directory in the shared folder.
Existing tables are updated incrementally instead of rebuilt, and every job is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.dataset import EXPORT_DATE, FEEDS_END_DATE, Dataset
from rosterlake.history import restatements
from rosterlake.history.corrections import CorrectedFact, CorrectedReviews
from rosterlake.history.current_employees import CurrentEmployees
from rosterlake.history.job_history import (
    StoredJobHistory,
    job_history,
    join_reviews_to_job_history,
)
from rosterlake.history.views import CorrectedViews
from rosterlake.operators.keyed import union_all
from rosterlake.sources.workspace import resolve_output_folder, store


def performance_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, amended and withdrawn reviews into the stored reviews."""
    dataset = Dataset(spark, data_dir)
    reviews = CorrectedReviews(
        spark, f"{resolve_output_folder(spark, output_dir)}/corrected_reviews"
    )
    reviews.start_from(dataset.reviews)
    reviews.apply(dataset.corrections)
    return reviews.read()


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Apply corrections to the fact table by month: the backlog before ``as_of``, then the rest."""
    dataset = Dataset(spark, data_dir, as_of)
    fact = _initialize_fact(dataset, resolve_output_folder(spark, output_dir))
    for batch in _split_corrections(dataset):
        fact.apply(batch)
    return fact.read()


def views_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Refresh the seven fact table views and snapshot them after each batch of corrections."""
    dataset = Dataset(spark, data_dir, as_of)
    output_root = resolve_output_folder(spark, output_dir)
    fact = _initialize_fact(dataset, output_root)
    views = CorrectedViews(fact, dataset.employees, f"{output_root}/corrected_views")
    snapshots = []
    views.refresh()
    for batch_number, batch in enumerate(_split_corrections(dataset), 1):
        fact.apply(batch)
        views.refresh()
        snapshots.append(
            store(views.overview().selectExpr(f"{batch_number} AS load_no", "*"))
        )
    return union_all(snapshots)


def employee_changes_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Merge subsequent hires, job changes, exits and erasures into the employee snapshot."""
    dataset = Dataset(spark, data_dir, as_of)
    root = f"{resolve_output_folder(spark, output_dir)}/current_employees"
    employees = CurrentEmployees(spark, root, as_of)
    employees.start_from(dataset.roster)
    employees.merge(dataset.changes)
    employees.table.purge()
    return employees.read()


def employee_job_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist an SCD2 history of each employee's role, pay, store and manager."""
    history = StoredJobHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/job_history"
    )
    history.merge(Dataset(spark, data_dir).changes)
    history.table.purge()
    return history.read()


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the employee's job as of the review month, not their current job."""
    dataset = Dataset(spark, data_dir)
    reviews = dataset.reviews.select(
        "employee_id", "year_month", "performance_rating", "employee_satisfaction"
    )
    return join_reviews_to_job_history(reviews, job_history(dataset.changes))


def headcount_restatements(
    spark: SparkSession, data_dir: str, end_date: date = FEEDS_END_DATE
) -> DataFrame:
    """Compare monthly headcount as originally reported and as restated by backdated changes."""
    return restatements.headcount_restatements(
        Dataset(spark, data_dir).changes, end_date
    )


def _initialize_fact(dataset: Dataset, output_root: str) -> CorrectedFact:
    fact = CorrectedFact(
        dataset.spark, f"{output_root}/corrected_fact", dataset.kpis, dataset.employees
    )
    fact.start_from(dataset.reviews)
    return fact


def _split_corrections(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Split corrections into those received before the as-of date and those on or after it."""
    is_backlog = F.to_date("received_at") < dataset.as_of
    return dataset.corrections.filter(is_backlog), dataset.corrections.filter(
        ~is_backlog
    )
