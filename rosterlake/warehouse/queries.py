"""Publish individual analytics tables directly from a folder of raw tables.

Each function overwrites its table as Parquet and CSV under ``output_dir`` (by default a new
folder in the shared folder) and returns the stored rows. ``plans.refresh`` publishes all of
them in one run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.operators.joins import shuffle_reuse
from rosterlake.plans.catalog import ANALYTICS_TABLES
from rosterlake.sources.layer import Layer
from rosterlake.sources.workspace import resolve_output_folder


def dim_employee(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Publish the employee dimension."""
    return _publish(Dataset(spark, data_dir, as_of), "dim_employee", output_dir)


def dim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the store dimension."""
    return _publish(
        Dataset(spark, data_dir, keep_unknown_columns=True), "dim_store", output_dir
    )


def dim_manager(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the manager dimension, derived from the employee rows."""
    return _publish(Dataset(spark, data_dir), "dim_manager", output_dir)


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension, covering the months that have reviews."""
    return _publish(Dataset(spark, data_dir), "dim_date", output_dir)


def fact_employee_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table: every review with its KPIs and employee attributes."""
    return _publish(Dataset(spark, data_dir), "fact_employee_monthly", output_dir)


def turnover_by_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish leavers and turnover per department, highest turnover first."""
    return _publish(Dataset(spark, data_dir), "v_turnover_by_department", output_dir)


def salary_by_job_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean and median salary per job level and department."""
    return _publish(Dataset(spark, data_dir), "v_salary_by_job_level", output_dir)


def performance_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean rating per month."""
    return _publish(Dataset(spark, data_dir), "v_performance_by_month", output_dir)


def manager_team_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each manager's team size and team averages, highest performance first."""
    return _publish(Dataset(spark, data_dir), "v_manager_team_performance", output_dir)


def training_vs_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean rating and productivity per band of monthly training hours."""
    return _publish(Dataset(spark, data_dir), "v_training_vs_performance", output_dir)


def store_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales, target achievement and service metrics per store, highest sales first."""
    return _publish(Dataset(spark, data_dir), "v_store_revenue", output_dir)


def satisfaction_by_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish satisfaction and engagement per department, highest satisfaction first."""
    return _publish(
        Dataset(spark, data_dir), "v_satisfaction_by_department", output_dir
    )


def productivity_by_role(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish productivity and rating per job role, highest productivity first."""
    return _publish(Dataset(spark, data_dir), "v_productivity_by_role", output_dir)


def promotion_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every active employee's promotion score, highest first."""
    return _publish(Dataset(spark, data_dir), "v_promotion_candidates", output_dir)


def age_vs_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean rating, productivity and satisfaction per age band."""
    return _publish(Dataset(spark, data_dir), "v_age_vs_performance", output_dir)


def _publish(dataset: Dataset, table_name: str, output_dir: str | None) -> DataFrame:
    table = ANALYTICS_TABLES[table_name]
    layer = Layer(dataset.spark, resolve_output_folder(dataset.spark, output_dir))
    with shuffle_reuse(dataset.spark):
        layer.publish(
            table_name,
            table.build_alone(dataset.all_staged(table.exports).get),
            table.order,
        )
    return layer.read(table_name, order=table.order)
