"""The four dimension tables and the employee-month fact table, built from staged tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import (
    copartition_by_group,
    estimate_size_bytes,
    join_copartitioned,
    join_salted,
    is_shuffle_reuse_enabled,
)
from rosterlake.operators.keyed import drop_nulls, unique_column_name
from rosterlake.staging.tables import deduplicate_by_id

REVIEW_KEY = ("employee_id", "year_month")

# Output columns of the employee dimension, in order.
DIM_EMPLOYEE_COLUMNS = (
    "employee_id",
    "full_name",
    "age",
    "age_band",
    "education_level",
    "hire_date",
    "exit_date",
    "is_active",
    "tenure_days",
    "department",
    "job_role",
    "job_level",
    "employment_type",
    "base_salary_annual",
    "store_id",
    "manager_id",
    "manager_name",
    "manager_status",
)

# Output columns of the fact table, in order, grouped by source table.
FACT_EMPLOYEE_COLUMNS = (
    "department",
    "job_role",
    "job_level",
    "employment_type",
    "store_id",
    "manager_id",
    "age",
    "age_band",
    "base_salary_annual",
    "is_active",
)
FACT_REVIEW_COLUMNS = (
    "performance_rating",
    "training_hours",
    "overtime_hours",
    "absenteeism_days",
    "promotion_flag",
    "salary_increase_flag",
    "monthly_bonus",
    "benefits_cost",
    "employee_satisfaction",
    "engagement_index",
    "manager_evaluation",
)
FACT_KPI_COLUMNS = (
    "kpi_1_name",
    "kpi_1_value",
    "kpi_2_name",
    "kpi_2_value",
    "kpi_3_name",
    "kpi_3_value",
    "productivity_index",
)
FACT_COLUMNS = (
    *REVIEW_KEY,
    "year",
    "month",
    *FACT_EMPLOYEE_COLUMNS,
    *FACT_REVIEW_COLUMNS,
    *FACT_KPI_COLUMNS,
)


def dim_employee(employees: DataFrame) -> DataFrame:
    """Return all staged employee rows without the store location, which is in ``dim_store``."""
    return employees.select(*DIM_EMPLOYEE_COLUMNS)


def dim_store(stores: DataFrame) -> DataFrame:
    """Return the staged store rows unchanged."""
    return stores


def dim_manager(employees: DataFrame) -> DataFrame:
    """Return one row per manager, taken from the first employee row with that ``manager_id``.

    ``department`` is therefore that of the first direct report, not the manager's own.
    """
    return deduplicate_by_id(employees, "manager_id").select(
        "manager_id", "manager_name", "manager_status", "department"
    )


def dim_date(reviews: DataFrame) -> DataFrame:
    """Return one row per month that has reviews. Gaps between months are not filled."""
    months = drop_nulls(reviews, "year_month").select("year_month").distinct()
    return months.withColumns(
        {
            "year": F.year("year_month"),
            "month": F.month("year_month"),
            "month_name": F.date_format("year_month", "MMMM"),
            "quarter": F.quarter("year_month"),
            "year_month_label": F.date_format("year_month", "yyyy-MM"),
        }
    )


def fact_employee_monthly(
    reviews: DataFrame, kpis: DataFrame, employees: DataFrame
) -> DataFrame:
    """Join each review with that month's KPIs and the employee's current attributes.

    The joins are null-safe and duplicate keys fan out rows; ``key_integrity_audit`` reports
    the number of null and duplicate keys.
    """
    return with_kpis_and_employee(reviews, kpis, employees).select(*FACT_COLUMNS)


def with_kpis_and_employee(
    reviews: DataFrame, kpis: DataFrame, employees: DataFrame
) -> DataFrame:
    """Join reviews with KPIs and employee attributes, keeping all review columns.

    Under ``shuffle_reuse`` the reviews are shuffled once for both joins.
    """
    if is_shuffle_reuse_enabled(reviews.sparkSession):
        return join_by_employee(
            reviews, kpis.select(*REVIEW_KEY, *FACT_KPI_COLUMNS), employees
        )
    return with_employee(with_kpis(reviews, kpis), employees, skewed_like=reviews)


def join_by_employee(
    reviews: DataFrame,
    measures: DataFrame,
    employees: DataFrame,
    condition: str = "true",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join reviews with same-month ``measures`` matching ``condition``, then with employees.

    All three inputs are co-partitioned by employee id. The output is clustered by employee,
    which also lets the repeated attributes compress well.
    """
    join_keys = ["employee_id"]
    group_column = unique_column_name("_group", reviews, measures)
    lookups = [measures, employees.select(*join_keys, *FACT_EMPLOYEE_COLUMNS)]
    reviews, measures, attributes = copartition_by_group(
        reviews, lookups, join_keys, group_column, skewed_like
    )
    joined = join_copartitioned(
        reviews,
        measures.hint("merge"),
        join_keys,
        group_column,
        ["year_month"],
        condition,
    )
    return join_copartitioned(joined, attributes, join_keys, group_column).drop(
        group_column
    )


def with_kpis(reviews: DataFrame, kpis: DataFrame, how: str = "left") -> DataFrame:
    """Join KPI columns onto reviews, salting skewed employee-month keys.

    A KPI table comparable in size to the reviews is never broadcast, however well it compresses.
    A much smaller one may be.
    """
    measures = kpis.select(*REVIEW_KEY, *FACT_KPI_COLUMNS)
    if 10 * estimate_size_bytes(measures) > estimate_size_bytes(reviews):
        measures = measures.hint("merge")
    return join_salted(reviews, measures, REVIEW_KEY, how)


def with_employee(
    reviews: DataFrame, employees: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    """Join employee attributes onto reviews, salting skewed employee ids."""
    attributes = employees.select("employee_id", *FACT_EMPLOYEE_COLUMNS)
    return join_salted(
        reviews, attributes, ["employee_id"], "left", skewed_like=skewed_like
    )
