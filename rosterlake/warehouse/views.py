"""The ten reporting views.

All views exclude rows with a null grouping key, and all except the promotion candidates
include former employees. Averages are computed over rows, so employees with more months carry
more weight. Results are unordered; ``plans.catalog`` defines each view's published sort order.

Views built on the fact table accept either raw fact rows or their partial aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import (
    PROMOTION_WEIGHTS,
    means,
    merge_partial_means,
    promotion_score,
)
from rosterlake.functions.numbers import (
    percentage,
    round_aggregate,
    round_half_even,
    total,
)
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.ranking import exact_median
from rosterlake.warehouse.star import dim_manager
from rosterlake.warehouse.tallies import to_partial_aggregates

MONEY_DECIMALS = 2
RATING_DECIMALS = 3

SERVICE_MEANS = (
    "avg_customer_satisfaction",
    "avg_nps_score",
    "avg_waste_pct",
    "avg_on_time_delivery",
)
CANDIDATE_ATTRIBUTES = (
    "full_name",
    "department",
    "job_role",
    "job_level",
    "base_salary_annual",
)


def turnover_by_department(employees: DataFrame) -> DataFrame:
    """Compute each department's turnover as a percentage of its current and former employees."""
    turnover_rate = round_half_even(
        percentage("resigned_employees", "total_employees"), 2
    )
    counts = group_by_non_null(employees, "department").agg(*turnover_counts())
    return counts.withColumn("turnover_rate_pct", turnover_rate)


def salary_by_job_level(employees: DataFrame) -> DataFrame:
    """Compute the mean and exact median salary per job level and department."""
    keys = ["job_level", "department"]
    salaries = drop_nulls(employees, *keys)
    summary = salaries.groupBy(*keys).agg(
        F.avg("base_salary_annual").alias("mean"),
        F.count("base_salary_annual").alias("employee_count"),
    )
    return summary.join(
        exact_median(salaries, keys, "base_salary_annual"), keys, "left"
    ).select(
        *keys,
        round_aggregate("mean", MONEY_DECIMALS).alias("avg_salary"),
        round_aggregate("median", MONEY_DECIMALS).alias("median_salary"),
        "employee_count",
    )


def performance_by_month(fact: DataFrame) -> DataFrame:
    """Compute the average rating per month. ``employee_count`` counts ratings, not employees."""
    monthly_ratings = group_by_non_null(to_partial_aggregates(fact), "year_month").agg(
        *merge_partial_means("avg_performance", places=RATING_DECIMALS),
        F.sum("avg_performance_count").alias("employee_count"),
    )
    return monthly_ratings.select(
        F.year("year_month").alias("year"), F.month("year_month").alias("month"), "*"
    )


def manager_team_performance(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute average performance, engagement and satisfaction for each manager's team."""
    metrics = "avg_performance", "avg_engagement", "avg_satisfaction"
    return team_summary(
        to_partial_aggregates(fact),
        employees,
        *merge_partial_means(*metrics, places=RATING_DECIMALS),
    )


def training_vs_performance(fact: DataFrame) -> DataFrame:
    """Compute average performance and productivity per training bucket.

    Months without training are excluded.
    """
    return _monthly_means(
        fact, "training_bucket", "avg_performance", "avg_productivity"
    )


def store_revenue(outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute actual versus target sales and average service metrics per store."""
    totals = group_by_non_null(outcomes, "store_id").agg(
        total("sales_target").alias("total_sales_target"),
        round_aggregate(total("sales_actual"), MONEY_DECIMALS).alias(
            "total_sales_actual"
        ),
        *means(*SERVICE_MEANS, places=2),
    )
    achievement_pct = round_half_even(
        percentage("total_sales_actual", "total_sales_target"), 2
    )
    return totals.withColumn("overall_achievement_pct", achievement_pct).join(
        stores.select("store_id", "store_name", "city", "store_type"),
        "store_id",
        "left",
    )


def satisfaction_by_department(fact: DataFrame) -> DataFrame:
    """Compute average satisfaction, engagement and manager evaluation per department."""
    return _monthly_means(
        fact, "department", "avg_satisfaction", "avg_engagement", "avg_manager_eval"
    )


def productivity_by_role(fact: DataFrame) -> DataFrame:
    """Compute average productivity and performance per job role."""
    return _monthly_means(fact, "job_role", "avg_productivity", "avg_performance")


def promotion_candidates(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute a promotion score for every active employee who has been reviewed."""
    counts = (
        F.sum(name).alias(name) for name in ("total_promotions", "months_observed")
    )
    employee_metrics = group_by_non_null(
        to_partial_aggregates(fact), "employee_id"
    ).agg(*merge_partial_means(*PROMOTION_WEIGHTS), *counts)
    return score_candidates(employee_metrics, employees)


def age_vs_performance(fact: DataFrame) -> DataFrame:
    """Compute average performance, productivity and satisfaction per age band.

    An employee's current age band applies to all of their historical months.
    """
    return _monthly_means(
        fact, "age_band", "avg_performance", "avg_productivity", "avg_satisfaction"
    )


def turnover_counts() -> list[Column]:
    """Return aggregate expressions counting total and inactive employees with a non-null ID."""
    return [
        F.count("employee_id").alias("total_employees"),
        F.count_if(F.isnotnull("employee_id") & ~F.col("is_active")).alias(
            "resigned_employees"
        ),
    ]


def promotion_counts() -> list[Column]:
    """Return aggregate expressions counting promotions and fact rows with a non-null month."""
    return [
        F.count_if("promotion_flag").alias("total_promotions"),
        F.count("year_month").alias("months_observed"),
    ]


def team_summary(fact: DataFrame, employees: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` and count reviewed employees per manager, adding name and status."""
    teams = group_by_non_null(fact, "manager_id").agg(
        *measures, F.count_distinct("employee_id").alias("team_size")
    )
    return teams.join(dim_manager(employees).drop("department"), "manager_id", "left")


def score_candidates(employee_metrics: DataFrame, employees: DataFrame) -> DataFrame:
    """Score active employees from their three average metrics and join their attributes."""
    active_employees = employees.filter("is_active").select(
        "employee_id", *CANDIDATE_ATTRIBUTES
    )
    scored = employee_metrics.withColumn(
        "promotion_score", round_aggregate(promotion_score(), 2)
    )
    return scored.join(active_employees, "employee_id")


def _monthly_means(fact: DataFrame, group_key: str, *names: str) -> DataFrame:
    return group_by_non_null(to_partial_aggregates(fact), group_key).agg(
        *merge_partial_means(*names, places=RATING_DECIMALS),
        F.sum("employee_months").alias("employee_months"),
    )
