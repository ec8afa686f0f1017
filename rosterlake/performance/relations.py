"""Regressions and correlations between workforce measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import is_in_range
from rosterlake.functions.numbers import snap_to_zero
from rosterlake.functions.statistics import correlation, intercept, slope
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.moments import Moments, compute_group_moments
from rosterlake.operators.summaries import (
    create_local_dataframe,
    aggregate_with_grand_total,
)

WORKFORCE_MEASURES = (
    "absenteeism_days",
    "age",
    "base_salary_annual",
    "employee_satisfaction",
    "engagement_index",
    "manager_evaluation",
    "overtime_hours",
    "performance_rating",
    "productivity_index",
    "training_hours",
)


def regress_rating_on_training(fact: DataFrame) -> DataFrame:
    """Regress rating on training hours, per department and overall (null department)."""
    xy_cols = ("training_hours", "performance_rating")
    observations = (
        drop_nulls(fact, *xy_cols)
        .filter(is_in_range("training_hours"))
        .select("department", *xy_cols)
    )
    return aggregate_with_grand_total(
        observations,
        "department",
        F.count("performance_rating").alias("pairs"),
        slope(*xy_cols).alias("slope"),
        intercept(*xy_cols).alias("intercept"),
        correlation(*xy_cols).alias("correlation"),
    )


def regress_rating_on_age(roster: DataFrame, reviews: DataFrame) -> DataFrame:
    """Regress employees' mean ratings on age, per job level and overall (null job level)."""
    ratings = group_by_non_null(
        drop_nulls(reviews, "performance_rating"), "employee_id"
    ).agg(F.avg("performance_rating").alias("rating"))
    rated_employees = roster.filter(is_in_range("age")).join(ratings, "employee_id")
    return aggregate_with_grand_total(
        rated_employees.select("job_level", "age", "rating"),
        "job_level",
        F.count("rating").alias("employees"),
        F.avg("age").alias("avg_age"),
        F.avg("rating").alias("avg_performance"),
        slope("age", "rating").alias("slope"),
        correlation("age", "rating", ignore_noise=True).alias("correlation"),
    )


def measure_correlations(
    fact: DataFrame, measures: Sequence[str] = WORKFORCE_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each measure pair over pairwise-complete rows.

    Rows are grouped by a bitmask of their non-null measures, giving at most 1,024 groups for ten
    measures. A pair's moments are merged from the groups in which both measures are non-null.
    """
    bit_exprs = (
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(measures)
    )
    zero_filled = fact.selectExpr(
        f"{' + '.join(bit_exprs)} AS pattern",
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
    )
    group_moments = compute_group_moments(zero_filled, measures, F.col("pattern"))

    rows = []
    for a, b in combinations(range(len(measures)), 2):
        complete_groups = (
            group for mask, group in group_moments.items() if mask >> a & mask >> b & 1
        )
        moments = sum(complete_groups, Moments.of_no_rows(len(measures)))
        rows.append(
            (measures[a], measures[b], moments.count, moments.correlation(a, b))
        )
    schema = "measure_a STRING, measure_b STRING, pairs BIGINT, correlation DOUBLE"
    correlations = create_local_dataframe(fact.sparkSession, rows, schema)
    return correlations.withColumn("correlation", snap_to_zero("correlation"))
