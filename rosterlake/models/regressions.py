"""Least-squares regressions for ratings and salaries, fitted without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import snap_to_zero
from rosterlake.operators.keyed import drop_nulls
from rosterlake.operators.least_squares import MAX_DIRECT_TERMS, solve_least_squares
from rosterlake.operators.moments import (
    Moments,
    compute_group_moments,
    solve_ols_slopes,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import checkpoint

RATING_PREDICTORS = (
    "training_hours",
    "overtime_hours",
    "absenteeism_days",
    "employee_satisfaction",
    "engagement_index",
    "age",
)
PAY_CATEGORICAL_FEATURES = ("job_level", "department", "employment_type")


def rating_drivers(
    fact: DataFrame, predictors: Sequence[str] = RATING_PREDICTORS
) -> DataFrame:
    """Regress performance rating on the predictors and return the OLS coefficients.

    A single aggregation computes all covariances, so the driver only solves a small matrix.
    Coefficients are null if they are not identifiable from the data.
    """
    columns = [*predictors, "performance_rating"]
    moments_by_group = compute_group_moments(
        drop_nulls(fact, *columns), columns, F.lit("all")
    )
    moments = moments_by_group.get("all", Moments.of_no_rows(len(columns)))

    coefficients, r_squared = [None] * len(columns), None
    slopes = solve_ols_slopes(moments.scatter) if moments.varies[:-1].all() else None
    if slopes is not None:
        coefficients = [moments.means[-1] - slopes @ moments.means[:-1], *slopes]
        if moments.varies[-1]:
            r_squared = slopes @ moments.scatter[:-1, -1] / moments.scatter[-1, -1]

    terms = zip(["intercept", *predictors], coefficients)
    estimates = create_local_dataframe(
        fact.sparkSession,
        [(*term, moments.count, r_squared) for term in terms],
        "term STRING, coefficient DOUBLE, rows_used BIGINT, r_squared DOUBLE",
    )
    return estimates.withColumns(
        {name: snap_to_zero(name) for name in ("coefficient", "r_squared")}
    )


def estimate_expected_pay(
    roster: DataFrame, max_direct_terms: int = MAX_DIRECT_TERMS
) -> DataFrame:
    """Estimate each active employee's expected salary and actual-to-expected pay ratio.

    Log salary is regressed on tenure with fixed effects for job level, department and employment
    type. Employees who share all three reduce exactly to two weighted equations: one for the
    group means and one for the within-group slope.
    """
    employees = drop_nulls(roster, *PAY_CATEGORICAL_FEATURES, "tenure_days").filter(
        "is_active AND base_salary_annual > 0"
    )
    employees = checkpoint(
        employees.select(
            "employee_id",
            "base_salary_annual",
            "tenure_days",
            *PAY_CATEGORICAL_FEATURES,
        )
    )

    with_log_pay = employees.selectExpr("*", "ln(base_salary_annual) AS log_pay")
    group_stats = (
        with_log_pay.filter("log_pay < double('Infinity')")
        .groupBy(*PAY_CATEGORICAL_FEATURES)
        .agg(
            F.count("*").alias("people"),
            F.avg("tenure_days").alias("tenure"),
            F.avg("log_pay").alias("log_pay"),
            F.var_pop("tenure_days").alias("variance"),
            F.covar_pop("tenure_days", "log_pay").alias("covariance"),
            F.expr("min(tenure_days) < max(tenure_days) AS tenure_varies"),
        )
    )
    effects = [
        f"concat('{feature}=', {feature})" for feature in PAY_CATEGORICAL_FEATURES
    ]
    one_hot_terms = ", ".join(f"{effect}, 1D" for effect in effects)
    mean_equations = group_stats.selectExpr(
        "double(people) AS weight",
        "log_pay AS target",
        f"map('tenure', tenure, {one_hot_terms}) AS terms",
    )
    slope_equations = group_stats.filter("tenure_varies").selectExpr(
        "people * variance AS weight",
        "covariance / variance AS target",
        "map('tenure', 1D) AS terms",
    )
    coefficients = solve_least_squares(
        mean_equations.unionByName(slope_equations), max_direct_terms
    )

    tenure_slope = coefficients.filter("term = 'tenure'").select("coefficient").scalar()
    fitted = employees.withColumn("log_pay", F.col("tenure_days") * tenure_slope)
    for effect in effects:
        fitted = (
            fitted.withColumn("term", F.expr(effect))
            .join(coefficients, "term", "left")
            .withColumn("log_pay", F.expr("log_pay + coefficient"))
            .drop("term", "coefficient")
        )
    return fitted.selectExpr(
        "employee_id",
        "base_salary_annual",
        "exp(log_pay) AS expected_salary",
        "try_divide(base_salary_annual, exp(log_pay)) AS pay_ratio",
    )
