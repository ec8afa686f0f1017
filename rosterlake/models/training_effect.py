"""The causal effect of training on ratings, controlling for ability as a confounder.

The month-over-month change in an employee's rating is regressed on leads and lags of the change
in their training hours. First differencing removes employee fixed effects, including ability, and
demeaning by calendar month removes seasonality and trends. The estimate is causal unless training
is assigned in response to temporary rating shocks. Future training cannot affect the current
rating, so the row for month -1 is a placebo test of that assumption.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import is_in_range
from rosterlake.functions.months import monthly_window
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.moments import (
    Moments,
    compute_group_moments,
    solve_ols_slopes,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import checkpoint
from rosterlake.warehouse.star import REVIEW_KEY

LAG_MONTHS = (-1, 0, 1, 2, 3)
HOURS_PER_COURSE = 10

_Z_95 = 1.96


def estimate_training_effect(
    reviews: DataFrame, lag_months: Sequence[int] = LAG_MONTHS
) -> DataFrame:
    """Estimate the rating points gained from ten additional training hours at each monthly lag.

    ``employee_months`` counts the observations used, which have complete leads and lags, and
    ``months_left_out`` counts the rest. For comparison, ``naive_effect`` is the unadjusted slope
    of rating on lagged hours over all ``naive_months`` that have both values. Standard errors are
    clustered by employee. Estimates are null if they are not identifiable from the data.
    """
    lag_indices = range(len(lag_months))
    diff_cols = [*(f"hours_change_{i}" for i in lag_indices), "rating_change"]
    panel = checkpoint(_build_panel(reviews, lag_months))
    complete_cases = drop_nulls(panel, *diff_cols)

    monthly_moments = compute_group_moments(
        complete_cases, diff_cols, F.col("year_month")
    )
    scatter = sum(
        (moments.scatter for moments in monthly_moments.values()),
        np.zeros((len(diff_cols),) * 2),
    )
    effects = solve_ols_slopes(scatter)

    nulls = [None] * len(lag_indices)
    std_errors = (
        nulls
        if effects is None
        else _clustered_standard_errors(
            complete_cases, diff_cols, monthly_moments, scatter, effects
        )
    )
    total_count, complete_count, naive_effects, naive_counts = panel.agg(
        F.count("*"),
        F.expr(f"count({', '.join(diff_cols)})"),
        F.array(*(F.regr_slope("rating", f"hours_{i}") for i in lag_indices)),
        F.array(*(F.regr_count("rating", f"hours_{i}") for i in lag_indices)),
    ).first()
    estimates = create_local_dataframe(
        reviews.sparkSession,
        zip(
            lag_months,
            naive_effects,
            naive_counts,
            nulls if effects is None else effects,
            std_errors,
        ),
        "months_later INT, naive_effect DOUBLE, naive_months BIGINT, effect DOUBLE, "
        "standard_error DOUBLE",
    )
    return estimates.selectExpr(
        "*",
        f"effect - {_Z_95} * standard_error AS ci_low",
        f"effect + {_Z_95} * standard_error AS ci_high",
        f"{complete_count}L AS employee_months",
        f"{total_count - complete_count}L AS months_left_out",
    )


def _build_panel(reviews: DataFrame, lag_months: Sequence[int]) -> DataFrame:
    """Build an employee-month panel of ratings, lagged training (in courses) and their changes."""
    monthly_df = group_by_non_null(reviews, *REVIEW_KEY).agg(
        _mean_in_range("performance_rating").alias("rating"),
        (_mean_in_range("training_hours") / HOURS_PER_COURSE).alias("hours"),
    )
    employee_window = monthly_window("employee_id")

    def lag_by_months(name: str, offset: int) -> Column:
        return F.max(name).over(employee_window.rangeBetween(-offset, -offset))

    columns = {"rating_change": F.col("rating") - lag_by_months("rating", 1)}
    for i, lag in enumerate(lag_months):
        columns[f"hours_{i}"] = lag_by_months("hours", lag)
        columns[f"hours_change_{i}"] = lag_by_months("hours", lag) - lag_by_months(
            "hours", lag + 1
        )
    return monthly_df.withColumns(columns)


def _mean_in_range(measure: str) -> Column:
    return F.avg(F.when(is_in_range(measure), F.col(measure)))


def _clustered_standard_errors(
    panel: DataFrame,
    diff_cols: Sequence[str],
    monthly_moments: Mapping[date, Moments],
    scatter: np.ndarray,
    effects: np.ndarray,
) -> list[float]:
    """Compute clustered standard errors as the root sum of squares of per-employee influences."""
    monthly_means = create_local_dataframe(
        panel.sparkSession,
        [(month, moments.means.tolist()) for month, moments in monthly_moments.items()],
        "year_month DATE, averages ARRAY<DOUBLE>",
    )
    centred = [f"({name} - averages[{i}])" for i, name in enumerate(diff_cols)]

    def build_weighted_sum(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight!r}D * {x}" for weight, x in zip(weights.tolist(), centred)
        )

    residual = f"{centred[-1]} - ({build_weighted_sum(effects)})"
    influence_aggs = [
        F.expr(f"sum(({build_weighted_sum(row)}) * ({residual})) AS influence_{i}")
        for i, row in enumerate(np.linalg.inv(scatter[:-1, :-1]))
    ]
    influences = (
        panel.join(monthly_means, "year_month")
        .groupBy("employee_id")
        .agg(*influence_aggs)
    )
    return list(
        influences.selectExpr(
            *(f"sqrt(sum({c} * {c}))" for c in influences.columns[1:])
        ).first()
    )
