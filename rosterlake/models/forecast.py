"""Monthly sales forecasts for every store.

A forecast is the chain-wide monthly factor (trend and seasonality) times the store's size
relative to that factor. The factor is pooled over all stores, so it also applies to new stores.
Store size and drift are estimated with medians, so that a data entry error or a one-month closure
is not extrapolated.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rosterlake.functions.months import month_index_to_date, to_month_index
from rosterlake.functions.numbers import round_half_even
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import checkpoint

# A store's year-over-year drift is clamped to this factor in either direction, and
# extrapolated for at most this many years.
_MAX_YEARLY_DRIFT = 1.15
_MAX_DRIFT_YEARS = 2

# Ridge penalties on seasonality and trend, in observed months. They only matter for short series.
_SEASON_PENALTY = 1e-3
_GROWTH_PENALTY = 0.1


def forecast_sales(
    outcomes: DataFrame, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast store sales from ``first_month`` onward, training on earlier months only.

    Each row also includes the month's actual and prior-year sales, where available.
    """
    start = first_month.year * 12 + first_month.month - 1
    monthly_sales = checkpoint(
        group_by_non_null(
            drop_nulls(outcomes, "sales_actual"), "store_id", "year_month"
        )
        .agg(F.sum("sales_actual").alias("sales"))
        .select("store_id", to_month_index("year_month").alias("month"), "sales")
    )
    history = monthly_sales.filter(F.col("month") < start).withColumn(
        "sales", F.expr("if(sales > 0 AND sales < double('Infinity'), sales, NULL)")
    )
    horizon = range(start, start + horizon_months)
    factors = _fit_trend_and_seasonality(_build_chain_sales_index(history), horizon)
    factors_df = create_local_dataframe(
        outcomes.sparkSession, factors, "month INT, pattern DOUBLE"
    )

    drift_years = f"least((month - size_month) / 12, {_MAX_DRIFT_YEARS})"
    forecast = F.expr(f"coalesce(pattern * size * pow(drift, {drift_years}), 0)")
    forecasts = (
        _estimate_store_sizes(history.join(factors_df, "month", "left"))
        .withColumn("month", F.explode(F.lit(list(horizon))))
        .join(factors_df, "month")
    )
    actuals = monthly_sales.filter(F.col("month") >= start).withColumnRenamed(
        "sales", "actual_sales"
    )
    prior_year = monthly_sales.filter(
        F.col("month").between(start - 12, horizon[-1] - 12)
    ).selectExpr("store_id", "month + 12 AS month", "sales AS sales_year_before")
    return (
        forecasts.join(actuals, ["store_id", "month"], "left")
        .join(prior_year, ["store_id", "month"], "left")
        .select(
            "store_id",
            month_index_to_date("month").alias("year_month"),
            "actual_sales",
            "sales_year_before",
            round_half_even(forecast, 2).alias("forecast_sales"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the model and a seasonal naive baseline over the same months."""
    unpivot_expr = "stack(2, 'model', forecast_sales, 'baseline', sales_year_before) AS (scorer, guess)"
    predictions = drop_nulls(forecasts, "actual_sales", "sales_year_before").selectExpr(
        "*", unpivot_expr
    )
    absolute_error = F.expr("sum(abs(guess - actual_sales))")
    return predictions.groupBy("scorer").agg(
        F.count("*").alias("store_months"),
        absolute_error.alias("absolute_error"),
        F.try_divide(absolute_error, F.sum(F.abs("actual_sales"))).alias(
            "relative_error"
        ),
    )


def _build_chain_sales_index(history: DataFrame) -> list[Row]:
    """Return each month's count of stores with sales and mean log sales, demeaned by store."""
    log_sales = F.log("sales")
    demeaned = log_sales - F.avg(log_sales).over(Window.partitionBy("store_id"))
    by_month = (
        drop_nulls(history, "sales")
        .select("month", demeaned.alias("relative"))
        .groupBy("month")
    )
    return sorted(by_month.agg(F.count("*"), F.avg("relative")).collect())


def _fit_trend_and_seasonality(
    sales_index: Sequence[Row], horizon: Sequence[int]
) -> list[tuple[int, float]]:
    """Fit an intercept, annual trend and monthly seasonality, and extrapolate over the horizon."""
    if not sales_index:
        return [(month, 1.0) for month in horizon]
    train_months, store_counts, index_values = zip(*sales_index)
    months = np.array([*train_months, *horizon])
    # Clip old dates, or mistyped years would have enough leverage to dominate the trend.
    years = np.maximum((months - horizon[0]) / 12, -10)
    design = np.column_stack([np.ones(len(months)), years, np.eye(12)[months % 12]])

    train_design = design[: len(train_months)]
    weighted = train_design.T * (np.array(store_counts) / max(store_counts))
    penalty = np.diag([0, _GROWTH_PENALTY, *[_SEASON_PENALTY] * 12])
    coefficients = np.linalg.solve(
        weighted @ train_design + penalty, weighted @ index_values
    )
    return list(zip(months.tolist(), np.exp(design @ coefficients).tolist()))


def _estimate_store_sizes(history: DataFrame) -> DataFrame:
    """Estimate each store's ``size`` over its last 12 months and its year-over-year ``drift``."""
    months_ago = F.max("month").over(Window.partitionBy("store_id")) - F.col("month")
    drift = F.expr("coalesce(size / size_before, 1)")
    clamped_drift = F.least(
        F.greatest(drift, F.lit(1 / _MAX_YEARLY_DRIFT)), F.lit(_MAX_YEARLY_DRIFT)
    )
    return (
        history.withColumn("years_ago", F.floor(months_ago / 12))
        .groupBy("store_id")
        .agg(
            F.expr("median(sales / pattern) FILTER (WHERE years_ago = 0) AS size"),
            F.expr("avg(month) FILTER (WHERE years_ago = 0) AS size_month"),
            F.expr(
                "median(sales / pattern) FILTER (WHERE years_ago = 1) AS size_before"
            ),
        )
        .select("store_id", "size", "size_month", clamped_drift.alias("drift"))
    )
