"""Promotion shortlists, promotion score backtesting and time to promotion.

The score uses no employee attributes, and duplicating all of an employee's rows leaves their means
unchanged. ``review_metrics`` can therefore be the fact table or, to save a join, just the reviews
with their KPIs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.measures import PROMOTION_WEIGHTS, means, promotion_score
from rosterlake.functions.months import to_month_index, monthly_window
from rosterlake.functions.numbers import round_for_comparison
from rosterlake.operators.keyed import group_by_non_null, drop_nulls, top_per_key
from rosterlake.sources.workspace import checkpoint
from rosterlake.warehouse.star import REVIEW_KEY


def shortlist_candidates(
    review_metrics: DataFrame, roster: DataFrame, per_store: int = 3
) -> DataFrame:
    """Return each store's highest-scoring active employees and its total candidate count."""
    scores = (
        group_by_non_null(review_metrics, "employee_id")
        .agg(*means(*PROMOTION_WEIGHTS))
        .select("employee_id", promotion_score().alias("promotion_score"))
    )
    active_employees = drop_nulls(roster, "store_id").filter("is_active")
    output_cols = ["employee_id", "full_name", "job_level", "promotion_score"]
    candidates = checkpoint(
        drop_nulls(scores, "promotion_score")
        .join(active_employees, "employee_id")
        .select("store_id", *output_cols)
    )
    rank_order = [round_for_comparison("promotion_score").desc(), "employee_id"]
    return (
        top_per_key(candidates, ["store_id"], rank_order, per_store)
        .join(
            candidates.groupBy("store_id").agg(F.count("*").alias("candidates")),
            "store_id",
        )
        .select("store_id", "place", *output_cols, "candidates")
    )


def score_backtest(review_metrics: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute the next-year promotion rate for each year and score band.

    Employees with no review in the next year are excluded because their outcome is unknown.
    """
    employee_years = group_by_non_null(review_metrics, "employee_id", "year").agg(
        *means(*PROMOTION_WEIGHTS), F.bool_or("promotion_flag").alias("promoted")
    )
    next_year_window = (
        Window.partitionBy("employee_id").orderBy("year").rangeBetween(1, 1)
    )
    outcomes = employee_years.select(
        "year",
        (
            F.floor(round_for_comparison(promotion_score()) / band_width) * band_width
        ).alias("score_band"),
        F.bool_or("promoted").over(next_year_window).alias("outcome"),
    )
    return (
        group_by_non_null(drop_nulls(outcomes, "outcome"), "year", "score_band")
        .agg(
            F.count("*").alias("employees"),
            F.count_if("outcome").alias("promoted_next_year"),
        )
        .withColumn("promotion_rate", F.expr("promoted_next_year / employees"))
    )


def intervals(
    reviews: DataFrame, roster: DataFrame, lookback_months: int = 6
) -> DataFrame:
    """Return each promotion with months since the previous one (or hire) and prior mean rating."""
    employee_months = group_by_non_null(reviews, *REVIEW_KEY).agg(
        F.bool_or("promotion_flag").alias("promoted"),
        F.sum("performance_rating").alias("points"),
        F.count("performance_rating").alias("ratings"),
    )
    employee_window = monthly_window("employee_id")
    lookback = employee_window.rangeBetween(-lookback_months, -1)
    prior_rating = F.try_divide(
        F.sum("points").over(lookback), F.sum("ratings").over(lookback)
    )
    promotions = (
        employee_months.withColumn("prior_rating", prior_rating)
        .filter("promoted")
        .withColumn("promotion_no", F.row_number().over(employee_window))
        .withColumn("previous", F.lag("year_month").over(employee_window))
    )
    months_waited = to_month_index("year_month") - to_month_index(
        F.coalesce("previous", "hire_date")
    )
    return promotions.join(
        roster.select("employee_id", "hire_date"), "employee_id", "left"
    ).select(
        *REVIEW_KEY,
        "promotion_no",
        months_waited.alias("months_waited"),
        "prior_rating"
    )
