"""Per-employee review trends over time.

Reviews are first reduced to one row per employee and month, with map-side aggregation. This keeps
window partitions from becoming skewed, even if one hot key accounts for a third of all reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import training_bucket
from rosterlake.functions.months import to_month_index, monthly_window
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.warehouse.star import REVIEW_KEY


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute monthly ratings and moving averages over calendar months, ignoring missing months."""
    employee_months = group_by_non_null(
        drop_nulls(reviews, "performance_rating"), *REVIEW_KEY
    ).agg(F.avg("performance_rating").alias("rating"))
    employee_window = monthly_window("employee_id")
    return employee_months.withColumns(
        {
            "avg_3_months": F.avg("rating").over(employee_window.rangeBetween(-2, 0)),
            "avg_12_months": F.avg("rating").over(employee_window.rangeBetween(-11, 0)),
            "months_in_12": F.count("rating")
            .over(employee_window.rangeBetween(-11, 0))
            .cast("int"),
            "rating_year_before": F.max("rating").over(
                employee_window.rangeBetween(-12, -12)
            ),
        }
    )


def overtime_streaks(
    reviews: DataFrame, min_hours: float = 20, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive high-overtime months, with the mean satisfaction in each."""
    overtime_months = (
        group_by_non_null(reviews, *REVIEW_KEY)
        .agg(
            F.max("overtime_hours").alias("hours"),
            F.avg("employee_satisfaction").alias("satisfaction"),
        )
        .filter(F.col("hours") >= min_hours)
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = to_month_index("year_month") - F.row_number().over(
        monthly_window("employee_id")
    )
    return (
        overtime_months.withColumn("run", streak_id)
        .groupBy("employee_id", "run")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            F.count("*").cast("int").alias("streak_months"),
            F.sum("hours").alias("total_overtime_hours"),
            F.avg("satisfaction").alias("avg_satisfaction"),
        )
        .filter(F.col("streak_months") >= min_months)
        .drop("run")
    )


def training_before_after(reviews: DataFrame, window_months: int = 3) -> DataFrame:
    """Compare the same employees' ratings before and after each month, by its training bucket."""
    employee_months = group_by_non_null(reviews, *REVIEW_KEY).agg(
        F.max("training_hours").alias("hours"),
        F.avg("performance_rating").alias("rating"),
    )
    employee_window = monthly_window("employee_id")
    no_training_bucket = F.when(F.col("hours") == 0, "none")
    events = employee_months.withColumns(
        {
            "training_bucket": F.coalesce(training_bucket("hours"), no_training_bucket),
            "before": F.avg("rating").over(
                employee_window.rangeBetween(-window_months, -1)
            ),
            "after": F.avg("rating").over(
                employee_window.rangeBetween(1, window_months)
            ),
        }
    )
    return group_by_non_null(
        drop_nulls(events, "before", "after"), "training_bucket"
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("employee_id").alias("employees"),
        F.avg("before").alias("avg_before"),
        F.avg("after").alias("avg_after"),
    )
