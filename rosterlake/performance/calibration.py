"""Calibration of manager evaluations across teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import snap_to_zero
from rosterlake.operators.joins import join_salted
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.others import with_leave_one_out_sums
from rosterlake.sources.workspace import store


def calibrated_evaluations(roster: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each employee's mean yearly evaluation, adjusted for manager leniency.

    Leniency is the teammates' mean gap between manager evaluation and performance rating, minus
    the overall mean gap for that year. The team mean is leave-one-out, so an employee with no
    teammates is not adjusted.
    """
    rated_reviews = drop_nulls(reviews, "performance_rating", "manager_evaluation")
    employee_years = store(
        group_by_non_null(rated_reviews, "employee_id", "year")
        .agg(
            F.expr("avg(manager_evaluation) AS avg_evaluation"),
            F.expr("avg(manager_evaluation) - avg(performance_rating) AS gap"),
        )
        .join(
            drop_nulls(roster, "manager_id").select("employee_id", "manager_id"),
            "employee_id",
        )
        .withColumn("members", F.lit(1))
    )
    baseline = store(
        employee_years.groupBy("year").agg(F.avg("gap").alias("usual_gap"))
    )
    team_sums = with_leave_one_out_sums(
        employee_years, ["manager_id", "year"], "employee_id", ["members", "gap"]
    )
    leniency = F.expr("try_divide(other_gap, other_members) - usual_gap")
    calibrated = F.col("avg_evaluation") - F.coalesce(leniency, F.lit(0))
    return join_salted(
        team_sums, baseline, ["year"], "inner", skewed_like=employee_years
    ).select(
        "employee_id",
        "year",
        "manager_id",
        snap_to_zero("avg_evaluation").alias("avg_evaluation"),
        snap_to_zero("gap").alias("gap"),
        F.col("other_members").alias("teammates"),
        snap_to_zero(leniency).alias("leniency"),
        snap_to_zero(calibrated).alias("calibrated_evaluation"),
    )
