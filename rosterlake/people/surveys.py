"""Stratified employee sampling and bootstrap confidence intervals for satisfaction.

Random values are derived by hashing the seed and the employee id, so they are independent of row
order and partitioning, and deterministic across task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.numbers import round_for_comparison
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.ranking import with_positions
from rosterlake.sources.workspace import checkpoint

# The top bits of the hash split even the largest store into 4,096 equal-width buckets.
_BUCKET_BITS = 12

# The probability of a larger weight is below one in a billion.
_MAX_POISSON_WEIGHT = 12


def survey_sample(roster: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Return all active employees, flagging an exact one-in-``one_in`` sample of each store.

    Sample sizes are rounded up, and ``weight`` scales the sample to the store's population.
    """
    active_employees = roster.filter("is_active").select(
        "employee_id", "store_id", F.xxhash64(F.lit(seed), "employee_id").alias("lot")
    )
    bucket = F.shiftright("lot", 64 - _BUCKET_BITS)
    return (
        with_positions(active_employees, ["store_id"], bucket, ["lot", "employee_id"])
        .withColumn(
            "sample_size", F.expr(f"(group_size + {one_in - 1:d}) DIV {one_in:d}")
        )
        .selectExpr(
            "employee_id",
            "store_id",
            "group_size AS stratum_size",
            "sample_size",
            "group_size / sample_size AS weight",
            "rows_before < sample_size AS sampled",
        )
    )


def satisfaction_intervals(
    roster: DataFrame,
    reviews: DataFrame,
    seed: int,
    resamples: int = 500,
    min_employees: int = 10,
) -> DataFrame:
    """Estimate each department's mean satisfaction, 95% CI and probability of ranking highest.

    Uses the Poisson bootstrap: each employee gets an independent Poisson(1) weight per resample,
    which allows map-side aggregation and avoids collecting a department's rows in one place.
    """
    scores = group_by_non_null(
        drop_nulls(reviews, "employee_satisfaction"), "employee_id"
    ).agg(F.avg("employee_satisfaction").alias("score"))
    employees = drop_nulls(roster, "department").join(scores, "employee_id")
    # Repartition explicitly: Spark's size estimate does not account for the upcoming explode.
    num_partitions = roster.sparkSession.sparkContext.defaultParallelism
    employees = checkpoint(
        employees.select("employee_id", "department", "score").repartition(
            num_partitions
        )
    )

    department_stats = (
        employees.groupBy("department")
        .agg(
            F.count("*").alias("employees"),
            F.avg("score").alias("avg_satisfaction"),
            (F.stddev_samp("score") / F.sqrt(F.count("*"))).alias("standard_error"),
        )
        .filter(F.col("employees") >= min_employees)
    )
    resampled = _bootstrap_means(employees, seed, resamples).join(
        department_stats, "department"
    )

    resample_window = Window.partitionBy("resample")
    is_highest = round_for_comparison("mean") == F.max(
        round_for_comparison("mean")
    ).over(resample_window)
    return (
        resampled.withColumn("first", is_highest.cast("int"))
        .withColumn("win", F.col("first") / F.sum("first").over(resample_window))
        .groupBy(*department_stats.columns)
        .agg(
            F.percentile("mean", 0.025).alias("ci_low"),
            F.percentile("mean", 0.975).alias("ci_high"),
            (F.sum("win") / resamples).alias("happiest_share"),
        )
    )


def _bootstrap_means(employees: DataFrame, seed: int, resamples: int) -> DataFrame:
    """Compute the weighted mean per department and resample, unweighted if all weights are 0."""
    weighted_scores = (
        employees.withColumn("lot", F.xxhash64(F.lit(seed), "employee_id"))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn(
            "uniform", F.shiftrightunsigned(F.xxhash64("lot", "resample"), 11) / 2.0**53
        )
        .withColumn("weight", _poisson_inverse_cdf("uniform"))
    )
    mean = F.expr("coalesce(try_divide(sum(weight * score), sum(weight)), avg(score))")
    return weighted_scores.groupBy("department", "resample").agg(mean.alias("mean"))


def _poisson_inverse_cdf(uniform_col: str) -> Column:
    """Map a uniform value to a Poisson(1) count by inverse transform sampling."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_WEIGHT))
    cases = (
        f"WHEN {uniform_col} < {p!r}D THEN {count}"
        for count, p in enumerate(accumulate(pmf))
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_WEIGHT} END")
