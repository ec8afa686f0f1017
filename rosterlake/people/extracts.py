"""Pseudonymised review extracts with k-anonymous quasi-identifiers, for analysts outside HR."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_salted
from rosterlake.sources.workspace import store

# Listed in suppression order.
QUASI_IDENTIFIERS = ("store_id", "age_band", "job_level", "department")
MEASURES = (
    "performance_rating",
    "training_hours",
    "overtime_hours",
    "absenteeism_days",
    "employee_satisfaction",
    "engagement_index",
)
MIN_GROUP_SIZE = 5

# The ``hidden_columns`` value for employees who must be excluded from the extract.
SUPPRESSED_LEVEL = len(QUASI_IDENTIFIERS) + 1


def generalise(employees: DataFrame, min_group_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Suppress quasi-identifiers until each group has at least ``min_group_size`` employees.

    Employees in smaller groups have one column nulled at a time and are regrouped among themselves.
    ``hidden_columns`` counts the suppressed columns. Suppression levels are computed from the
    counts of the undersized groups, so the employee rows are joined only once.
    """
    employees = employees.select(
        "employee_id", *QUASI_IDENTIFIERS, F.lit(0).alias("everyone")
    )
    keys_by_level = [
        [*QUASI_IDENTIFIERS[level:], "everyone"] for level in range(SUPPRESSED_LEVEL)
    ]
    undersized_groups = []
    groups = employees.withColumn("members", F.lit(1))
    for group_keys in keys_by_level:
        groups = groups.groupBy(*group_keys).agg(F.sum("members").alias("members"))
        groups = store(groups.filter(F.col("members") < min_group_size))
        undersized_groups.append(groups.drop("members"))

    suppression_levels = undersized_groups.pop().withColumn(
        "hidden_columns", F.lit(SUPPRESSED_LEVEL)
    )
    for level, level_df in reversed(list(enumerate([employees, *undersized_groups]))):
        suppression_levels = join_salted(
            level_df, store(suppression_levels), keys_by_level[level], "left"
        ).fillna(level, "hidden_columns")
    masked_cols = (
        f"if(hidden_columns > {i}, NULL, {name}) AS {name}"
        for i, name in enumerate(QUASI_IDENTIFIERS)
    )
    return suppression_levels.selectExpr("employee_id", "hidden_columns", *masked_cols)


def review_extract(
    generalised: DataFrame, reviews: DataFrame, secret: str
) -> DataFrame:
    """Return each review's month and measures by ``person_key``, excluding suppressed employees."""
    releasable = generalised.filter(F.col("hidden_columns") < SUPPRESSED_LEVEL)
    releasable = releasable.withColumn(
        "person_key", pseudonymise("employee_id", secret)
    )
    measures = reviews.select("employee_id", "year_month", *MEASURES)
    return join_salted(measures, releasable, ["employee_id"], "inner").select(
        "person_key", "hidden_columns", *QUASI_IDENTIFIERS, "year_month", *MEASURES
    )


def pseudonymise(column: str, secret: str) -> Column:
    """Return a string column's hex HMAC-SHA-256. Linking it to the value requires the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_key, F.col(column).cast("binary")), 256)
    )
    return F.sha2(F.concat(outer_key, inner_digest), 256)
