"""Salary benchmarks by peer group. A single group may contain a large share of the workforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import percentage
from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.ranking import (
    exact_median,
    median_of_positions,
    value_positions,
)
from rosterlake.sources.workspace import checkpoint
from rosterlake.warehouse.views import turnover_counts

SALARY_COLUMN = "base_salary_annual"
PEER_GROUP_KEY = ("job_level", "department")
CUBE_DIMENSIONS = ("department", "job_level", "employment_type")
PERCENTILES = (10, 25, 50, 75, 90)


def pay_position(roster: DataFrame) -> DataFrame:
    """Compute each active employee's compa-ratio and salary percent rank in their peer group."""
    active_salaries = drop_nulls(roster, *PEER_GROUP_KEY).filter(
        f"is_active AND {SALARY_COLUMN} > 0"
    )
    active_salaries = checkpoint(
        active_salaries.select("employee_id", *PEER_GROUP_KEY, SALARY_COLUMN)
    )
    positions = value_positions(active_salaries, PEER_GROUP_KEY, SALARY_COLUMN)
    medians = median_of_positions(positions, PEER_GROUP_KEY, SALARY_COLUMN)
    salary_stats = join_null_safe(positions, medians, PEER_GROUP_KEY, "inner")
    return join_null_safe(
        active_salaries, salary_stats, [*PEER_GROUP_KEY, SALARY_COLUMN], "inner"
    ).selectExpr(
        *active_salaries.columns,
        "group_size AS peers",
        "median AS peer_median",
        f"{SALARY_COLUMN} / median AS compa_ratio",
        "rows_before / greatest(group_size - 1, 1) AS share_paid_less",
    )


def salary_quantiles(employees: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate ``PERCENTILES`` per peer group, in one pass and with bounded memory.

    Each result is an observed salary with a rank error of at most ``relative_error`` * group size.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = group_by_non_null(
        drop_nulls(employees, SALARY_COLUMN), *PEER_GROUP_KEY
    ).agg(
        F.count("*").alias("employee_count"),
        F.percentile_approx(
            SALARY_COLUMN, probabilities, round(1 / relative_error)
        ).alias("quantiles"),
    )
    percentile_cols = {
        f"p{percentile}": F.get("quantiles", i)
        for i, percentile in enumerate(PERCENTILES)
    }
    return quantiles.withColumns(percentile_cols).drop("quantiles")


def turnover_and_pay_cube(employees: DataFrame) -> DataFrame:
    """Compute turnover and the mean and exact median salary over a cube of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask (4, 2, 1) of the rolled-up dimensions, distinguishing subtotals from
    null values. The 8 grouping sets are exploded into rows because ``median`` with ``cube`` would
    shuffle every salary in the company into one task.
    """
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dimensions = {
        name: F.expr(f"if(getbit(rolled_up, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    exploded = employees.withColumn("rolled_up", grouping_ids).withColumns(
        masked_dimensions
    )

    keys = ["rolled_up", *CUBE_DIMENSIONS]
    summary = exploded.groupBy(*keys).agg(
        *turnover_counts(), F.avg(SALARY_COLUMN).alias("avg_salary")
    )
    return join_null_safe(
        summary, exact_median(exploded, keys, SALARY_COLUMN), keys, "left"
    ).select(
        *keys,
        "total_employees",
        "resigned_employees",
        percentage("resigned_employees", "total_employees").alias("turnover_rate_pct"),
        "avg_salary",
        F.col("median").alias("median_salary"),
    )
