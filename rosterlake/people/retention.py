"""Headcount flow, cohort retention, tenure survival and leading indicators of attrition.

Every function takes the roster: staged employees with one row per id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.months import to_month_index, monthly_window
from rosterlake.functions.numbers import percentage
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.summaries import fill_missing_months
from rosterlake.warehouse.star import REVIEW_KEY

RETENTION_HORIZONS = (90, 180, 365, 730)
ATTRITION_INDICATORS = (
    "performance_rating",
    "employee_satisfaction",
    "overtime_hours",
    "absenteeism_days",
)


def headcount_flow(roster: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly headcount, hires, exits and turnover per department before ``as_of``."""
    events = _filter_valid_employment_dates(roster).selectExpr(
        "department", "stack(2, hire_date, true, exit_date, false) AS (day, is_hire)"
    )
    monthly_counts = group_by_non_null(
        events.filter(F.col("day") < as_of).withColumn(
            "year_month", F.trunc("day", "month")
        ),
        "department",
        "year_month",
    ).agg(
        F.count_if("is_hire").alias("hires"),
        F.count_if(~F.col("is_hire")).alias("exits"),
    )

    net_change = F.col("hires") - F.col("exits")
    mean_headcount = F.expr("(opening_headcount + closing_headcount) / 2")
    return (
        fill_missing_months(
            monthly_counts, "department", through=F.date_sub(F.lit(as_of), 1)
        )
        .withColumn(
            "closing_headcount", F.sum(net_change).over(monthly_window("department"))
        )
        .withColumn("opening_headcount", F.col("closing_headcount") - net_change)
        .select(
            "department",
            "year_month",
            "opening_headcount",
            "hires",
            "exits",
            "closing_headcount",
            percentage("exits", mean_headcount).alias("turnover_pct"),
        )
    )


def cohort_retention(
    roster: DataFrame, as_of: date, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute the retention rate of each quarterly hire cohort at each horizon, given in days.

    An employee is eligible for a horizon only if it falls on or before ``as_of``.
    """
    eligible_hires = (
        _filter_valid_employment_dates(roster)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .withColumn("mark", F.date_add("hire_date", "horizon_days"))
        .filter(F.col("mark") <= as_of)
    )
    return (
        eligible_hires.groupBy(
            F.trunc("hire_date", "quarter").alias("cohort_start"), "horizon_days"
        )
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(F.expr("exit_date IS NULL OR exit_date > mark")).alias(
                "retained"
            ),
        )
        .withColumn("retention_rate", F.expr("retained / eligible"))
    )


def tenure_survival(roster: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier tenure curve per department, with one row per tenure with exits.

    Employees still active on ``as_of`` are right-censored at their observed tenure.
    """
    tenures = (
        _filter_valid_employment_dates(roster)
        .filter(F.col("hire_date") <= as_of)
        .withColumn(
            "tenure_days", F.datediff(F.least("exit_date", F.lit(as_of)), "hire_date")
        )
    )
    tenure_counts = group_by_non_null(tenures, "department", "tenure_days").agg(
        F.count("*").alias("spells"),
        F.count_if(F.col("exit_date") <= as_of).alias("exits"),
    )
    # Window partitions hold one row per distinct tenure, regardless of department size.
    tenure_asc_window = Window.partitionBy("department").orderBy("tenure_days")
    tenure_desc_window = Window.partitionBy("department").orderBy(F.desc("tenure_days"))
    return (
        tenure_counts.withColumn("at_risk", F.sum("spells").over(tenure_desc_window))
        .filter("exits > 0")
        .select(
            "department",
            "tenure_days",
            "at_risk",
            "exits",
            F.product(F.expr("1 - exits / at_risk"))
            .over(tenure_asc_window)
            .alias("survival"),
        )
    )


def pre_exit_signals(
    roster: DataFrame,
    reviews: DataFrame,
    measures: Sequence[str] = ATTRITION_INDICATORS,
    lookback_months: int = 12,
) -> DataFrame:
    """Compare leavers' measures with a baseline of retained employees, by months before exit.

    Each leaver is compared with their own department in the same calendar month, which controls
    for seasonality and departmental differences.
    """
    monthly_averages = group_by_non_null(reviews, *REVIEW_KEY).agg(
        *(F.avg(name).alias(name) for name in measures)
    )
    employees = drop_nulls(roster, "department").select(
        "employee_id", "department", "exit_date"
    )
    unpivoted = (
        monthly_averages.join(employees, "employee_id")
        .withColumn(
            "months_before_exit",
            to_month_index("exit_date") - to_month_index("year_month"),
        )
        .filter(
            F.isnull("exit_date")
            | F.col("months_before_exit").between(0, lookback_months - 1)
        )
        .unpivot(
            ["department", "year_month", "months_before_exit"],
            measures,
            "measure",
            "value",
        )
    )

    # Retained employees form the group with a null months_before_exit.
    baseline_keys = ["department", "year_month", "measure"]
    group_totals = (
        drop_nulls(unpivoted, "value")
        .groupBy(*baseline_keys, "months_before_exit")
        .agg(F.count("*").alias("people"), F.sum("value").alias("value_sum"))
    )
    retained_mean = F.expr("if(months_before_exit IS NULL, value_sum / people, NULL)")
    with_baseline = group_totals.withColumn(
        "baseline", F.max(retained_mean).over(Window.partitionBy(*baseline_keys))
    )
    return group_by_non_null(
        drop_nulls(with_baseline, "baseline"), "measure", "months_before_exit"
    ).agg(
        F.sum("people").alias("leavers"),
        F.expr("sum(value_sum) / sum(people)").alias("leaver_avg"),
        F.expr("sum(baseline * people) / sum(people)").alias("stayer_avg"),
    )


def _filter_valid_employment_dates(roster: DataFrame) -> DataFrame:
    """Drop employees with a null hire date or an exit date before their hire date."""
    return roster.filter("hire_date <= coalesce(exit_date, hire_date)")
