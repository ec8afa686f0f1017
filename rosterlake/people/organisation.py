"""Reporting hierarchies, career paths and distinct employee counts per department."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.months import monthly_window
from rosterlake.functions.statistics import SKETCH_BITS
from rosterlake.operators.hierarchy import resolve_hierarchy
from rosterlake.operators.keyed import group_by_non_null, drop_nulls


def reporting_chains(roster: DataFrame) -> DataFrame:
    """Resolve the root of each employee's reporting chain and flag broken or cyclic chains."""
    chains = resolve_hierarchy(
        roster.selectExpr("employee_id AS node", "manager_id AS parent")
    )
    return chains.toDF("employee_id", "chain_status", "top_id", "depth")


def org_rollup(roster: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up report count, leavers and mean rating at all depths for each manager on the roster."""
    ratings = group_by_non_null(reviews, "employee_id").agg(
        F.sum("performance_rating").alias("points"),
        F.count("performance_rating").alias("ratings"),
    )
    measure_exprs = {
        "total_reports": "1L",
        "leavers": "bigint(NOT is_active)",
        "points": "coalesce(points, 0)",
        "ratings": "coalesce(ratings, 0)",
    }
    edges = roster.join(ratings, "employee_id", "left").selectExpr(
        "employee_id AS node",
        "manager_id AS parent",
        *(f"{expr} AS {name}" for name, expr in measure_exprs.items()),
    )
    descendant_totals = resolve_hierarchy(edges, list(measure_exprs)).withColumnRenamed(
        "node", "manager_id"
    )
    direct_report_counts = group_by_non_null(
        roster.filter("manager_id <> employee_id"), "manager_id"
    ).count()
    return direct_report_counts.join(
        descendant_totals.filter("total_reports > 0"), "manager_id"
    ).selectExpr(
        "manager_id",
        "count AS direct_reports",
        "total_reports",
        "leavers",
        "try_divide(points, ratings) AS avg_performance",
    )


def career_moves(history: DataFrame) -> DataFrame:
    """Compute the frequency, median time in role and mean pay ratio of each role transition.

    Time in role is measured from the start of a continuous period in that role. A raise or a
    transfer does not reset it, but a rehire does.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    versions = history.withColumn(
        "to_role", F.expr("if(is_active, job_role, NULL)")
    ).withColumns(
        {
            "from_role": F.lag("to_role").over(employee_window),
            "old_pay": F.lag("base_salary_annual").over(employee_window),
        }
    )
    role_changes = versions.filter("NOT to_role <=> from_role").withColumn(
        "days_in_role",
        F.datediff("valid_from", F.lag("valid_from").over(employee_window)),
    )

    pay_ratio = (
        "if(old_pay > 0 AND base_salary_annual > 0, base_salary_annual / old_pay, NULL)"
    )
    # median() keeps one counter per distinct value, and days_in_role has low cardinality.
    transitions = group_by_non_null(role_changes, "from_role", "to_role").agg(
        F.count("*").alias("moves"),
        F.median("days_in_role").alias("median_days_in_role"),
        F.avg(F.expr(pay_ratio)).alias("avg_pay_ratio"),
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_role"))
    return transitions.select(
        "from_role",
        "to_role",
        "moves",
        share.alias("share_of_origin"),
        "median_days_in_role",
        "avg_pay_ratio",
    )


def estimate_distinct_staff(fact: DataFrame) -> DataFrame:
    """Estimate monthly, rolling 12-month and cumulative distinct employees per department.

    Builds one HyperLogLog sketch per month. Longer periods merge sketches instead of recounting.
    """
    monthly_sketches = group_by_non_null(
        drop_nulls(fact, "employee_id"), "department", "year_month"
    ).agg(
        F.count("*").alias("employee_months"),
        F.hll_sketch_agg("employee_id", SKETCH_BITS).alias("staff"),
    )
    cumulative_window = monthly_window("department")
    sketches = {
        "staff_in_month": F.col("staff"),
        "staff_12_months": F.hll_union_agg("staff").over(
            cumulative_window.rangeBetween(-11, 0)
        ),
        "staff_to_date": F.hll_union_agg("staff").over(cumulative_window),
    }
    estimates = {
        name: F.hll_sketch_estimate(sketch) for name, sketch in sketches.items()
    }
    return monthly_sketches.withColumns(estimates).drop("staff")
