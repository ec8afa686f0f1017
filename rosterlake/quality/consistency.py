"""Consistency checks within and across data sources."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions import parsing
from rosterlake.functions.numbers import total
from rosterlake.history.job_history import (
    IS_ERASURE,
    JOB_COLUMNS,
    change_precedence_order,
)
from rosterlake.operators.joins import join_null_safe, join_salted
from rosterlake.operators.keyed import first_per_key, group_by_non_null, union_all

# String columns used as grouping keys in reports.
LABEL_COLUMNS = {
    "employees": ("department", "job_role", "job_level", "employment_type"),
    "stores": ("city", "store_type"),
    "role_kpis": ("kpi_1_name", "kpi_2_name", "kpi_3_name"),
    "business_outcomes": ("department",),
}


def label_variants(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only by case or surrounding spaces.

    Labels are compared within each column. Staging does not normalize text, so each variant gets
    its own row in the views. The most frequent spelling is canonical, with ties going to the first
    in code point order.
    """
    labels = union_all(
        staged[table]
        .unpivot([], list(columns), "column_name", "label")
        .withColumn("table_name", F.lit(table))
        for table, columns in LABEL_COLUMNS.items()
    )
    label_counts = (
        group_by_non_null(labels, "table_name", "column_name", "label")
        .agg(F.count("*").alias("label_rows"))
        .withColumn("folded", F.expr(parsing.lower_case("trim(label)")))
    )
    group_keys = ["table_name", "column_name", "folded"]
    canonical = label_counts.groupBy(*group_keys).agg(
        F.expr("min_by(label, struct(-label_rows, label)) AS usual_label"),
        F.max("label_rows").alias("usual_rows"),
    )
    variants = join_null_safe(
        label_counts, canonical, group_keys, "inner", "label <> usual_label"
    )
    return variants.drop("folded")


def reviews_outside_employment(roster: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count ``before_hire`` and ``after_exit`` reviews per employee, with bonus and benefit totals.

    The hire and exit months are included in the employment period.
    """
    issue_expr = """CASE
        WHEN year_month < trunc(hire_date, 'month') THEN 'before_hire'
        WHEN year_month > exit_date THEN 'after_exit'
    END"""
    employment_dates = roster.select("employee_id", "hire_date", "exit_date")
    joined = join_salted(reviews, employment_dates, ["employee_id"], "inner")
    return group_by_non_null(
        joined.withColumn("issue", F.expr(issue_expr)), "employee_id", "issue"
    ).agg(
        F.count("*").alias("reviews"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        total("monthly_bonus").alias("bonuses"),
        total("benefits_cost").alias("benefits"),
    )


def find_export_mismatches(
    roster: DataFrame, changes: DataFrame, export_date: date
) -> DataFrame:
    """Reconcile the export with the change log, returning a row per mismatched employee and column.

    The logged state is the latest change effective before ``export_date``. ``status`` is
    ``employed``, ``left``, or null if the employee is absent from that source as of that date. Job
    columns are compared only for employees present in both sources. Erased employees are excluded.
    """
    before_export = changes.filter(
        (F.col("effective_date") < export_date) | F.expr(IS_ERASURE)
    )
    logged = first_per_key(
        before_export, ["employee_id"], change_precedence_order()
    ).selectExpr(
        "employee_id",
        f"{IS_ERASURE} AS erased",
        _employee_record_expr("change_type = 'exit'") + " AS logged",
    )
    date_literal = f"DATE '{export_date.isoformat()}'"
    exported = roster.filter(f"(hire_date >= {date_literal}) IS NOT TRUE").selectExpr(
        "employee_id",
        f"{_employee_record_expr(f'exit_date < {date_literal}')} AS exported",
    )
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, exported.{name} AS in_export, logged.{name} AS in_log)"
        for name in ("status", *JOB_COLUMNS)
    )
    return (
        exported.join(logged, "employee_id", "full")
        .filter("erased IS NOT TRUE")
        .selectExpr("*", f"inline(array({comparisons}))")
        .filter("column_name = 'status' OR exported IS NOT NULL AND logged IS NOT NULL")
        .filter("NOT in_export <=> in_log")
        .select("employee_id", "column_name", "in_export", "in_log")
    )


def _employee_record_expr(exit_condition: str) -> str:
    """Build a SQL struct of employee fields as strings. Salaries are compared to the cent."""
    fields = {name: name for name in JOB_COLUMNS} | {
        "status": f"if({exit_condition}, 'left', 'employed')",
        "base_salary_annual": "string(try_cast(base_salary_annual AS DECIMAL(38, 2)))",
    }
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
