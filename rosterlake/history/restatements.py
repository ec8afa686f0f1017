"""Bitemporal headcounts: as originally reported and as restated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.months import monthly_window
from rosterlake.history.job_history import IS_ERASURE
from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.summaries import fill_missing_months

_COUNT_COLUMNS = ("reported_headcount", "restated_headcount", "added", "removed")


def headcount_restatements(changes: DataFrame, end_date: date) -> DataFrame:
    """Return the reported and restated headcount per month-end and department.

    Reported counts use the changes recorded by that month-end; restated counts use all changes.
    ``added`` counts employees found only in the restated headcount, and ``removed`` those only
    in the reported one. Erased employees are excluded. Deltas are computed only for months in
    which an employee's state changes, and headcounts are running sums of those deltas.
    """
    deltas = _compute_headcount_deltas(
        _build_monthly_states(changes).filter(F.col("year_month") <= end_date)
    )
    running_window = monthly_window("department")
    return (
        fill_missing_months(deltas, "department", F.lit(end_date))
        .select(
            "year_month",
            "department",
            *(F.sum(c).over(running_window).alias(c) for c in _COUNT_COLUMNS),
        )
        .filter("reported_headcount + restated_headcount > 0")
    )


def _build_monthly_states(changes: DataFrame) -> DataFrame:
    """Return the latest ``reported`` and ``restated`` state per employee and month with changes."""
    erased_ids = changes.filter(IS_ERASURE).select("employee_id")
    state = "struct(effective_date, recorded_at, change_id, change_type, department)"
    known_from = "greatest(effective_date, date(recorded_at))"
    events = join_null_safe(
        changes, erased_ids, ["employee_id"], "left_anti"
    ).selectExpr(
        "employee_id",
        f"""stack(2, trunc({known_from}, 'month'), {state}, NULL,
            trunc(effective_date, 'month'), NULL, {state}) AS (year_month, reported, restated)""",
    )
    state_cols = ("reported", "restated")
    return (
        events.groupBy("employee_id", "year_month")
        .agg(*(F.max(c).alias(c) for c in state_cols))
        .withColumns(
            {c: F.max(c).over(monthly_window("employee_id")) for c in state_cols}
        )
    )


def _compute_headcount_deltas(states: DataFrame) -> DataFrame:
    """Sum deltas by department and month: +1 when a state pair starts, -1 when it is superseded."""
    mismatch_expr = """int(NOT (ifnull(reported.change_type, 'exit') <> 'exit'
        AND restated.change_type <> 'exit' AND reported.department <=> restated.department))"""
    unpivot_expr = f"""stack(2, reported, 1, 0, 0, {mismatch_expr}, restated, 0, 1, {mismatch_expr}, 0)
        AS (state, {", ".join(_COUNT_COLUMNS)})"""
    return (
        states.withColumn(
            "until", F.lead("year_month").over(monthly_window("employee_id"))
        )
        .selectExpr(
            "reported",
            "restated",
            "stack(2, year_month, 1, until, -1) AS (year_month, sign)",
        )
        .selectExpr("year_month", "sign", unpivot_expr)
        .filter("year_month IS NOT NULL AND state.change_type <> 'exit'")
        .groupBy(F.col("state.department").alias("department"), "year_month")
        .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in _COUNT_COLUMNS))
    )
