"""Row count reconciliation for views, and detection of missing review months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import training_bucket
from rosterlake.functions.months import month_index_to_date, to_month_index
from rosterlake.functions.numbers import total
from rosterlake.operators.keyed import group_by_non_null, drop_nulls, union_all
from rosterlake.plans.catalog import FACT_TABLE

# Maps each source table to the views that aggregate it and their grouping keys.
_GROUPINGS = {
    "employees": {
        "v_turnover_by_department": ("department",),
        "v_salary_by_job_level": ("job_level", "department"),
    },
    "business_outcomes": {"v_store_revenue": ("store_id",)},
    FACT_TABLE: {
        "v_performance_by_month": ("year_month",),
        "v_manager_team_performance": ("manager_id",),
        "v_training_vs_performance": ("training_bucket",),
        "v_satisfaction_by_department": ("department",),
        "v_productivity_by_role": ("job_role",),
        "v_promotion_candidates": ("employee_id",),
        "v_age_vs_performance": ("age_band",),
        FACT_TABLE: (),
    },
}


def reconcile_views(
    staged_tables: Mapping[str, DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Return input, dropped and output row counts for the fact table and each view.

    The views are not built. Grouping sets aggregate each source once for all of its views.
    """
    sources = {
        **staged_tables,
        FACT_TABLE: fact_df.withColumn(
            "training_bucket", training_bucket("training_hours")
        ),
    }
    groups_df = union_all(
        _group_sizes(sources[name], views) for name, views in _GROUPINGS.items()
    )

    # Two views join to a lookup table, so each group fans out to one row per match.
    active_employees_df = staged_tables["employees"].filter("is_active")
    lookup_dfs = [
        _lookup_match_counts("v_store_revenue", staged_tables["stores"], "store_id"),
        _lookup_match_counts(
            "v_promotion_candidates", active_employees_df, "employee_id"
        ),
    ]
    output_rows_expr = f"""CASE
        WHEN table_name = '{FACT_TABLE}' THEN group_rows
        WHEN has_null_key THEN 0
        WHEN table_name = 'v_promotion_candidates' THEN coalesce(matches, 0)
        ELSE coalesce(matches, 1)
    END"""
    counts_df = groups_df.join(
        union_all(lookup_dfs), ["table_name", "group_key"], "left"
    ).selectExpr(
        "table_name",
        f"if(table_name = '{FACT_TABLE}', 0, group_rows) AS input_rows",
        f"{output_rows_expr} AS output_rows",
    )

    # The fact table's input is the reviews. Zero counts keep views with empty input in the result.
    table_names = F.lit([name for views in _GROUPINGS.values() for name in views])
    initial_counts_df = (
        staged_tables["monthly_performance"]
        .agg(F.count("*").alias("reviews"))
        .select(F.explode(table_names).alias("table_name"), "reviews")
        .selectExpr(
            "table_name",
            f"if(table_name = '{FACT_TABLE}', reviews, 0) AS input_rows",
            "0L AS output_rows",
        )
    )
    is_dropped = F.expr(f"output_rows = 0 AND table_name <> '{FACT_TABLE}'")
    return (
        counts_df.unionByName(initial_counts_df)
        .groupBy("table_name")
        .agg(
            F.sum("input_rows").alias("input_rows"),
            total(F.when(is_dropped, F.col("input_rows"))).alias("dropped_rows"),
            F.sum("output_rows").alias("output_rows"),
        )
    )


def find_review_gaps(roster_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return each range of consecutive months in which a person was employed but not reviewed.

    Reviews are only expected between the dataset's earliest and latest review months. Gaps are
    derived from adjacent reviewed months, which avoids generating every expected month.
    """
    first_month, last_month = reviews_df.agg(
        to_month_index(F.min("year_month")), to_month_index(F.max("year_month"))
    ).first()
    periods_df = drop_nulls(roster_df, "hire_date").select(
        "employee_id",
        F.greatest(to_month_index("hire_date"), F.lit(first_month)).alias("first"),
        F.least(to_month_index("exit_date"), F.lit(last_month)).alias("last"),
    )
    periods_df = periods_df.filter(
        "first <= last" if first_month is not None else "false"
    )

    # Set size is bounded by the number of months, regardless of an employee's review count.
    reviewed_months_df = group_by_non_null(reviews_df, "employee_id").agg(
        F.collect_set(to_month_index("year_month")).alias("reviewed")
    )
    months_in_period_expr = (
        "filter(coalesce(reviewed, array()), month -> month BETWEEN first AND last)"
    )
    gaps_expr = """zip_with(
        array_prepend(months, first - 1),
        array_append(months, last + 1),
        (before, after) -> struct(before + 1 AS start, after - 1 AS end)
    )"""
    return (
        periods_df.join(reviewed_months_df, "employee_id", "left")
        .withColumn("months", F.expr(f"sort_array({months_in_period_expr})"))
        .selectExpr("employee_id", f"inline({gaps_expr})")
        .filter("start <= end")
        .select(
            "employee_id",
            month_index_to_date("start").alias("gap_start"),
            month_index_to_date("end").alias("gap_end"),
            F.expr("end - start + 1").alias("months_missing"),
        )
    )


def _group_sizes(
    df: DataFrame, keys_by_view: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    columns = list(
        dict.fromkeys(name for keys in keys_by_view.values() for name in keys)
    )
    when_clauses = []
    for view, keys in keys_by_view.items():
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        group_key = f"string({keys[0] if keys else 'NULL'})"
        has_null_key = " OR ".join(f"{name} IS NULL" for name in keys) or "false"
        when_clauses.append(
            f"WHEN {grouping_id} THEN struct("
            f"'{view}' AS table_name, {group_key} AS group_key, {has_null_key} AS has_null_key)"
        )
    return (
        df.groupingSets(list(keys_by_view.values()), *columns)
        .agg(F.grouping_id().alias("grouping_id"), F.count("*").alias("group_rows"))
        .selectExpr(
            f"CASE grouping_id {' '.join(when_clauses)} END AS described", "group_rows"
        )
        .select("described.*", "group_rows")
    )


def _lookup_match_counts(view: str, lookup_df: DataFrame, join_key: str) -> DataFrame:
    counts_df = group_by_non_null(lookup_df, join_key).agg(
        F.count("*").alias("matches")
    )
    return counts_df.selectExpr(
        f"'{view}' AS table_name", f"{join_key} AS group_key", "matches"
    )
