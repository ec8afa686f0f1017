"""Tests for staging, the star schema and views, with hand-calculated expected results."""

from datetime import date

import pytest
from rosterlake.errors import MissingColumnsError
from rosterlake.plans.catalog import ANALYTICS_TABLES
from rosterlake.staging.tables import stage_employees
from rosterlake.warehouse import queries, star, views
from tests.support import assert_same_rows, raw, staged, collect_tuples


def build_employee_monthly_fact(spark, reviews, kpis=(), employees=()):
    return star.fact_employee_monthly(
        staged(spark, "monthly_performance", reviews),
        staged(spark, "role_kpis", kpis),
        staged(spark, "employees", employees),
    )


def test_employee_is_active_when_exit_date_is_null_or_invalid(spark):
    exit_dates = [None, "31/02/2024", "31/01/2024", "31/12/2023", "1/1/2025"]
    raw_df = raw(
        spark,
        "employees",
        [{"hire_date": "01/01/2024", "exit_date": day} for day in exit_dates],
    )
    employees_df = stage_employees(raw_df, date(2024, 3, 1))
    expected = [(True, 60), (True, 60), (False, 30), (False, -1), (False, 366)]
    assert collect_tuples(employees_df, "is_active", "tenure_days") == expected


def test_tenure_uses_current_date_by_default(spark):
    test_start_date = date.today()
    employees_df = stage_employees(
        raw(spark, "employees", [{"hire_date": "01/01/2024"}])
    )
    expected_days = {
        (today - date(2024, 1, 1)).days for today in (test_start_date, date.today())
    }
    assert employees_df.first().tenure_days in expected_days


def test_staging_error_reports_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="job_role"):
        stage_employees(raw(spark, "employees", []).drop("job_role"))


def test_dim_manager_uses_only_first_direct_report_row(spark):
    employees = [
        {"row_no": 9, "manager_id": "M", "manager_name": "x", "department": "A"},
        {"row_no": 2, "manager_id": "M", "department": "B"},
        {"row_no": 1, "manager_id": "N/A", "manager_name": "nobody"},
    ]
    managers_df = star.dim_manager(staged(spark, "employees", employees))
    assert collect_tuples(managers_df) == [("M", None, None, "B")]


def test_dim_date_does_not_fill_missing_months(spark):
    reviews = [
        {"year_month": month} for month in ("2023-1", "2023-01", "2023-04", "never")
    ]
    assert sorted(
        collect_tuples(star.dim_date(staged(spark, "monthly_performance", reviews)))
    ) == [
        (date(2023, 1, 1), 2023, 1, "January", 1, "2023-01"),
        (date(2023, 4, 1), 2023, 4, "April", 2, "2023-04"),
    ]


def test_fact_joins_are_null_safe_and_fan_out_on_duplicate_keys(spark):
    fact_df = build_employee_monthly_fact(
        spark,
        reviews=[{"employee_id": "A"}, {"employee_id": "a"}, {"year_month": "2024-1"}],
        kpis=[
            {"employee_id": "A", "productivity_index": 1.0},
            {"employee_id": "A", "year_month": "bad", "productivity_index": 2.0},
            {"employee_id": "A", "year_month": "2024-1", "productivity_index": 9.0},
        ],
        employees=[{"employee_id": "A", "age": 30}, {"age": 40}],
    )
    assert_same_rows(
        fact_df.select("employee_id", "productivity_index", "age"),
        [("A", 1.0, 30), ("A", 2.0, 30), ("a", None, None), (None, None, 40)],
    )


def test_turnover_counts_ids_and_skips_null_departments(spark):
    departments = ["A", "A", "B", None]
    employees = [
        {"employee_id": f"E{n}", "department": d} for n, d in enumerate(departments)
    ]
    employees += [{"employee_id": "E9", "department": "A", "exit_date": "1/1/2024"}]
    employees += [{"department": "C", "exit_date": "1/1/2024"}]
    assert_same_rows(
        views.turnover_by_department(staged(spark, "employees", employees)),
        [("A", 3, 1, 33.33), ("B", 1, 0, 0.0), ("C", 0, 0, None)],
    )


def test_median_salary_averages_two_middle_values(spark):
    salaries = [("A", salary) for salary in (1.0, 2.0, 3.0, 10.0, None)] + [
        ("B", float("nan"))
    ]
    employees = [
        {"job_level": "L", "department": d, "base_salary_annual": s}
        for d, s in salaries
    ]
    assert_same_rows(
        views.salary_by_job_level(staged(spark, "employees", employees)),
        [("L", "A", 4.0, 2.5, 4), ("L", "B", None, None, 0)],
    )


def test_store_revenue_is_zero_when_sales_are_null(spark):
    outcomes_df = staged(
        spark, "business_outcomes", [{"store_id": "S", "sales_target": 0}]
    )
    revenue_df = views.store_revenue(outcomes_df, staged(spark, "stores", []))
    assert collect_tuples(revenue_df) == [("S", 0, 0.0, *[None] * 8)]


def test_promotion_score_requires_all_three_averages_and_active_employee(spark):
    review = {
        "year_month": "2024-1",
        "performance_rating": 4.0,
        "employee_satisfaction": 8.0,
    }
    former_employee = {"employee_id": "C", "exit_date": "1/2/2024"}
    employees = [{"employee_id": "A"}, {"employee_id": "B"}, former_employee]
    kpis = [
        {"employee_id": e, "year_month": "2024-1", "productivity_index": 1.5}
        for e in "AC"
    ]
    fact_df = build_employee_monthly_fact(
        spark, [{"employee_id": e, **review} for e in "ABC"], kpis, employees
    )
    candidates_df = views.promotion_candidates(
        fact_df, staged(spark, "employees", employees)
    )
    ranked_df = candidates_df.orderBy(*ANALYTICS_TABLES["v_promotion_candidates"].order)
    assert collect_tuples(ranked_df, "employee_id", "promotion_score") == [
        ("A", 78.5),
        ("B", None),
    ]


def test_age_bands_are_sorted_lexicographically(spark, messy):
    bands = [
        band
        for (band,) in collect_tuples(
            queries.age_vs_performance(spark, messy), "age_band"
        )
    ]
    assert bands == ["25-34", "35-44", "45-54", "55+", "<25"]
