"""Small test cases with expected rows calculated by hand from each report's definition."""

from datetime import date, datetime

import pytest

from rosterlake.registry import discover_batch_queries
from tests.support import assert_same_rows, rows, collect_tuples, write_tables

CHANGE_COLUMNS = "change_id employee_id change_type effective_date"

# These inputs produce seven fact rows because A's 2024-1 review joins to two KPI rows.
REPORTING_CHAIN_TABLES = {
    "employees": rows(
        "employee_id department job_role age manager_id manager_name store_id hire_date exit_date",
        ("A", "Tills", "Clerk", 24, "M1", "Mia", "S1", "31/1/2023"),
        ("B", "Tills", "Lead", 34, "M2", "Max", "S1", None),
        ("C", "Deli", "Clerk", 44, "M2", "Maxi", "S2", "1/3/2023", "15/1/2024"),
    ),
    "monthly_performance": rows(
        "employee_id year_month performance_rating training_hours employee_satisfaction "
        "promotion_flag monthly_bonus",
        ("A", "2023-1", 2, 0, 4, "no"),
        ("A", "2024-1", 4, 5, 8, "yes"),
        ("B", "2024-1", 3, 10, None, "no"),
        ("C", "2024-2", None, 6, 2, "no", 70),
        ("C", "2023-2", 3, None, 6, "no"),
        (None, "2024-2", 3.5, 5, None, "no"),
    ),
    "role_kpis": rows(
        "employee_id year_month productivity_index",
        ("A", "2023-1", 0.6),
        ("A", "2024-1", 1),
        ("A", "2024-01", 2),
        ("B", "2024-1", 1),
    ),
}


def month(year: int, month_number: int) -> date:
    return date(year, month_number, 1)


def changes(columns: str, *values: tuple) -> list[dict]:
    defaults = {"recorded_at": datetime(2024, 1, 1)}
    return [defaults | row for row in rows(f"{CHANGE_COLUMNS} {columns}", *values)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, columns: str = "", **tables: list[dict]) -> list[tuple]:
        result_df = discover_batch_queries()[name](
            spark, write_tables(tmp_path / name, **tables)
        )
        return collect_tuples(result_df, *columns.split())

    return run_query


EXPECTED_ORDERED_VIEWS = {
    "performance_by_month": [
        (2023, 1, month(2023, 1), 2.0, 1),
        (2023, 2, month(2023, 2), 3.0, 1),
        (2024, 1, month(2024, 1), 3.667, 3),
        (2024, 2, month(2024, 2), 3.5, 1),
    ],
    "manager_team_performance": [
        ("M1", 3.333, None, 6.667, 1, "Mia", None),
        ("M2", 3.0, None, 4.0, 2, "Max", None),
    ],
    "training_vs_performance": [("0-5h", 3.833, 1.5, 2), ("6-10h", 3.0, 1.0, 2)],
    "satisfaction_by_department": [
        ("Tills", 6.667, None, None, 4),
        ("Deli", 4.0, None, None, 2),
    ],
    "productivity_by_role": [("Clerk", 1.2, 3.25, 5), ("Lead", 1.0, 3.0, 1)],
    "age_vs_performance": [
        ("25-34", 3.0, 1.0, None, 1),
        ("35-44", 3.0, None, 4.0, 2),
        ("<25", 3.333, 1.2, 6.667, 3),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ORDERED_VIEWS)
def test_view_returns_expected_rows_in_order(run, name):
    assert run(name, **REPORTING_CHAIN_TABLES) == EXPECTED_ORDERED_VIEWS[name]


def test_view_reconciliation(run):
    assert {
        name: tuple(counts)
        for name, *counts in run("view_reconciliation", **REPORTING_CHAIN_TABLES)
    } == {
        "fact_employee_monthly": (6, 0, 7),
        "v_turnover_by_department": (3, 0, 2),
        "v_salary_by_job_level": (3, 3, 0),
        "v_performance_by_month": (7, 0, 4),
        "v_manager_team_performance": (7, 1, 2),
        "v_training_vs_performance": (7, 2, 2),
        "v_store_revenue": (0, 0, 0),
        "v_satisfaction_by_department": (7, 1, 2),
        "v_productivity_by_role": (7, 1, 2),
        "v_promotion_candidates": (7, 3, 2),
        "v_age_vs_performance": (7, 1, 3),
    }


def test_workforce_drilldown_distinguishes_null_department_from_grand_total(run):
    cube = run(
        "workforce_drilldown",
        "rolled_up department fact_rows employees avg_performance",
        **REPORTING_CHAIN_TABLES,
    )
    assert_same_rows(
        [row for row in cube if row[0] in (13, 15)],
        [
            (13, "Tills", 4, 2, 3.25),
            (13, "Deli", 2, 1, 3.0),
            (13, None, 1, 0, 3.5),
            (15, None, 7, 3, 3.25),
        ],
    )


def test_backtest_requires_score_and_following_year(run):
    # A scores 2/5 * 40 + 4/10 * 30 + 0.6/2 * 30 = 37 in 2023. C has no productivity index.
    assert run("promotion_score_backtest", **REPORTING_CHAIN_TABLES) == [
        (2023, 35, 1, 1, 1.0)
    ]


def test_reviews_outside_employment_excludes_hire_month(run):
    assert sorted(run("reviews_outside_employment", **REPORTING_CHAIN_TABLES)) == [
        ("C", "after_exit", 1, month(2024, 2), month(2024, 2), 70.0, 0.0),
        ("C", "before_hire", 1, month(2023, 2), month(2023, 2), 0.0, 0.0),
    ]


def test_top_managers_breaks_ties_by_id(run):
    ratings = {f"M{i}": 3 for i in range(11)} | {"M5": 4, "Unrated": None}
    top_managers = run(
        "top_managers",
        "place manager_id",
        employees=rows("employee_id manager_id", *zip(ratings, ratings)),
        monthly_performance=rows("employee_id performance_rating", *ratings.items()),
    )
    assert top_managers == list(enumerate("M5 M0 M1 M10 M2 M3 M4 M6 M7 M8".split(), 1))


def test_top_and_bottom_stores(run):
    rankings = run(
        "top_and_bottom_stores",
        "side place store_id total_sales_actual months_reported staff_count avg_performance",
        stores=rows("store_id", ("S1",), ("S2",), ("S3",), ("S4",)),
        business_outcomes=rows(
            "store_id year_month sales_actual",
            *[("S1", "2024-1", 5)] * 2,
            ("S2", None, 10),
            ("S3", "2024-1", 30),
            ("S4", "2024-1", None),
            ("Unlisted", "2024-1", 99),
        ),
        **REPORTING_CHAIN_TABLES,
    )
    s1 = ("S1", 10.0, 1, 2, 3.25)
    s2 = ("S2", 10.0, 0, 1, 3.0)
    s3 = ("S3", 30.0, 1, 0, None)
    assert sorted(rankings) == [
        *(("bottom", rank, *store) for rank, store in enumerate([s1, s2, s3], 1)),
        *(("top", rank, *store) for rank, store in enumerate([s3, s1, s2], 1)),
    ]


def test_best_months_assigns_same_rank_to_ties(run):
    ratings = [
        ("2023-1", 2),
        ("2023-1", 4),
        ("2023-2", 3),
        ("2023-3", 1),
        ("2024-1", 5),
    ]
    reviews = rows(
        "year_month performance_rating", *ratings, ("2024-2", None), (None, 5)
    )
    assert sorted(run("best_performance_months", monthly_performance=reviews)) == [
        (month(2023, 1), 2, 3.0, 2.5, 1, 2, None),
        (month(2023, 2), 1, 3.0, 2.5, 1, 2, None),
        (month(2023, 3), 1, 1.0, 2.5, 3, 4, None),
        (month(2024, 1), 1, 5.0, 5.0, 1, 1, 3.0),
    ]


def test_training_performance_regression(run):
    points = [
        ("A", 0, 1),
        ("A", 2, 3),
        ("C", 1, 5),
        (None, 1, 3),
        ("A", 201, 1),
        ("A", 1, None),
    ]
    reviews = rows("employee_id training_hours performance_rating", *points)
    # Centered on the overall means (1, 3), the sums of squares are 2 and 8 and cross-products sum to 2.
    assert_same_rows(
        run(
            "training_performance_fit",
            employees=REPORTING_CHAIN_TABLES["employees"],
            monthly_performance=reviews,
        ),
        [
            ("Tills", 2, 1.0, 1.0, 1.0),
            ("Deli", 1, None, None, None),
            (None, 4, 1.0, 2.0, 0.5),
        ],
    )


def test_age_regression_counts_each_employee_once(run):
    employees = [
        ("A", "L1", 20),
        ("B", "L1", 40),
        ("C", None, 30),
        ("D", "L1", 100),
        ("A", "L9", 60),
    ]
    ratings = [("A", 0), ("A", 2), ("B", 2), ("C", 3), ("D", 5)]
    fit = run(
        "age_performance_fit",
        employees=rows("employee_id job_level age", *employees),
        monthly_performance=rows("employee_id performance_rating", *ratings),
    )
    assert_same_rows(
        fit, [("L1", 2, 30.0, 1.5, 0.05, 1.0), (None, 3, 30.0, 2.0, 0.05, 0.5)]
    )


def test_correlations_use_pairwise_complete_rows(run):
    values = [(1, 1, 7), (2, 3, 7), (3, 2, None), (9, None, 7)]
    reviews = rows("absenteeism_days overtime_hours training_hours", *values)
    assert_same_rows(
        [
            row
            for row in run("measure_correlations", monthly_performance=reviews)
            if row[2]
        ],
        [
            ("absenteeism_days", "overtime_hours", 3, 0.5),
            ("absenteeism_days", "training_hours", 3, None),
            ("overtime_hours", "training_hours", 2, None),
        ],
    )


def test_lagged_correlation_of_staff_metrics_and_store_outcomes(run):
    ratings = [("A", "2024-1", 0), ("B", "2024-1", 2), ("A", "2024-2", 2)]
    scores = [("S1", "2024-1", 10), ("S1", "2024-2", 30), ("S1", "2024-3", 20)]
    correlations = run(
        "staff_vs_store_outcomes",
        "lag_months pairs correlation",
        employees=REPORTING_CHAIN_TABLES["employees"],
        monthly_performance=rows("employee_id year_month performance_rating", *ratings),
        business_outcomes=rows("store_id year_month nps_score", *scores),
    )
    assert_same_rows(
        [row for row in correlations if row[1]],
        [(0, 2, 1.0), (1, 2, -1.0), (2, 1, None)],
    )


def test_kpi_scores_group_by_name_regardless_of_column_position(run):
    kpis = rows(
        "employee_id year_month kpi_1_name kpi_1_value kpi_3_name kpi_3_value",
        ("A", "2024-1", "speed", 1, "speed", 3),
        ("C", "2024-5", "waste", None, "speed", 6),
        ("B", "2024-1", "speed", 9),
        ("Unlisted", "2024-1", "speed", 9),
    )
    assert_same_rows(
        run(
            "role_kpi_scores",
            employees=REPORTING_CHAIN_TABLES["employees"],
            role_kpis=kpis,
        ),
        [
            ("A", 2024, "speed", "Clerk", 2, 2.0, 2, 4.0, -(0.5**0.5)),
            ("C", 2024, "speed", "Clerk", 1, 6.0, 2, 4.0, 0.5**0.5),
            ("B", 2024, "speed", "Lead", 1, 9.0, 1, 9.0, None),
        ],
    )


SALARY_ROWS = rows(
    "employee_id job_level department base_salary_annual exit_date",
    ("A", "L1", "Deli", 10),
    ("B", "L1", "Deli", 10),
    ("C", "L1", "Deli", 30),
    ("D", "L1", "Deli", 50),
    ("E", "L1", "Deli", 100, "1/1/2024"),
    ("F", "L2", "Deli", 40),
    (None, None, "Deli", None),
)


def test_pay_position_handles_ties_and_single_member_peer_group(run):
    assert_same_rows(
        run(
            "pay_position",
            "employee_id peers peer_median compa_ratio share_paid_less",
            employees=SALARY_ROWS,
        ),
        [
            ("A", 4, 20.0, 0.5, 0.0),
            ("B", 4, 20.0, 0.5, 0.0),
            ("C", 4, 20.0, 1.5, 2 / 3),
            ("D", 4, 20.0, 2.5, 1.0),
            ("F", 1, 40.0, 1.0, 0.0),
        ],
    )


def test_turnover_and_pay_subtotals(run):
    assert_same_rows(
        [
            row
            for row in run("turnover_and_pay_drilldown", employees=SALARY_ROWS)
            if row[0] in (5, 7)
        ],
        [
            (5, None, "L1", None, 5, 1, 20.0, 40.0, 30.0),
            (5, None, "L2", None, 1, 0, 0.0, 40.0, 40.0),
            (5, None, None, None, 0, 0, None, None, None),
            (7, None, None, None, 6, 1, 100 / 6, 40.0, 35.0),
        ],
    )


def test_promotion_shortlist_breaks_ties_by_id(run):
    ratings = {"D": 5, "C": 2.5, "B": 2.5, "A": 2.5, "Unrated": None}
    shortlist = run(
        "promotion_shortlist",
        "place employee_id promotion_score candidates",
        employees=rows("employee_id store_id", *((emp_id, "S1") for emp_id in ratings)),
        monthly_performance=rows(
            "employee_id performance_rating employee_satisfaction",
            *((*pair, 10) for pair in ratings.items()),
        ),
        role_kpis=rows(
            "employee_id productivity_index", *((emp_id, 1) for emp_id in ratings)
        ),
    )
    assert_same_rows(
        shortlist, [(1, "D", 85.0, 4), (2, "A", 65.0, 4), (3, "B", 65.0, 4)]
    )


CAREER_ROWS = rows(
    "employee_id year_month performance_rating training_hours promotion_flag",
    ("A", "2023-1", 1, 8, "no"),
    ("A", "2023-1", 3, 0, "no"),
    ("A", "2023-3", 5, 0, "yes"),
    ("A", "2023-4", None, 10, "no"),
    ("A", "2023-6", 4, 0, "no"),
    ("A", "2024-1", 3, 0, None),
)


def test_promotion_intervals(run):
    intervals = run(
        "promotion_intervals",
        employees=REPORTING_CHAIN_TABLES["employees"],
        monthly_performance=CAREER_ROWS,
    )
    assert sorted(intervals) == [
        ("A", month(2023, 3), 1, 2, 2.0),
        ("A", month(2024, 1), 2, 10, None),
    ]


def test_training_events_require_ratings_before_and_after(run):
    events = run("training_before_after", monthly_performance=CAREER_ROWS)
    assert sorted(events) == [("6-10h", 1, 1, 3.5, 4.0), ("none", 1, 1, 2.0, 4.0)]


def test_rating_trend_windows_use_calendar_months(run):
    assert sorted(run("employee_rating_trend", monthly_performance=CAREER_ROWS)) == [
        ("A", month(2023, 1), 2.0, 2.0, 2.0, 1, None),
        ("A", month(2023, 3), 5.0, 3.5, 3.5, 2, None),
        ("A", month(2023, 6), 4.0, 4.0, 11 / 3, 3, None),
        ("A", month(2024, 1), 3.0, 3.0, 4.0, 3, 2.0),
    ]


def test_missing_month_or_null_hours_ends_overtime_streak(run):
    months = [
        ("2023-12", 20, 2),
        ("2024-1", 5, 4),
        ("2024-1", 30, 8),
        ("2024-2", 25, None),
    ]
    months += [("2024-4", 40), ("2024-5", 40), ("2024-6", None), ("2024-7", 40)]
    columns = "employee_id year_month overtime_hours employee_satisfaction"
    streaks = run(
        "overtime_streaks",
        monthly_performance=rows(columns, *(("A", *m) for m in months)),
    )
    assert streaks == [("A", month(2023, 12), month(2024, 2), 3, 75.0, 4.0)]


def test_career_moves_measures_duration_from_role_start(run):
    change_log = changes(
        "job_role base_salary_annual",
        (1, "A", "hire", date(2024, 1, 1), "Clerk", 50),
        (2, "A", "pay_change", date(2024, 1, 5), "Clerk", 100),
        (3, "A", "promotion", date(2024, 1, 11), "Lead", 150),
        (4, "B", "hire", date(2024, 1, 1), "Clerk", None),
        (5, "B", "promotion", date(2024, 1, 22), "Lead", 150),
        (6, "C", "hire", date(2024, 1, 1), "Clerk", 100),
        (7, "C", "exit", date(2024, 1, 2), "Clerk", 100),
        (8, "C", "hire", date(2024, 1, 3), "Chef", 100),
    )
    assert run("career_moves", employee_changes=change_log) == [
        ("Clerk", "Lead", 2, 1.0, 15.5, 1.5)
    ]


HIRE_ROWS = rows(
    "employee_id department hire_date exit_date",
    ("A", "Deli", "1/10/2024", "30/12/2024"),
    ("B", "Deli", "3/10/2024", None),
    ("C", "Deli", "20/10/2024", "30/10/2024"),
    ("D", "Deli", "31/12/2024", "1/6/2025"),
    ("Backwards", "Deli", "1/10/2024", "1/9/2024"),
)


def test_headcount_flow_fills_months_without_hires_or_exits(run):
    assert sorted(run("monthly_headcount_flow", employees=HIRE_ROWS)) == [
        ("Deli", month(2024, 10), 0, 3, 1, 2, 100.0),
        ("Deli", month(2024, 11), 2, 0, 0, 2, 0.0),
        ("Deli", month(2024, 12), 2, 1, 1, 2, 50.0),
    ]


def test_exit_on_day_90_does_not_count_as_retained(run):
    assert run("hire_cohort_retention", employees=HIRE_ROWS) == [
        (month(2024, 10), 90, 2, 1, 0.5)
    ]


def test_tenure_survival_right_censors_active_employees(run):
    survival = run("tenure_survival", employees=HIRE_ROWS)
    assert_same_rows(survival, [("Deli", 10, 3, 1, 2 / 3), ("Deli", 90, 2, 1, 1 / 3)])


def test_pre_exit_signals_excludes_months_without_baseline(run):
    ratings = [
        ("A", "2024-10", 1),
        ("A", "2024-10", 2),
        ("C", "2024-10", 3),
        ("B", "2024-10", 4),
    ]
    ratings += [("A", "2024-12", 1), ("C", "2024-11", 1), ("B", "2024-11", 5)]
    reviews = rows("employee_id year_month performance_rating", *ratings)
    assert sorted(
        run("pre_exit_signals", employees=HIRE_ROWS, monthly_performance=reviews)
    ) == [
        ("performance_rating", 0, 1, 3.0, 4.0),
        ("performance_rating", 2, 1, 1.5, 4.0),
    ]


SALES_ROWS = rows(
    "store_id department year_month sales_target sales_actual",
    *[("S1", "Deli", "2023-12", 50, 40)] * 2,
    ("S1", None, "2024-1", 100, 50),
    ("S1", "Deli", "2024-3", 100, 90),
    ("S2", "Deli", "2024-2", 0, None),
)


def test_sales_drilldown(run):
    rollup = run(
        "store_sales_drilldown",
        stores=rows("store_id city", ("S1", "Ely")),
        business_outcomes=SALES_ROWS,
    )
    assert_same_rows(
        [row[1:] for row in rollup if row[0] == month(2024, 1)],
        [
            (0, None, None, None, 2, 200, 140.0, 70.0),
            (1, "Ely", None, None, 1, 200, 140.0, 70.0),
            (1, None, None, None, 1, 0, 0.0, None),
            (2, "Ely", "S1", None, 1, 200, 140.0, 70.0),
            (2, None, "S2", None, 1, 0, 0.0, None),
            (3, "Ely", "S1", None, 1, 100, 50.0, 50.0),
            (3, "Ely", "S1", "Deli", 1, 100, 90.0, 90.0),
            (3, None, "S2", "Deli", 1, 0, 0.0, None),
        ],
    )


def test_shortfall_streak_spans_year_boundary_and_resets_on_missing_month(run):
    assert sorted(run("store_sales_trend", business_outcomes=SALES_ROWS)) == [
        ("S1", month(2023, 12), True, 80.0, 100, 80.0, 80.0, None, 1),
        ("S1", month(2024, 1), True, 50.0, 100, 50.0, 50.0, None, 2),
        ("S1", month(2024, 2), False, 0.0, 0, 50.0, 50.0, None, 0),
        ("S1", month(2024, 3), True, 90.0, 100, 140.0, 70.0, None, 1),
        ("S2", month(2024, 2), True, 0.0, 0, 0.0, None, None, 0),
    ]


def test_labor_cost_deduplicates_identical_rows(run):
    payments = [
        ("A", "2023-12", 5, None),
        ("A", "2023-12", 5, None),
        ("A", "2023-12", None, 5),
    ]
    costs = run(
        "store_labor_cost",
        employees=rows("employee_id store_id base_salary_annual", ("A", "S1", 120)),
        monthly_performance=rows(
            "employee_id year_month monthly_bonus benefits_cost",
            *payments,
            ("A", "2024-2"),
            ("X", "2024-1"),
        ),
        business_outcomes=SALES_ROWS[:3],
    )
    assert sorted(costs) == [
        ("S1", month(2023, 12), 2, 30.0, 40.0, 75.0),
        ("S1", month(2024, 1), 0, 0.0, 50.0, 0.0),
        ("S1", month(2024, 2), 1, 10.0, 0.0, None),
    ]


def test_outlier_detection_requires_six_observations_and_nonzero_mad(run):
    series = {"S1": [98, 99, 100, 102, 103, 201], "Short": [98, 99, 100, 101, 900]}
    series["Flat"] = [100] * 5 + [900]
    records = [
        (store, "Deli", "2024-1", 100, n)
        for store, sales in series.items()
        for n in sales
    ]
    outcomes = rows(
        "store_id department year_month sales_target sales_actual", *records
    )
    outliers = run("store_sales_outliers", business_outcomes=outcomes)
    assert_same_rows(
        outliers, [("S1", "Deli", month(2024, 1), 201.0, 101.0, 2.0, 33.725)]
    )


@pytest.mark.parametrize("own", [1e30, float("inf")])
def test_neighbour_average_is_unaffected_by_extreme_own_sales(run, own):
    stores = rows(
        "store_id city_latitude city_longitude", ("A", 1, 1), ("B", 1, 1), ("C", 1, 1.1)
    )
    sales = [("A", "2024-1", own), ("B", "2024-1", 50), ("C", "2024-1", 70)]
    benchmark = run(
        "nearby_store_benchmark",
        "store_id neighbours neighbour_avg_sales",
        stores=stores,
        business_outcomes=rows("store_id year_month sales_actual", *sales),
    )
    assert sorted(benchmark) == [("A", 2, 60.0), ("B", 2, own / 2), ("C", 2, own / 2)]


def test_canonical_label_is_chosen_by_frequency_then_lexicographic_order(run):
    labels = ["deli", "deli", "Deli ", "TILLS", "Tills", "Bakery", None]
    assert sorted(
        run("label_variants", employees=rows("department", *zip(labels)))
    ) == [
        ("employees", "department", "Deli ", 1, "deli", 2),
        ("employees", "department", "Tills", 1, "TILLS", 1),
    ]


def test_export_is_reconciled_with_change_log_as_of_previous_day(run):
    change_log = changes(
        "department",
        (1, "A", "hire", date(2024, 10, 1), "Deli"),
        (2, "B", "hire", date(2024, 10, 3), None),
        (3, "B", "transfer", date(2025, 1, 1), "Deli"),
        (4, "C", "erase", date(2025, 2, 1), None),
    )
    mismatches = run(
        "export_change_log_mismatches",
        employees=HIRE_ROWS[:4],
        employee_changes=change_log,
    )
    assert sorted(mismatches) == [
        ("A", "status", "left", "employed"),
        ("B", "department", "Deli", None),
        ("D", "status", "employed", None),
    ]


def test_backdated_transfer_restates_headcount_for_both_departments(run):
    change_log = changes(
        "department recorded_at",
        (1, "A", "hire", date(2025, 1, 31), "Deli"),
        (2, "A", "transfer", date(2025, 2, 28), None, datetime(2025, 3, 1)),
        (3, "B", "hire", date(2025, 1, 1), "Deli"),
        (4, "B", "erase", date(2030, 1, 1), None),
    )
    assert_same_rows(
        run("headcount_restatements", employee_changes=change_log),
        [
            (month(2025, 1), "Deli", 1, 1, 0, 0),
            (month(2025, 2), "Deli", 1, 0, 0, 1),
            (month(2025, 2), None, 0, 1, 1, 0),
            (month(2025, 3), None, 1, 1, 0, 0),
        ],
    )


def test_manager_leniency_uses_leave_one_out_estimate(run):
    ratings = [
        ("A", "2024-1", 3, 3),
        ("B", "2024-1", 3, 5),
        ("C", "2024-1", 3, 4),
        ("C", "2024-2", None, 1),
    ]
    reviews = rows(
        "employee_id year_month performance_rating manager_evaluation", *ratings
    )
    calibrated = run(
        "manager_evaluation_calibration",
        employees=REPORTING_CHAIN_TABLES["employees"],
        monthly_performance=reviews,
    )
    assert sorted(calibrated) == [
        ("A", 2024, "M1", 3.0, 0.0, 0, None, 3.0),
        ("B", 2024, "M2", 5.0, 2.0, 1, 0.0, 5.0),
        ("C", 2024, "M2", 4.0, 1.0, 1, 1.0, 3.0),
    ]
