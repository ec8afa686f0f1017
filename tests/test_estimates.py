"""Test that sketches, sampling and resampling stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from rosterlake.people import queries, surveys
from rosterlake.quality.queries import staged_column_profile
from tests.support import assert_same_rows, run_reference_sql, staged, collect_tuples


@pytest.fixture(params=["large_sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact else estimate == 0


def test_salary_quantiles(spark, data_dir):
    employees = (
        run_reference_sql(data_dir, "stage_employees")
        .to_pandas()
        .dropna(subset="base_salary_annual")
    )
    groups = dict(
        list(employees.groupby(["job_level", "department"])["base_salary_annual"])
    )
    bands = collect_tuples(queries.approx_salary_quantiles(spark, data_dir))
    for level, department, count, *quantiles in bands:
        salaries = groups.pop((level, department)).to_numpy()
        assert count == len(salaries) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantiles):
            assert value in salaries
            assert (salaries < value).sum() <= (probability + 0.01) * count
            assert (salaries <= value).sum() >= (probability - 0.01) * count
    assert not groups


def test_survey_samples_exactly_ten_percent_per_store(spark, data_dir):
    roster = run_reference_sql(data_dir, "roster")
    active = collect_tuples(
        roster.filter(roster["is_active"]), "employee_id", "store_id"
    )
    headcounts = Counter(store for _, store in active)
    sample_sizes = {store: math.ceil(size / 10) for store, size in headcounts.items()}

    sample = queries.staff_survey_sample(spark, data_dir)
    expected = [
        (
            employee_id,
            s,
            headcounts[s],
            sample_sizes[s],
            headcounts[s] / sample_sizes[s],
        )
        for employee_id, s in active
    ]
    assert_same_rows(sample.drop("sampled"), expected)
    assert (
        Counter(
            store for (store,) in collect_tuples(sample.where("sampled"), "store_id")
        )
        == sample_sizes
    )


def test_sampling_is_deterministic_per_seed_and_independent_across_seeds(spark):
    roster = staged(spark, "employees", [{"employee_id": f"E{i}"} for i in range(3000)])

    def get_sampled_ids(df, seed):
        return set(
            collect_tuples(
                surveys.survey_sample(df, seed).where("sampled"), "employee_id"
            )
        )

    samples = [get_sampled_ids(roster, seed) for seed in range(4)]
    assert samples[0] == get_sampled_ids(roster.repartition(7), 0)
    # Independent 10% samples of 3,000 rows overlap by 30 on average (standard deviation about 5).
    assert all(10 <= len(samples[0] & other) <= 50 for other in samples[1:])


def test_departments_tied_on_satisfaction_split_top_rank(spark):
    employees = [
        {"employee_id": f"E{n}", "department": "ABC"[n % 3]} for n in range(33)
    ]
    reviews = [
        {
            "employee_id": e["employee_id"],
            "employee_satisfaction": 7.1 - (e["department"] == "C"),
        }
        for e in employees
    ]
    intervals = surveys.satisfaction_intervals(
        staged(spark, "employees", employees),
        staged(spark, "monthly_performance", reviews),
        seed=1,
    )
    assert dict(collect_tuples(intervals, "department", "happiest_share")) == {
        "A": 0.5,
        "B": 0.5,
        "C": 0,
    }
