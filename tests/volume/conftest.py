from datetime import datetime

import pytest

from rosterlake.dataset import Dataset
from rosterlake.session import temporary_settings
from tests.support import rows, write_tables


@pytest.fixture(scope="session")
def chain_dir(tmp_path_factory) -> str:
    """Write 300 synthetic employees, each with one review and one KPI row per month for 24 months."""
    employee_ids = [f"E{number}" for number in range(300)]
    months = [f"{year}-{month}" for year in (2023, 2024) for month in range(1, 13)]
    monthly_rows = [
        (emp_id, month, len(emp_id + month) / 4)
        for month in months
        for emp_id in employee_ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        employees=rows(
            "employee_id manager_id", *((emp_id, "E1") for emp_id in employee_ids)
        ),
        monthly_performance=rows(
            "employee_id year_month performance_rating", *monthly_rows
        ),
        role_kpis=rows("employee_id year_month productivity_index", *monthly_rows),
        employee_changes=rows("employee_id change_type", ("E1", "erase")),
        performance_corrections=rows(
            "correction_id received_at withdrawn employee_id year_month performance_rating",
            *(
                (n, datetime(2025, 1, 2), n == 0, "E2", m, 1.0)
                for n, m in enumerate(months)
            ),
        ),
    )


@pytest.fixture
def chain(spark, chain_dir) -> Dataset:
    return Dataset(spark, chain_dir)


@pytest.fixture
def no_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
