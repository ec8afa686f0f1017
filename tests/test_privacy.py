"""Test data erasure and the pseudonymised extract. All personal data and secrets are synthetic."""

import hmac
from datetime import date

import pyarrow.parquet as pq
import pytest

from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.people.extracts import pseudonymise
from rosterlake.people.queries import pseudonymised_review_extract
from rosterlake.plans.erasure import erase_people
from rosterlake.plans.refresh import refresh_analytics
from rosterlake.sources import layer as layer_module
from rosterlake.sources.layer import Layer
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    rows,
    stop_at_call,
    collect_tuples,
    write_tables,
)


def test_erasure_recovers_from_crash_and_removes_employee_from_all_files(
    spark, tmp_path
):
    employees = [
        ("gone1", "Ann Gone", "Boss", "Bo"),
        ("Stays", "Cy", " GONE1", "Ann Gone"),
        (None, "Di"),
    ]
    monthly_rows = rows(
        "employee_id year_month",
        ("Gone1 ", "2024-1"),
        ("Stays", "2024-2"),
        (None, None),
    )
    data_dir = write_tables(
        tmp_path / "data",
        employees=rows("employee_id full_name manager_id manager_name", *employees),
        monthly_performance=monthly_rows,
        role_kpis=monthly_rows,
        employee_changes=rows(
            "employee_id change_type", ("GONE1", "erase"), ("Stays", "Erase")
        ),
    )
    data = Dataset(spark, data_dir, EXPORT_DATE)
    lake_dir = tmp_path / "lake"
    roots = str(lake_dir / "staging"), str(lake_dir / "analytics")
    staging, analytics = (Layer(spark, root) for root in roots)
    for name, table in data.all_staged().items():
        staging.publish(name, table, built_from={"export": name})
    refresh_analytics(spark, *roots)
    non_pii_files = sorted(lake_dir.glob("*/*store*/part-*"))

    with stop_at_call(layer_module, "write_csv"), pytest.raises(SimulatedCrash):
        erase_people(spark, data.changes, *roots)
    erase_people(spark, data.changes, *roots)

    remaining = collect_tuples(
        analytics.read("dim_employee", "csv"), "employee_id", "full_name", "manager_id"
    )
    assert_same_rows(remaining, [("Stays", "Cy", None), (None, "Di", None)])
    assert collect_tuples(analytics.read("dim_date"), "year_month") == [
        (date(2024, 2, 1),)
    ]
    assert analytics.read("fact_employee_monthly").count() == 2
    assert sorted(lake_dir.glob("*/*store*/part-*")) == non_pii_files
    assert staging.is_current("employees", {"export": "employees"})
    for file in lake_dir.rglob("part-*"):
        content = (
            file.read_text()
            if file.suffix == ".csv"
            else pq.read_table(file).to_pylist()
        )
        assert "gone" not in str(content).lower()


def test_quasi_identifiers_are_progressively_suppressed_for_small_groups(
    spark, tmp_path
):
    employees = [
        ("A", None, 30, "L1", "Deli"),
        ("B", None, 31, "L1", "Deli"),
        ("C", "S1", 30, "L1", "Deli"),
        ("D", "S2", 30, "L1", "Deli"),
        ("E", "S1", 50, "L2", "Deli"),
        ("F", "S1", 50, "L3", "Deli"),
        ("Alone", "S1", 50, "L3", "Tills"),
        ("Unreviewed", "S1", 50, "L3", "Tills"),
    ]
    data_dir = write_tables(
        tmp_path,
        employees=rows("employee_id store_id age job_level department", *employees),
        monthly_performance=rows(
            "employee_id", *zip([*"AABCDEF", "Alone", "Unlisted", None])
        ),
    )
    extract = pseudonymised_review_extract(spark, data_dir, secret="s", min_group=2)
    expected_attributes = {
        "AAB": (0, None, "25-34", "L1", "Deli"),
        "CD": (1, None, "25-34", "L1", "Deli"),
        "EF": (3, None, None, None, "Deli"),
    }
    assert_same_rows(
        collect_tuples(extract, *extract.columns[:6]),
        [
            (hmac.digest(b"s", employee_id.encode(), "sha256").hex(), *attributes)
            for group, attributes in expected_attributes.items()
            for employee_id in group
        ],
    )


def test_pseudonymise_matches_standard_hmac_with_long_secret(spark):
    pseudonym = (
        spark.sql("SELECT 'é' AS id").select(pseudonymise("id", "x" * 99)).first()[0]
    )
    assert pseudonym == hmac.digest(b"x" * 99, "é".encode(), "sha256").hex()
