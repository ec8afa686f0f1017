"""Test the data quality audits and the findings they store for review."""

import json
from datetime import date

from rosterlake.quality import queries
from tests.support import read_table, collect_tuples, write_tables


def test_invalid_rows_are_stored_with_raw_values(spark, tmp_path):
    employee = {
        "employee_id": "A",
        "age": 120,
        "hire_date": "soon",
        "department": "N/A",
    }
    data_dir = write_tables(
        tmp_path / "data", employees=[employee, {"hire_date": "NA", "age": 99}]
    )
    audit = queries.raw_value_audit(spark, data_dir, str(tmp_path)).filter(
        "bad_rows > 0"
    )
    assert sorted(collect_tuples(audit)) == [
        ("employees", "age", "out_of_range", 1, 2),
        ("employees", "hire_date", "unparsed", 1, 2),
    ]
    findings = read_table(tmp_path, "raw_value_findings")
    assert [json.loads(finding["raw_row"]) for finding in findings] == [
        {"row_no": 1, **employee}
    ] * 2


def test_key_violations_are_stored_with_row_counts(spark, tmp_path):
    employees = [
        {"employee_id": "A", "department": "x"},
        {"employee_id": "A", "job_role": "x"},
        {"employee_id": "B", "store_id": "S9"},
        {"employee_id": "B", "store_id": "S9"},
        {"employee_id": "NA"},
    ]
    audit = queries.key_integrity_audit(
        spark, write_tables(tmp_path / "data", employees=employees), str(tmp_path)
    )
    assert collect_tuples(audit.filter("total_rows > 0")) == [
        ("employees", 5, 1, 2, 1, 2, 2)
    ]
    findings = read_table(tmp_path, "key_findings")
    assert sorted(
        (finding["issue"], finding["key"], finding["row_count"]) for finding in findings
    ) == [
        ("conflicting", '{"employee_id":"A"}', 2),
        ("null_key", '{"employee_id":null}', 1),
        ("orphaned", '{"store_id":"S9"}', 2),
        ("repeated", '{"employee_id":"B"}', 2),
    ]


def test_review_gaps_are_bounded_by_employment_and_review_periods(spark, tmp_path):
    employees = [
        {"employee_id": "A", "hire_date": "1/1/2000"},
        {"employee_id": "B", "hire_date": "28/2/2024", "exit_date": "1/3/2024"},
        {"employee_id": "C", "hire_date": "1/1/2025"},
    ]
    reviews = [{"year_month": "2023-11"}, {"year_month": "2024-5"}]
    reviews += [{"employee_id": "A", "year_month": "2024-2"}] * 2
    data_dir = write_tables(tmp_path, employees=employees, monthly_performance=reviews)
    assert sorted(collect_tuples(queries.missing_review_months(spark, data_dir))) == [
        ("A", date(2023, 11, 1), date(2024, 1, 1), 3),
        ("A", date(2024, 3, 1), date(2024, 5, 1), 3),
        ("B", date(2024, 2, 1), date(2024, 3, 1), 2),
    ]
