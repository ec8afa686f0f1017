"""Tests for upload parsing against Python's CSV reader. The malformed files are synthetic."""

from datetime import datetime

import pytest

from rosterlake.sources.layouts import MONTHLY_PERFORMANCE
from rosterlake.uploads import queries
from tests.support import assert_same_rows, read_table, collect_tuples, write_tables
from tests.upload_rules import validate_uploads

HEADER = ",".join(MONTHLY_PERFORMANCE.columns)
UPLOAD_LOADERS = {
    "employees": queries.load_employee_uploads,
    "monthly_performance": queries.load_performance_uploads,
}


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_review_uploads(folder, *csv_texts: str) -> str:
    metadata = {
        "received_at": datetime(2025, 1, 1),
        "layout": "monthly_performance",
        "file_name": "a",
    }
    files = [
        {**metadata, "file_id": i, "csv_text": text} for i, text in enumerate(csv_texts)
    ]
    return write_tables(folder, upload_files=files)


def test_header_audit(spark, data_dir, tmp_path):
    audit_rows, _, _ = validate_uploads(read_table(data_dir, "upload_files"))
    assert_same_rows(
        queries.upload_header_audit(spark, data_dir, str(tmp_path)), audit_rows
    )
    assert len(read_table(tmp_path, "upload_header_audit")) == len(audit_rows)


def test_quarantine(spark, data_dir):
    _, rejected_records, _ = validate_uploads(read_table(data_dir, "upload_files"))
    assert rejected_records
    assert_same_rows(queries.upload_quarantine(spark, data_dir), rejected_records)


def test_quarantine_preserves_all_record_fields(spark, tmp_path):
    data_dir = write_review_uploads(tmp_path / "data", f'{HEADER}\nE1,2024-1,"3,5",?\n')
    queries.upload_quarantine(spark, data_dir, str(tmp_path))
    (record,) = read_table(tmp_path, "upload_quarantine")
    assert (record["column_name"], record["raw_value"]) == ("performance_rating", "3,5")
    assert record["fields"] == ["E1", "2024-1", "3,5", "?"]


def test_parser_tolerates_malformed_quotes_and_preserves_bare_carriage_return(
    spark, tmp_path
):
    malformed = [
        f'{HEADER}\n"never closed,2024-1\nE2',
        f'{HEADER}\n"a"b",c"\n',
        '"',
        '"' * 100_001,
    ]
    data_dir = write_review_uploads(
        tmp_path, f'{HEADER}\nE\r1,2024-1\n5" nail\n', *malformed
    )
    assert queries.upload_header_audit(spark, data_dir).count() == 5
    loaded_df = queries.load_performance_uploads(spark, data_dir).filter("file_id = 0")
    assert sorted(collect_tuples(loaded_df, "record_no", "employee_id")) == [
        (1, "E\r1"),
        (2, '5" nail'),
    ]


def test_large_files_and_fields_are_not_truncated(spark, tmp_path):
    long_id = 'a"\n,' * 200_000
    escaped_id = long_id.replace('"', '""')
    text = (
        f"{HEADER}\n"
        + "E1,2024-1,3\n\n" * 50_000
        + f'"{escaped_id}",2024-2,4'
        + "\n" * 200_000
    )
    loaded_df = queries.load_performance_uploads(
        spark, write_review_uploads(tmp_path, text)
    )
    assert loaded_df.count() == 50_001
    assert collect_tuples(
        loaded_df.filter("month = 2"), "record_no", "employee_id"
    ) == [(50_001, long_id)]
