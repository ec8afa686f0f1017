"""Tests that live tables converge to their batch equivalents across restarts and failures."""

import pyarrow.parquet as pq
import pytest

from rosterlake.dataset import Dataset
from rosterlake.errors import MissingColumnsError
from rosterlake.session import RECOMMENDED_SETTINGS, temporary_settings
from rosterlake.streaming.jobs import STREAM_JOBS
from rosterlake.streaming.live_table import LiveTable
from rosterlake.warehouse.queries import turnover_by_department
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    raw,
    read_table,
    collect_tuples,
    write_tables,
)
from tests.upload_rules import validate_uploads

# Number of tables committed per micro-batch, for jobs that commit more than one.
EXPECTED_COMMITS = {
    "performance_uploads": 3,
    "fact_employee_monthly": 3,
    "corrected_ratings_by_month": 3,
    "store_headcount": 3,
}


class StreamingJobHarness:
    """Run a streaming job against its landing directories, reopening the table on each run."""

    def __init__(self, spark, name: str, data_dir: str, folder) -> None:
        self.job = STREAM_JOBS[name]
        self.data = Dataset(spark, data_dir)
        self.folder = folder
        for feed in self.job.feeds:
            (folder / feed).mkdir()

    def deliver(self, feed: str, rows: list[dict]) -> None:
        file_index = len(list((self.folder / feed).iterdir()))
        pq.write_table(
            make_arrow_table(feed, rows), self.folder / feed / f"{file_index}.parquet"
        )

    def open(self) -> LiveTable:
        return self.job.open(self.data, str(self.folder / "table"))

    def run(self):
        table = self.open()
        self.job.follow(table, str(self.folder), files_per_batch=1).awaitTermination()
        return table.read()


def test_late_arriving_kpis_join_to_existing_review(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, "fact_employee_monthly", write_tables(tmp_path / "data"), tmp_path
    )
    join_key = {"employee_id": "A", "year_month": "1999-1"}

    harness.deliver("monthly_performance", [join_key])
    assert collect_tuples(harness.run(), "productivity_index") == [(None,)]
    harness.deliver("role_kpis", [{**join_key, "productivity_index": 1.0}])
    assert collect_tuples(harness.run(), "productivity_index") == [(1.0,)]
    harness.deliver("role_kpis", [{**join_key, "productivity_index": 2.0}])
    assert sorted(collect_tuples(harness.run(), "productivity_index")) == [
        (1.0,),
        (2.0,),
    ]


def test_running_stream_quarantines_invalid_uploads(spark, messy, tmp_path):
    uploads = read_table(messy, "upload_files")
    uploads = [
        upload for upload in uploads if upload["layout"] == "monthly_performance"
    ]
    harness = StreamingJobHarness(spark, "performance_uploads", messy, tmp_path)
    table = harness.open()
    sql_conf = {
        name: value for name, value in RECOMMENDED_SETTINGS.items() if ".sql." in name
    }
    with temporary_settings(spark, sql_conf):
        query = harness.job.follow(table, str(tmp_path), every="100 milliseconds")
    try:
        for batch in (uploads[:10], uploads):
            raw(spark, "upload_files", batch).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "upload_files")
            )
            query.processAllAvailable()
    finally:
        query.stop()

    audit_rows, rejected_records, _ = validate_uploads(uploads)
    rejected_files = [row for row in audit_rows if row[2] != "ok"]
    assert_same_rows(table.refused_files.read().drop("file_name"), rejected_files)
    assert_same_rows(
        table.rejected_records.read().drop("file_name", "fields"), rejected_records
    )


def test_missing_parquet_column_fails_batch_and_streaming_queries(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    employees = make_arrow_table("employees", [{}]).drop_columns("exit_date")
    pq.write_table(employees, f"{data_dir}/employees.parquet")
    with pytest.raises(MissingColumnsError, match="exit_date"):
        turnover_by_department(spark, data_dir)

    harness = StreamingJobHarness(spark, "store_headcount", data_dir, tmp_path)
    changes = make_arrow_table("employee_changes", [{}]).drop_columns("store_id")
    pq.write_table(changes, tmp_path / "employee_changes" / "0.parquet")
    with pytest.raises(MissingColumnsError, match="store_id"):
        harness.run()
