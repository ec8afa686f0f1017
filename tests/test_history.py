"""Test that stored tables converge regardless of batching, load order, replays or crashes."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.history.corrections import CorrectedFact, CorrectedReviews
from rosterlake.history.current_employees import CurrentEmployees
from rosterlake.history.job_history import (
    StoredJobHistory,
    job_history,
    join_reviews_to_job_history,
)
from rosterlake.history.views import CorrectedViews
from rosterlake.plans.catalog import ANALYTICS_TABLES, FACT_TABLE
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.stored_tables import StoredTable
from rosterlake.staging.tables import stage_monthly_performance
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    raw,
    read_table,
    staged,
    stop_at_call,
    collect_tuples,
)


def apply_out_of_order(spark, data_dir: str, feed: str, apply_batch) -> None:
    """Apply a feed as three out-of-order batches, retrying one after a crash and replaying another."""
    rows = read_table(data_dir, feed)
    first, second, third = (raw(spark, feed, rows[start::3]) for start in range(3))
    apply_batch(first)
    with stop_at_call(Folder, "write_json"), pytest.raises(SimulatedCrash):
        apply_batch(second)
    for batch in (third, second, first):
        apply_batch(batch)


def make_correction(
    correction_id: int, day: int, month: str = "2024-1", **review_fields
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "received_at": datetime(2025, 1, day),
        "withdrawn": False,
    }
    return {**metadata, "employee_id": "A", "year_month": month, **review_fields}


def make_change(
    change_id: int, employee_id: str, change_type: str, day: int, **job_fields
) -> dict:
    return {
        "change_id": change_id,
        "recorded_at": datetime(2025, 2, 1),
        "employee_id": employee_id,
        "change_type": change_type,
        "effective_date": date(2025, 1, day),
        **job_fields,
    }


def read_all_stored_text(folder) -> str:
    return repr(
        [pq.read_table(file).to_pylist() for file in folder.rglob("part-*.parquet")]
    )


def test_current_employees_handles_out_of_order_batches(spark, messy, tmp_path):
    employees = CurrentEmployees(spark, str(tmp_path), EXPORT_DATE)
    employees.start_from(Dataset(spark, messy).roster)
    apply_out_of_order(spark, messy, "employee_changes", employees.merge)
    assert_same_rows(
        employees.read(), run_reference_sql(messy, "employee_changes_merge")
    )


def test_job_history_handles_out_of_order_batches(spark, messy, tmp_path):
    history = StoredJobHistory(spark, str(tmp_path))
    apply_out_of_order(spark, messy, "employee_changes", history.merge)
    assert_same_rows(history.read(), run_reference_sql(messy, "employee_job_history"))


def test_withdrawal_supersedes_older_corrections_and_rewrites_only_its_partition(
    spark, tmp_path
):
    reviews = CorrectedReviews(spark, str(tmp_path))
    months = ("2024-1", "2024-01", "2024-2", None)
    originals = [{"employee_id": "A", "year_month": month} for month in months]
    reviews.start_from(staged(spark, "monthly_performance", originals))
    unaffected_files = set(reviews.read([0, 202402]).inputFiles())

    def apply_corrections(*corrections):
        return reviews.apply(raw(spark, "performance_corrections", corrections))

    assert apply_corrections(make_correction(1, day=9, withdrawn=True)) == [202401]
    assert (
        apply_corrections(
            make_correction(2, day=8), make_correction(1, day=9, withdrawn=True)
        )
        == []
    )
    assert set(collect_tuples(reviews.read(), "month")) == {(2,), (None,)}
    assert set(reviews.read([0, 202402]).inputFiles()) == unaffected_files

    assert apply_corrections(make_correction(3, day=9, performance_rating=4.0)) == [
        202401
    ]
    assert collect_tuples(
        reviews.read([202401]), "correction_id", "performance_rating"
    ) == [(3, 4.0)]


def test_merge_returns_change_counts_and_purge_removes_erased_data(spark, tmp_path):
    employees = CurrentEmployees(spark, str(tmp_path), EXPORT_DATE)
    initial_rows = [
        {"employee_id": name, "full_name": f"Person {name}"} for name in "ABC"
    ]
    employees.start_from(staged(spark, "employees", initial_rows))
    batch = [
        make_change(1, "A", "exit", 5),
        make_change(2, "B", "erase", 2),
        make_change(3, "B", "promotion", 9),
        make_change(4, "D", "hire", 3),
        make_change(5, "E", "erase", 3),
    ]
    assert employees.merge(raw(spark, "employee_changes", batch)) == (1, 1, 1)
    employees.table.purge()
    version = employees.table.version
    assert "Person B" not in read_all_stored_text(tmp_path)
    batch.append(make_change(6, "E", "hire", 9))
    assert employees.merge(raw(spark, "employee_changes", batch)) == (0, 0, 0)
    employees.table.purge()
    assert employees.table.version == version
    remaining = collect_tuples(
        employees.read(), "employee_id", "hire_date", "is_active", "change_id"
    )
    assert sorted(remaining) == [
        ("A", None, False, 1),
        ("C", None, True, None),
        ("D", date(2025, 1, 3), True, 4),
    ]


def test_small_merge_preserves_existing_files_and_reader_snapshot(spark, tmp_path):
    employees = CurrentEmployees(spark, str(tmp_path), EXPORT_DATE, buckets=4)
    initial_rows = [
        {"employee_id": f"E{n}", "full_name": f"Person {n}."} for n in range(5000)
    ]
    employees.start_from(staged(spark, "employees", initial_rows))
    snapshot_df = employees.read()
    batch = [make_change(n, f"E{n}", "exit" if n else "erase", 2) for n in range(20)]
    assert employees.merge(raw(spark, "employee_changes", batch)) == (0, 19, 1)
    assert set(snapshot_df.inputFiles()) < set(employees.read().inputFiles())
    assert snapshot_df.filter("is_active").count() == 5000
    assert employees.read().filter("is_active").count() == 4980

    employees.table.purge()
    assert (
        "Person 0." not in read_all_stored_text(tmp_path)
        and employees.read().count() == 4999
    )


def test_incremental_view_refresh_matches_rebuild_and_reads_only_changed_partition(
    spark, messy, tmp_path, monkeypatch
):
    data = Dataset(spark, messy)
    fact = CorrectedFact(spark, str(tmp_path / "fact"), data.kpis, data.employees)
    fact.start_from(data.reviews)
    views = CorrectedViews(fact, data.employees, str(tmp_path / "views"))
    views.refresh()
    fact.apply(data.corrections)
    with stop_at_call(Folder, "write_json"), pytest.raises(SimulatedCrash):
        views.refresh()
    assert fact.apply(data.corrections) == []
    views.refresh()

    read_calls, original_read = [], StoredTable.read
    for table in (fact.table, fact.kpis_by_month):
        monkeypatch.setattr(
            table,
            "read",
            lambda partitions, t=table: read_calls.append(partitions)
            or original_read(t, partitions),
        )
    fact.apply(
        raw(
            spark,
            "performance_corrections",
            [make_correction(10**6, 9, performance_rating=1.0)],
        )
    )
    views.refresh()
    assert read_calls and all(months == [202401] for months in read_calls)
    monkeypatch.undo()

    for name, view in ANALYTICS_TABLES.items():
        if FACT_TABLE in view.inputs:
            expected = view.build(fact.read(), *map(data.staged, view.inputs[1:]))
            assert_same_rows(views.layer.read(name), expected)
    overview = views.overview().filter("table_name = 'v_performance_by_month'")
    monthly_df = views.layer.read("v_performance_by_month")
    assert_same_rows(
        collect_tuples(overview, "group_key", "view_rows", "group_count"),
        [
            (str(month), 1, count)
            for month, count in collect_tuples(
                monthly_df, "year_month", "employee_count"
            )
        ],
    )


def test_backdated_change_turns_later_no_op_into_new_version(spark, tmp_path):
    history = StoredJobHistory(spark, str(tmp_path))

    def merge_changes(*changes):
        history.merge(raw(spark, "employee_changes", changes))
        versions = sorted(collect_tuples(history.read(), "valid_from", "job_role"))
        return [(valid_from.day, role) for valid_from, role in versions]

    same_role_changes = [
        make_change(1, "A", "hire", 1, job_role="Clerk"),
        make_change(2, "A", "details", 20, job_role="Clerk"),
    ]
    assert merge_changes(*same_role_changes) == [(1, "Clerk")]
    backdated = make_change(3, "A", "promotion", 10, job_role="Lead")
    assert merge_changes(backdated) == [(1, "Clerk"), (10, "Lead"), (20, "Clerk")]
    assert merge_changes(make_change(4, "A", "erase", 1)) == []
    history.table.purge()
    assert "Clerk" not in read_all_stored_text(tmp_path)
    version = history.table.version
    assert merge_changes(*same_role_changes) == [] and history.table.version == version


def test_reviews_join_to_job_as_of_month_end_in_any_year(spark):
    changes = [
        make_change(1, "A", "hire", 1, job_role="Clerk"),
        make_change(2, "A", "promotion", 31, job_role="Lead"),
        make_change(3, "A", "promotion", 1, job_role="Chief")
        | {"effective_date": date(2100, 2, 1)},
    ]
    expected_roles = {
        "1925-1": None,
        "2024-12": None,
        "2025-1": "Lead",
        "2100-1": "Lead",
        "2205-1": "Chief",
    }
    months = [*expected_roles, *["2025-1"] * 1000, None]
    rows = [{"employee_id": "A", "year_month": month} for month in months]
    reviews = raw(spark, "monthly_performance", rows).withColumn(
        "sent", F.col("year_month")
    )
    history = job_history(raw(spark, "employee_changes", changes))
    joined_df = join_reviews_to_job_history(stage_monthly_performance(reviews), history)
    assert_same_rows(
        joined_df.select("sent", "job_role"),
        [(m, expected_roles.get(m)) for m in months],
    )
