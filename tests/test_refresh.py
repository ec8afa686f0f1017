"""Test refreshing the staging and analytics layers from CSV, including reruns and restarts."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.errors import (
    IncompleteTableError,
    MalformedExportError,
    MissingColumnsError,
    MissingTableError,
)
from rosterlake.plans.catalog import STAR_NAMES, VIEW_NAMES
from rosterlake.plans.refresh import (
    full_refresh,
    refresh_analytics,
    refresh_staging,
    stage_valid_exports,
)
from rosterlake.session import temporary_settings
from rosterlake.sources import layer as layer_module
from rosterlake.sources.layer import FORMATS, Layer
from rosterlake.sources.layouts import EXPORTS
from rosterlake.stores.queries import store_labor_cost
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    stop_at_call,
    write_exports,
)

# Maps each published table to (leading sort column, is descending).
SORT_ORDERS = {
    "dim_date": ("year_month", False),
    "v_turnover_by_department": ("turnover_rate_pct", True),
    "v_salary_by_job_level": ("job_level", False),
    "v_performance_by_month": ("year_month", False),
    "v_manager_team_performance": ("avg_performance", True),
    "v_training_vs_performance": ("training_bucket", False),
    "v_store_revenue": ("total_sales_actual", True),
    "v_satisfaction_by_department": ("avg_satisfaction", True),
    "v_productivity_by_role": ("avg_productivity", True),
    "v_promotion_candidates": ("promotion_score", True),
    "v_age_vs_performance": ("age_band", False),
}


def expected_rows(data_dir: str, table: str):
    return run_reference_sql(
        data_dir, f"stage_{table}" if table in EXPORTS else table.removeprefix("v_")
    )


def rebuilt(report) -> set[str]:
    return {table.table_name for table in report if table.rebuilt}


@pytest.fixture(scope="module")
def raw_dir(messy, tmp_path_factory):
    return write_exports(messy, tmp_path_factory.mktemp("exports") / "raw")


@pytest.fixture(scope="module")
def refreshed(spark, raw_dir, tmp_path_factory):
    roots = {
        name: str(tmp_path_factory.mktemp(name)) for name in ("staging", "analytics")
    }
    return roots, full_refresh(spark, raw_dir, *roots.values(), EXPORT_DATE)


@pytest.mark.parametrize("table", SORT_ORDERS)
def test_published_csv_files_are_sorted(refreshed, table):
    column, descending = SORT_ORDERS[table]
    values = []
    for part in sorted(Path(refreshed[0]["analytics"], f"{table}.csv").glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            values += [row[column] for row in csv.DictReader(file)]
    sort_keys = [float(value or "-inf") for value in values] if descending else values
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_large_table_is_globally_sorted_across_part_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    df = spark.range(150_000).selectExpr("xxhash64(id) AS value")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layer.publish("large", df, [F.desc("value")])
    parts = sorted((tmp_path / "large.csv").glob("part-*"))
    values = [int(line) for part in parts for line in part.read_text().split()[1:]]
    assert len(parts) > 1 and len(values) == 150_000
    assert values == sorted(values, reverse=True)


def test_resume_after_crash_rebuilds_only_incomplete_tables(
    spark, messy, raw_dir, tmp_path
):
    staging = str(tmp_path / "staging")
    analytics = str(tmp_path / "analytics")
    refresh_staging(spark, raw_dir, staging, EXPORT_DATE)
    refresh_analytics(spark, staging, analytics, tables=STAR_NAMES)
    with stop_at_call(layer_module, "write_csv"), pytest.raises(SimulatedCrash):
        refresh_analytics(spark, staging, analytics, tables=["v_store_revenue"])
    with pytest.raises(IncompleteTableError):
        Layer(spark, analytics).read("v_store_revenue")

    def resume_refresh():
        return rebuilt(
            full_refresh(spark, raw_dir, staging, analytics, EXPORT_DATE, resume=True)
        )

    assert resume_refresh() == set(VIEW_NAMES)
    revenue = Layer(spark, analytics).read("v_store_revenue")
    assert_same_rows(revenue, run_reference_sql(messy, "store_revenue"))
    assert resume_refresh() == set()


def test_resume_rebuilds_stale_tables_after_input_or_date_change(
    spark, raw_dir, tmp_path
):
    raw_copy = shutil.copytree(raw_dir, tmp_path / "raw")
    paths = (str(raw_copy), str(tmp_path / "staging"), str(tmp_path / "analytics"))
    full_refresh(spark, *paths, EXPORT_DATE)

    (raw_copy / "stores.csv").write_text(
        ",".join(EXPORTS["stores"].columns) + "\nS1,,,,,,\n"
    )
    report = full_refresh(spark, *paths, EXPORT_DATE, resume=True)
    assert rebuilt(report) == {"stores", "dim_store", "v_store_revenue"}
    for file_format in FORMATS:
        assert Layer(spark, paths[2]).read("dim_store", file_format).count() == 1

    assert (
        len(rebuilt(full_refresh(spark, *paths, date(2025, 2, 1), resume=True))) == 20
    )


def test_invalid_export_fails_before_writing_to_staging(spark, raw_dir, tmp_path):
    raw_copy = shutil.copytree(
        raw_dir, tmp_path / "raw", ignore=shutil.ignore_patterns("role_kpis.csv")
    )
    with pytest.raises(MissingTableError, match="role_kpis"):
        refresh_staging(spark, str(raw_copy), str(tmp_path / "staging"))
    (raw_copy / "role_kpis.csv").write_text("Employee_Id,Year_Month\n")
    with pytest.raises(MissingColumnsError, match="productivity_index"):
        refresh_staging(spark, str(raw_copy), str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()


def test_analytics_refresh_requires_all_staged_tables(spark, raw_dir, tmp_path):
    refresh_staging(spark, raw_dir, str(tmp_path / "staging"), tables=["employees"])
    with pytest.raises(MissingTableError, match="stores"):
        refresh_analytics(spark, str(tmp_path / "staging"), str(tmp_path / "analytics"))


def test_malformed_export_aborts_refresh_or_is_rejected_individually(
    spark, raw_dir, refreshed, tmp_path
):
    raw_copy = shutil.copytree(raw_dir, tmp_path / "raw")
    staging = tmp_path / "staging"
    shutil.copytree(refreshed[0]["staging"], staging)
    # Append a synthetic record with an unclosed quote.
    with open(raw_copy / "stores.csv", "a") as file:
        file.write('"1/1/2020,Mall')
    original_files = set(staging.glob("*/part-*"))

    with pytest.raises(MalformedExportError, match="stores.csv: unclosed_quote"):
        refresh_staging(spark, str(raw_copy), str(staging))
    assert set(staging.glob("*/part-*")) == original_files
    errors_by_table = stage_valid_exports(spark, str(raw_copy), str(staging))
    assert [table for table, errors in errors_by_table.items() if errors] == ["stores"]
    assert {file.parent.stem for file in original_files if file.exists()} == {"stores"}


def test_tenure_from_staging_layer_uses_requested_as_of_date(spark, messy, refreshed):
    as_of_date = date(2030, 5, 6)
    staged_employees = Dataset(spark, refreshed[0]["staging"], as_of_date).employees
    assert_same_rows(staged_employees, Dataset(spark, messy, as_of_date).employees)
