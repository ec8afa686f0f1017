"""Audit, load and quarantine the uploaded files in a data folder.

Tables are written under ``output_dir``, by default a new folder in the shared folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.concurrency import run_concurrently
from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.sources.layouts import EMPLOYEES, EXPORTS, MONTHLY_PERFORMANCE, Layout
from rosterlake.sources.workspace import resolve_output_folder, save
from rosterlake.uploads.files import (
    check_headers,
    deduplicate_files,
    extract_records,
    summarise_file_checks,
)
from rosterlake.uploads.loading import sort_out
from rosterlake.uploads.records import check_records, rejected_records


def upload_header_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every file's header against its layout and save the results."""
    checked_files = check_headers(deduplicate_files(Dataset(spark, data_dir).uploads))
    return save(
        summarise_file_checks(checked_files), "upload_header_audit", output_dir
    ).drop("file_name")


def upload_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the invalid records across all layouts and save them with their raw fields."""
    checked_files = check_headers(deduplicate_files(Dataset(spark, data_dir).uploads))
    rejected = rejected_records(
        check_records(extract_records(checked_files), EXPORTS.values())
    )
    return save(rejected, "upload_quarantine", output_dir).drop("file_name", "fields")


def load_performance_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the uploaded reviews, quarantining invalid files and records."""
    return _load(Dataset(spark, data_dir), MONTHLY_PERFORMANCE, output_dir)


def load_employee_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Stage the uploaded employees, quarantining invalid files and records."""
    return _load(Dataset(spark, data_dir, as_of), EMPLOYEES, output_dir)


def _load(dataset: Dataset, layout: Layout, output_dir: str | None) -> DataFrame:
    output_folder = resolve_output_folder(dataset.spark, output_dir)
    with sort_out(
        deduplicate_files(dataset.uploads, layout.name), layout, dataset.as_of
    ) as load_result:
        write_tasks = [
            partial(save, df, f"{layout.name}_{output_name}", output_folder)
            for output_name, df in load_result._asdict().items()
        ]
        staged, *_ = run_concurrently(dataset.spark, write_tasks)
    return staged
