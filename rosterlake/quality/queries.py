"""Data quality audits over a data directory.

Findings are written to ``output_dir``, which defaults to a new folder in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dataset import EXPORT_DATE, Dataset
from rosterlake.quality import consistency, coverage, keys, values
from rosterlake.sources.layouts import EXPORTS
from rosterlake.sources.workspace import save


def raw_value_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Count unparseable, defaulted and out-of-range raw values, and save the rows for review."""
    dataset = Dataset(spark, data_dir, as_of)
    raw_tables = {table: dataset.raw(table) for table in EXPORTS}
    violations_df = save(
        values.find_violations(raw_tables, as_of), "raw_value_findings", output_dir
    )
    return values.count_violations(raw_tables, violations_df, as_of)


def key_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned keys, and save the keys for review."""
    staged_tables = Dataset(spark, data_dir).all_staged()
    findings_df = save(keys.key_findings(staged_tables), "key_findings", output_dir)
    return keys.summarise_findings(staged_tables, findings_df)


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals by counting rows dropped by each view and added in the fact table."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile_views(dataset.all_staged(), dataset.fact)


def missing_review_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in which a person was employed but not reviewed."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_review_gaps(dataset.roster, dataset.reviews)


def staged_column_profile(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Profile every staged column: null count, numeric range and approximate distinct count."""
    return values.profile_columns(Dataset(spark, data_dir, as_of).all_staged())


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or whitespace and so form separate groups in reports."""
    return consistency.label_variants(Dataset(spark, data_dir).all_staged())


def reviews_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees reviewed before hire or after exit, and the bonuses or benefits paid."""
    dataset = Dataset(spark, data_dir)
    return consistency.reviews_outside_employment(dataset.roster, dataset.reviews)


def export_change_log_mismatches(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """List mismatches between the employee export and the change log as of the previous day."""
    dataset = Dataset(spark, data_dir, as_of)
    return consistency.find_export_mismatches(dataset.roster, dataset.changes, as_of)
