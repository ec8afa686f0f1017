"""Checks for null, duplicate, conflicting and orphaned keys in the staged tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.parsing import quote_identifier
from rosterlake.operators.keyed import drop_nulls, union_all
from rosterlake.sources.layouts import EXPORTS, ROW_NUMBER

# Maps each child table to its parent table and foreign key column.
FOREIGN_KEYS = {
    "employees": ("stores", "store_id"),
    "monthly_performance": ("employees", "employee_id"),
    "role_kpis": ("employees", "employee_id"),
    "business_outcomes": ("stores", "store_id"),
}


def key_findings(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per invalid key, with its table, ``issue``, JSON value and ``row_count``.

    The issues are ``null_key``, ``repeated`` (exact duplicates), ``conflicting`` (same key,
    different values) and ``orphaned`` (a foreign key with no match in the parent table).
    """
    finding_dfs = [_find_invalid_keys(table, df) for table, df in staged_tables.items()]
    for table, (parent, foreign_key) in FOREIGN_KEYS.items():
        finding_dfs.append(
            _find_orphaned_ids(
                table, staged_tables[table], staged_tables[parent], foreign_key
            )
        )
    return union_all(finding_dfs)


def summarise_findings(
    staged_tables: Mapping[str, DataFrame], findings_df: DataFrame
) -> DataFrame:
    """Return one row per table, with its row count and aggregated ``key_findings``."""
    row_counts_df = union_all(
        df.selectExpr(f"'{table}' AS table_name", "count(*) AS total_rows")
        for table, df in staged_tables.items()
    )
    is_duplicate = "issue IN ('repeated', 'conflicting')"
    totals_df = findings_df.groupBy("table_name").agg(
        F.expr("sum(row_count) FILTER (WHERE issue = 'null_key') AS null_key_rows"),
        F.expr(f"count_if({is_duplicate}) AS repeated_keys"),
        F.expr("count_if(issue = 'conflicting') AS conflicting_keys"),
        F.expr(f"max(row_count) FILTER (WHERE {is_duplicate}) AS max_rows_per_key"),
        F.expr("sum(row_count) FILTER (WHERE issue = 'orphaned') AS orphan_rows"),
    )
    max_rows_per_key = F.expr(
        "greatest(max_rows_per_key, int(total_rows > null_key_rows))"
    )
    return (
        row_counts_df.join(totals_df, "table_name", "left")
        .fillna(0)
        .withColumn(
            "max_rows_per_key", max_rows_per_key
        )  # At least 1 if any key is non-null.
    )


def _find_invalid_keys(table: str, df: DataFrame) -> DataFrame:
    key_columns = EXPORTS[table].key
    # Compare rows by a 64-bit hash, so only keys and hashes are shuffled. The null indicators
    # are needed because xxhash64 skips nulls, which would make (1, null) equal to (null, 1).
    value_columns = [
        quote_identifier(name)
        for name in df.columns
        if name not in (*key_columns, ROW_NUMBER)
    ]
    row_hash = F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in value_columns)})"
    )
    issue_expr = f"""CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in key_columns)} THEN 'null_key'
        WHEN min(digest) < max(digest) THEN 'conflicting'
        WHEN count(*) > 1 THEN 'repeated'
    END"""
    keys_df = (
        df.select(*key_columns, row_hash.alias("digest"))
        .groupBy(*key_columns)
        .agg(F.expr(issue_expr).alias("issue"), F.count("*").alias("row_count"))
    )
    return _as_findings(table, drop_nulls(keys_df, "issue"), *key_columns)


def _find_orphaned_ids(
    table: str, child_df: DataFrame, parent_df: DataFrame, foreign_key: str
) -> DataFrame:
    key_counts_df = (
        drop_nulls(child_df, foreign_key)
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"))
    )
    # Spark would push an anti join below the aggregation, shuffling every row instead of every key.
    parent_keys_df = parent_df.select(
        foreign_key, F.lit(True).alias("listed")
    ).distinct()
    orphans_df = key_counts_df.join(parent_keys_df, foreign_key, "left").filter(
        "listed IS NULL"
    )
    return _as_findings(
        table, orphans_df.withColumn("issue", F.lit("orphaned")), foreign_key
    )


def _as_findings(table: str, keys_df: DataFrame, *key_columns: str) -> DataFrame:
    return keys_df.select(
        F.lit(table).alias("table_name"),
        "issue",
        F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"}).alias("key"),
        "row_count",
    )
