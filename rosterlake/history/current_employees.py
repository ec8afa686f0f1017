"""Maintain one current row per employee by merging the change log into the exported snapshot."""

import logging
from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.history.job_history import IS_ERASURE, JOB_COLUMNS
from rosterlake.sources.stored_tables import (
    RETAINED_VERSIONS,
    StoredTable,
    hash_partition_expr,
)
from rosterlake.sources.workspace import cached

logger = logging.getLogger(__name__)

_CHANGE_RANK_EXPR = "struct(effective_date, recorded_at, change_id)"
_CHANGE_RANK_TYPE = (
    "STRUCT<effective_date: DATE, recorded_at: TIMESTAMP_NTZ, change_id: BIGINT>"
)


class MergeCounts(NamedTuple):
    """Number of employees inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


class CurrentEmployees:
    """The exported employees, updated with all changes effective on or after ``export_date``.

    Each row records the rank of its latest applied change, and erased employees are kept as
    tombstones containing only the id. Batches are therefore idempotent and may arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export_date: date,
        buckets: int | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.table = StoredTable(
            spark,
            root,
            hash_partition_expr(spark, "employee_id", buckets),
            kept_versions,
        )
        self._export_day = export_date

    def start_from(self, roster_df: DataFrame) -> None:
        """Initialize the table from the deduplicated employee export if it does not exist."""
        if not self.table.exists():
            initial_df = roster_df.selectExpr(
                "employee_id",
                "full_name",
                "hire_date",
                "exit_date",
                *JOB_COLUMNS,
                f"CAST(NULL AS {_CHANGE_RANK_TYPE}) AS set_by",
                "true AS exported",
                "false AS erased",
            )
            self.table.replace(initial_df)

    def merge(self, changes_df: DataFrame) -> MergeCounts:
        """Merge a batch of changes, writing only to buckets with changed rows.

        Previous rows for erased employees remain in old files until ``table.purge()`` is called.
        """
        post_export_df = changes_df.filter(F.col("effective_date") >= self._export_day)
        target_df = self.table.read(self.table.partitions_of(post_export_df))
        with cached(
            _resolve_merge_actions(_compute_net_changes(post_export_df), target_df)
        ) as merged_df:
            bucket_counts = (
                merged_df.groupBy(self.table.partition, "action", "erased")
                .count()
                .collect()
            )
            changed_buckets = sorted(
                {bucket for bucket, action, _, _ in bucket_counts if action != "none"}
            )
            if changed_buckets:
                upserts_df = merged_df.filter("action <> 'none'").drop("action")
                buckets_to_purge = [
                    bucket
                    for bucket, action, _, _ in bucket_counts
                    if action == "delete"
                ]
                self.table.upsert(
                    upserts_df,
                    ["employee_id"],
                    changed_buckets,
                    to_purge=buckets_to_purge,
                )

        action_counts = Counter()
        for _, action, _, count in bucket_counts:
            action_counts[action] += count
        counts = MergeCounts(
            action_counts["insert"], action_counts["update"], action_counts["delete"]
        )
        logger.info("Merged changes: %d inserted, %d updated, %d deleted", *counts)
        return counts

    def read(self) -> DataFrame:
        """Read employees, excluding tombstones. ``change_id`` is null for unchanged employees."""
        employees_df = self.table.read().filter("NOT erased")
        return employees_df.selectExpr(
            "employee_id",
            "full_name",
            "hire_date",
            "exit_date",
            "exit_date IS NULL AS is_active",
            *JOB_COLUMNS,
            "set_by.change_id",
        )


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Compute each employee's latest change, earliest hire date and erasure flag."""
    exit_date_expr = "if(change_type = 'exit', effective_date, NULL) AS exit_date"
    return changes_df.groupBy("employee_id").agg(
        F.expr(
            f"max(struct({_CHANGE_RANK_EXPR} AS set_by, {exit_date_expr}, {', '.join(JOB_COLUMNS)})) AS winner"
        ),
        F.expr("min(effective_date) FILTER (WHERE change_type = 'hire') AS first_hire"),
        F.expr(f"bool_or({IS_ERASURE}) AS erase"),
    )


def _resolve_merge_actions(
    net_changes_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return the post-merge row and merge ``action`` for each employee in the batch."""
    joined_df = net_changes_df.join(target_df, "employee_id", "left").selectExpr(
        "*",
        "erased IS NULL AS is_new",
        "erase OR erased IS TRUE AS gone",
        "coalesce(winner.set_by > set_by, true) AS wins",
        "if(exported, hire_date, least(hire_date, first_hire)) AS hired",
    )
    action_expr = """CASE
        WHEN erased THEN 'none'
        WHEN erase THEN if(is_new, 'bar', 'delete')
        WHEN is_new THEN 'insert'
        WHEN wins OR NOT hired <=> hire_date THEN 'update'
        ELSE 'none'
    END"""
    column_exprs = {"full_name": "full_name", "hire_date": "hired"}
    for name in ("exit_date", *JOB_COLUMNS, "set_by"):
        column_exprs[name] = f"if(wins, winner.{name}, {name})"
    return joined_df.selectExpr(
        "employee_id",
        *(f"if(gone, NULL, {expr}) AS {name}" for name, expr in column_exprs.items()),
        "exported IS TRUE AS exported",
        "gone AS erased",
        f"{action_expr} AS action",
    )
