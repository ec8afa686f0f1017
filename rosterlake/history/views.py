"""Incrementally refresh the seven fact table views from the months rewritten by corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.concurrency import run_concurrently
from rosterlake.history.corrections import CorrectedFact
from rosterlake.operators.keyed import union_all
from rosterlake.plans.catalog import ANALYTICS_TABLES
from rosterlake.sources.layer import Layer
from rosterlake.sources.stored_tables import BY_MONTH, StoredTable, unsorted_writes
from rosterlake.sources.workspace import cached
from rosterlake.warehouse.tallies import add_up, row_tallies

# Grouping keys for the two monthly aggregate tables.
_AGGREGATE_KEYS = {
    "groups": ("year_month", "training_bucket", "department", "job_role", "age_band"),
    "people": ("year_month", "employee_id", "manager_id"),
}

# View name -> (source aggregate table, grouping column, count column).
_VIEW_SPECS = {
    "v_performance_by_month": ("groups", "year_month", "employee_count"),
    "v_manager_team_performance": ("people", "manager_id", "team_size"),
    "v_training_vs_performance": ("groups", "training_bucket", "employee_months"),
    "v_satisfaction_by_department": ("groups", "department", "employee_months"),
    "v_productivity_by_role": ("groups", "job_role", "employee_months"),
    "v_promotion_candidates": ("people", "employee_id", "months_observed"),
    "v_age_vs_performance": ("groups", "age_band", "employee_months"),
}
_MEASURE_TYPES = {
    "avg_performance": "double",
    "avg_productivity": "double",
    "avg_satisfaction": "double",
    "avg_engagement": "double",
    "avg_manager_eval": "double",
    "total_promotions": "bigint",
    "promotion_score": "double",
}


class CorrectedViews:
    """Materialized views of a ``CorrectedFact``, published under ``root`` from monthly aggregates.

    Each aggregate table records the fact table version it reflects, so a refresh reads only the
    months changed since that version, even if a previous refresh was interrupted or skipped.
    """

    def __init__(self, fact: CorrectedFact, employees: DataFrame, root: str) -> None:
        self._spark = employees.sparkSession
        self._fact = fact
        self._employees = employees
        self._tallies = {
            name: StoredTable(self._spark, f"{root}/_tallies/{name}", BY_MONTH)
            for name in _AGGREGATE_KEYS
        }
        self.layer = Layer(self._spark, root)

    def refresh(self) -> None:
        """Sync the aggregates with the fact table and publish all views as Parquet and CSV."""
        with unsorted_writes(self._spark):
            run_concurrently(
                self._spark, [partial(self._retally, name) for name in _AGGREGATE_KEYS]
            )
        employee_totals = add_up(
            self._tallies["people"].read(), ["employee_id", "manager_id"]
        )
        with cached(employee_totals):
            aggregates = {
                "groups": self._tallies["groups"].read(),
                "people": employee_totals,
            }
            run_concurrently(
                self._spark,
                [partial(self._publish, name, aggregates) for name in _VIEW_SPECS],
            )

    def overview(self) -> DataFrame:
        """Union the published views into one row per view and group; missing measures are null."""

        def read_aligned_view(name: str) -> DataFrame:
            view, (_, key_col, count_col) = self.layer.read(name), _VIEW_SPECS[name]
            measure_exprs = (
                f"{data_type}({measure if measure in view.columns else 'NULL'}) AS {measure}"
                for measure, data_type in _MEASURE_TYPES.items()
            )
            key_exprs = f"'{name}' AS table_name", f"string({key_col}) AS group_key"
            return view.selectExpr(
                *key_exprs, f"{count_col} AS group_count", *measure_exprs
            )

        max_exprs = (
            F.max(name).alias(name) for name in ("group_count", *_MEASURE_TYPES)
        )
        grouped = union_all(map(read_aligned_view, _VIEW_SPECS)).groupBy(
            "table_name", "group_key"
        )
        return grouped.agg(F.count("*").alias("view_rows"), *max_exprs)

    def _retally(self, name: str) -> None:
        table = self._tallies[name]
        fact_version = self._fact.table.version
        if table.batch_id < fact_version:
            changed_months = self._fact.table.changed_since(table.batch_id)
            # Most employees have one row per month, so a shuffle would not reduce the row count.
            skip_grouping = name == "people"
            aggregated = (row_tallies if skip_grouping else add_up)(
                self._fact.read(changed_months), _AGGREGATE_KEYS[name]
            )
            table.replace(
                aggregated,
                changed_months,
                batch_id=fact_version,
                balanced=skip_grouping,
            )

    def _publish(self, name: str, aggregates: dict[str, DataFrame]) -> None:
        view = ANALYTICS_TABLES[name]
        lookups = [self._employees] if "employees" in view.inputs else []
        self.layer.publish(
            name, view.build(aggregates[_VIEW_SPECS[name][0]], *lookups), view.order
        )
