"""Apply right-to-erasure requests to the published layers without reloading the exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.concurrency import run_concurrently
from rosterlake.functions import parsing
from rosterlake.history.job_history import IS_ERASURE
from rosterlake.operators.joins import is_broadcastable, join_salted
from rosterlake.plans.catalog import ANALYTICS_TABLES, FACT_TABLE
from rosterlake.plans.refresh import ANALYTICS, RefreshResult, refresh_analytics
from rosterlake.sources.filesystem import fingerprint
from rosterlake.sources.layer import Layer
from rosterlake.sources.workspace import store

PERSONAL_DATA_TABLES = ("employees", "monthly_performance", "role_kpis")
_MANAGER_COLUMNS = ("manager_id", "manager_name", "manager_status")


def erase_people(
    spark: SparkSession, changes: DataFrame, staging_dir: str, analytics_dir: str
) -> list[RefreshResult]:
    """Delete employees with an ``erase`` entry in the change log and rebuild downstream tables.

    Their staged rows are deleted, and the manager columns of their direct reports are set to null.
    Id matching ignores ASCII case and surrounding spaces. Tables without personal data are
    untouched. The job is idempotent and safe to rerun after an interruption. Refreshing from
    exports that still contain these employees restores them, so run it after every refresh.

    An up-to-date fact table is filtered the same way, without a shuffle. It is rebuilt only if it
    is stale or partially written, or if there are too many erased ids to broadcast.
    """
    requests = changes.filter(f"{IS_ERASURE} AND employee_id IS NOT NULL")
    erased = store(
        _with_normalized_id(requests, "employee_id").select("_id").distinct()
    )
    staging = Layer(spark, staging_dir)
    analytics = Layer(spark, analytics_dir)
    can_filter_fact = is_broadcastable(erased) and _has_current_fact(staging, analytics)
    apply_erasure = partial(_remove_erased_employees, erased=erased)
    run_concurrently(
        spark,
        [
            partial(staging.rewrite, table, apply_erasure)
            for table in PERSONAL_DATA_TABLES
        ],
    )

    pii_tables = {*PERSONAL_DATA_TABLES, FACT_TABLE}
    affected = [
        name
        for name, table in ANALYTICS_TABLES.items()
        if pii_tables & set(table.inputs)
    ]
    results = []
    if can_filter_fact:
        analytics.rewrite(FACT_TABLE, apply_erasure, _fingerprint_fact_inputs(staging))
        results.append(
            RefreshResult(
                ANALYTICS, FACT_TABLE, analytics.read(FACT_TABLE).count(), rebuilt=True
            )
        )
        affected.remove(FACT_TABLE)
    else:
        analytics.clear_rewrite(FACT_TABLE)
    return results + refresh_analytics(
        spark, staging_dir, analytics_dir, tables=affected
    )


def _has_current_fact(staging: Layer, analytics: Layer) -> bool:
    inputs_complete = all(map(staging.is_complete, ANALYTICS_TABLES[FACT_TABLE].inputs))
    return inputs_complete and analytics.is_current(
        FACT_TABLE, _fingerprint_fact_inputs(staging)
    )


def _fingerprint_fact_inputs(staging: Layer) -> dict[str, str]:
    inputs = ANALYTICS_TABLES[FACT_TABLE].inputs
    return {table: fingerprint(staging.spark, staging.path(table)) for table in inputs}


def _remove_erased_employees(rows: DataFrame, erased: DataFrame) -> DataFrame:
    retained = join_salted(
        _with_normalized_id(rows, "employee_id"), erased, ["_id"], "left_anti"
    )
    if "manager_id" in rows.columns:
        erasure_flags = erased.withColumn("_gone", F.lit(True))
        retained = join_salted(
            _with_normalized_id(retained, "manager_id"), erasure_flags, ["_id"], "left"
        )
        manager_cols = [name for name in _MANAGER_COLUMNS if name in rows.columns]
        retained = retained.withColumns(
            {name: F.expr(f"if(_gone, NULL, {name})") for name in manager_cols}
        )
    return retained.drop("_id", "_gone")


def _with_normalized_id(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn("_id", F.expr(parsing.lower_case(f"trim({column})")))
