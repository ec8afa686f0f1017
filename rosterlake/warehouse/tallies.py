"""Partial aggregates (sums and counts) of fact rows, used to build the reporting views.

Each holds the ``partial_mean_aggs`` of ``FACT_MEANS``, a ``fact_rows`` count, and counts of the
rows with an employee id, a month and a promotion. Partial aggregates can be merged in any order,
so they can be computed before the employee join or stored per month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.measures import MEAN_SOURCE_COLUMNS, training_bucket
from rosterlake.operators.joins import (
    is_broadcastable,
    join_null_safe,
    join_salted,
    with_join_groups,
)
from rosterlake.sources.workspace import store
from rosterlake.warehouse.star import FACT_EMPLOYEE_COLUMNS, REVIEW_KEY

_REVIEW_MEANS = (
    "avg_performance",
    "avg_satisfaction",
    "avg_engagement",
    "avg_manager_eval",
)
FACT_MEANS = (*_REVIEW_MEANS, "avg_productivity")

_EMPLOYEE_KEY = ["employee_id"]


def _sum_count_exprs(*names: str) -> dict[str, str]:
    sum_exprs = {f"{name}_sum": MEAN_SOURCE_COLUMNS[name] for name in names}
    return sum_exprs | {
        f"{name}_count": f"int({MEAN_SOURCE_COLUMNS[name]} IS NOT NULL)"
        for name in names
    }


# SQL expressions for the contribution of one review or KPI row to each additive measure.
_REVIEW_MEASURE_EXPRS = _sum_count_exprs(*_REVIEW_MEANS) | {
    "fact_rows": "1",
    "employee_months": "int(employee_id IS NOT NULL)",
    "months_observed": "int(year_month IS NOT NULL)",
    "total_promotions": "int(promotion_flag IS TRUE)",
}
_KPI_MEASURE_EXPRS = _sum_count_exprs("avg_productivity")
_ADDITIVE_MEASURES = (*_REVIEW_MEASURE_EXPRS, *_KPI_MEASURE_EXPRS)


def to_partial_aggregates(rows: DataFrame) -> DataFrame:
    """Add additive measures and ``training_bucket`` to fact rows; pass aggregates through."""
    if "fact_rows" in rows.columns:
        return rows
    return _with_measures(
        _with_training_bucket(rows), _REVIEW_MEASURE_EXPRS | _KPI_MEASURE_EXPRS
    )


def row_tallies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one partial aggregate per row in the schema of ``add_up``, without a shuffle."""
    measure_exprs = (f"{name} + 0L AS {name}" for name in _ADDITIVE_MEASURES)
    return to_partial_aggregates(rows).selectExpr(*keys, *measure_exprs)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum fact rows or finer-grained partial aggregates by ``keys``, including null keys."""
    return (
        to_partial_aggregates(rows)
        .groupBy(*keys)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_MEASURES))
    )


def preaggregate_by_employee(
    reviews: DataFrame, kpis: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return partial aggregates per employee row, joined with the employee attributes.

    The fact table is never built: reviews are shuffled once and aggregated before the join.
    """
    partial_aggs = _preaggregate_reviews(reviews, kpis, by=[])
    return join_null_safe(
        partial_aggs,
        employees.select(*_EMPLOYEE_KEY, *FACT_EMPLOYEE_COLUMNS),
        _EMPLOYEE_KEY,
        "left",
    )


def preaggregate_by_period(
    reviews: DataFrame, kpis: DataFrame, employees: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by ``year_month`` or ``training_bucket``, without employee attributes.

    ``employees`` is used only to find the few duplicate ids, since they fan out fact rows.
    """
    duplicate_ids = (
        employees.groupBy(_EMPLOYEE_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_ids = (
        duplicate_ids if is_broadcastable(duplicate_ids) else store(duplicate_ids)
    )
    partial_aggs = _preaggregate_reviews(reviews, kpis, by)
    return join_salted(
        partial_aggs, duplicate_ids, _EMPLOYEE_KEY, "left", skewed_like=reviews
    ).selectExpr(
        *by, *(f"{name} * ifnull(copies, 1) AS {name}" for name in _ADDITIVE_MEASURES)
    )


def _preaggregate_reviews(
    reviews: DataFrame, kpis: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate reviews and their KPIs per employee id and ``by``; hot keys yield several rows.

    Both inputs are partitioned by employee id, so matching months and aggregating need no second
    shuffle. As in a left join, a review counts once per matching KPI row, or once if none match.
    """
    group_keys = partition_keys = _EMPLOYEE_KEY
    if not is_broadcastable(reviews):
        (reviews, kpis), partition_keys = with_join_groups(
            reviews, [kpis], _EMPLOYEE_KEY, "_group"
        )
        group_keys = ["_group", *_EMPLOYEE_KEY]
    reviews = _with_measures(_with_training_bucket(reviews), _REVIEW_MEASURE_EXPRS)
    kpis = _with_measures(kpis, _KPI_MEASURE_EXPRS | {"kpi_rows": "1"})
    window_keys = list(dict.fromkeys([*group_keys, *REVIEW_KEY]))
    reviews_and_kpis = reviews.select(
        *window_keys, "training_bucket", *_REVIEW_MEASURE_EXPRS
    ).unionByName(
        kpis.select(*window_keys, "kpi_rows", *_KPI_MEASURE_EXPRS),
        allowMissingColumns=True,
    )
    month_window = Window.partitionBy(*window_keys)
    enriched_reviews = (
        reviews_and_kpis.repartition(*partition_keys)
        .withColumns(
            {
                name: F.sum(name).over(month_window)
                for name in ("kpi_rows", *_KPI_MEASURE_EXPRS)
            }
        )
        .filter("fact_rows IS NOT NULL")
        .selectExpr(
            *group_keys,
            *by,
            *_KPI_MEASURE_EXPRS,
            *(
                f"{name} * ifnull(kpi_rows, 1) AS {name}"
                for name in _REVIEW_MEASURE_EXPRS
            ),
        )
    )
    return add_up(enriched_reviews, [*group_keys, *by]).select(
        *_EMPLOYEE_KEY, *by, *_ADDITIVE_MEASURES
    )


def _with_training_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("training_bucket", training_bucket("training_hours"))


def _with_measures(rows: DataFrame, measure_exprs: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in measure_exprs.items())
    )
