"""Catalog of the fifteen analytics tables, with their inputs and sort orders."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.warehouse import star, tallies, views

FACT_TABLE = "fact_employee_monthly"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table in the analytics layer.

    Attributes:
        name: The published table name.
        build: Builds the DataFrame from ``inputs``, passed in order.
        inputs: Names of staged tables or the fact table. The first is the one being summarised.
        sorted_by: Column names, with a leading minus for descending. Nulls sort last.
        period: The grouping column of a fact table view that needs no employee attributes.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    sorted_by: tuple[str, ...] = ()
    period: str | None = None

    @property
    def exports(self) -> list[str]:
        """The staged tables this table depends on, directly or through the fact table."""
        upstream = (
            ANALYTICS_TABLES[FACT_TABLE].inputs if name == FACT_TABLE else [name]
            for name in self.inputs
        )
        return list(dict.fromkeys(chain.from_iterable(upstream)))

    def build_alone(self, read_staged: Callable[[str], DataFrame]) -> DataFrame:
        """Build directly from staged tables, using pre-aggregates in place of the fact table."""
        if self.inputs[0] != FACT_TABLE:
            return self.build(*map(read_staged, self.inputs))
        sources = map(read_staged, ANALYTICS_TABLES[FACT_TABLE].inputs)
        if self.period:
            return self.build(
                tallies.preaggregate_by_period(*sources, by=[self.period])
            )
        return self.build(
            tallies.preaggregate_by_employee(*sources),
            *map(read_staged, self.inputs[1:])
        )

    @property
    def order(self) -> list[Column]:
        return [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.sorted_by
        ]


_TABLES = (
    TableSpec(
        FACT_TABLE,
        star.fact_employee_monthly,
        ("monthly_performance", "role_kpis", "employees"),
    ),
    TableSpec("dim_employee", star.dim_employee, ("employees",)),
    TableSpec("dim_store", star.dim_store, ("stores",)),
    TableSpec("dim_manager", star.dim_manager, ("employees",)),
    TableSpec("dim_date", star.dim_date, ("monthly_performance",), ("year_month",)),
    TableSpec(
        "v_turnover_by_department",
        views.turnover_by_department,
        ("employees",),
        ("-turnover_rate_pct", "department"),
    ),
    TableSpec(
        "v_salary_by_job_level",
        views.salary_by_job_level,
        ("employees",),
        ("job_level", "-avg_salary", "department"),
    ),
    TableSpec(
        "v_performance_by_month",
        views.performance_by_month,
        (FACT_TABLE,),
        ("year_month",),
        period="year_month",
    ),
    TableSpec(
        "v_manager_team_performance",
        views.manager_team_performance,
        (FACT_TABLE, "employees"),
        ("-avg_performance", "manager_id"),
    ),
    TableSpec(
        "v_training_vs_performance",
        views.training_vs_performance,
        (FACT_TABLE,),
        ("training_bucket",),
        period="training_bucket",
    ),
    TableSpec(
        "v_store_revenue",
        views.store_revenue,
        ("business_outcomes", "stores"),
        ("-total_sales_actual", "store_id"),
    ),
    TableSpec(
        "v_satisfaction_by_department",
        views.satisfaction_by_department,
        (FACT_TABLE,),
        ("-avg_satisfaction", "department"),
    ),
    TableSpec(
        "v_productivity_by_role",
        views.productivity_by_role,
        (FACT_TABLE,),
        ("-avg_productivity", "job_role"),
    ),
    TableSpec(
        "v_promotion_candidates",
        views.promotion_candidates,
        (FACT_TABLE, "employees"),
        ("-promotion_score", "employee_id"),
    ),
    TableSpec(
        "v_age_vs_performance", views.age_vs_performance, (FACT_TABLE,), ("age_band",)
    ),
)

ANALYTICS_TABLES = {table.name: table for table in _TABLES}
VIEW_NAMES = tuple(name for name in ANALYTICS_TABLES if name.startswith("v_"))
STAR_NAMES = tuple(name for name in ANALYTICS_TABLES if name not in VIEW_NAMES)
