"""Analyses that combine store and employee data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.measures import means
from rosterlake.functions.numbers import percentage, round_aggregate, total
from rosterlake.functions.statistics import correlation
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import join_null_safe, join_salted, prefilter_by_keys
from rosterlake.operators.keyed import (
    group_by_non_null,
    drop_nulls,
    top_overall,
    union_all,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import checkpoint, save
from rosterlake.warehouse.star import fact_employee_monthly

STORE_MONTH_KEY = ("store_id", "year_month")
STAFF_MEASURES = (
    "performance_rating",
    "employee_satisfaction",
    "engagement_index",
    "absenteeism_days",
)
STORE_MEASURES = (
    "sales_achievement_pct",
    "customer_satisfaction",
    "nps_score",
    "waste_percentage",
)


def extreme_stores(
    outcomes_df: DataFrame, store_list_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top and bottom ``n`` listed stores by revenue, with their service measures."""
    totals_df = group_by_non_null(outcomes_df, "store_id").agg(
        round_aggregate(F.sum("sales_actual"), 2).alias("total_sales_actual"),
        F.size(F.collect_set("year_month")).cast("long").alias("months_reported"),
        *means("avg_customer_satisfaction", "avg_waste_pct"),
    )
    sales_df = drop_nulls(totals_df, "total_sales_actual")
    sales_df = store_list_df.select("store_id", "store_type").join(sales_df, "store_id")
    sort_orders = {
        "top": F.desc("total_sales_actual"),
        "bottom": F.asc("total_sales_actual"),
    }
    return union_all(
        top_overall(sales_df, [order, "store_id"], n).select(
            F.lit(side).alias("side"), "place", *sales_df.columns
        )
        for side, order in sort_orders.items()
    )


def with_staff_measures(
    stores_df: DataFrame,
    reviews_df: DataFrame,
    kpis_df: DataFrame,
    employees_df: DataFrame,
) -> DataFrame:
    """Add headcount and mean staff measures from the fact table to a small set of stores.

    Other stores' reviews are filtered out before the fact joins, unless the selected stores have
    too many employees to prefilter by key.
    """
    stores_df = save(stores_df, "stores")
    staff_df = save(employees_df.join(stores_df, "store_id", "left_semi"), "staff")
    reviews_df, kpis_df = (
        prefilter_by_keys(df, staff_df, ["employee_id"]) for df in (reviews_df, kpis_df)
    )
    measures_df = (
        fact_employee_monthly(reviews_df, kpis_df, staff_df)
        .groupBy("store_id")
        .agg(
            F.count_distinct("employee_id").alias("staff_count"),
            *means("avg_performance", "avg_satisfaction", "avg_training_hours"),
        )
    )
    return (
        stores_df.join(measures_df, "store_id", "left")
        .fillna({"staff_count": 0})
        .select(*stores_df.columns, *measures_df.columns[1:])
    )


def labor_cost(
    reviews_df: DataFrame, roster_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute each store's monthly salaries, bonuses and benefits as a percentage of its sales.

    Rows are deduplicated to avoid double-counting amounts. Costs and sales are unioned and then
    aggregated, which preserves months present in only one input without an outer join.
    """
    salaries_df = roster_df.select("employee_id", "store_id", "base_salary_annual")
    cost_terms = ("base_salary_annual / 12", "monthly_bonus", "benefits_cost")
    cost_expr = " + ".join(f"coalesce({term}, 0)" for term in cost_terms)
    payroll_df = join_salted(
        reviews_df.distinct(),
        salaries_df,
        ["employee_id"],
        "inner",
        skewed_like=reviews_df,
    )
    costs_df = payroll_df.selectExpr(*STORE_MONTH_KEY, f"{cost_expr} AS cost")
    sales_df = outcomes_df.distinct().select(*STORE_MONTH_KEY, "sales_actual")
    monthly_df = group_by_non_null(
        costs_df.unionByName(sales_df, allowMissingColumns=True), *STORE_MONTH_KEY
    ).agg(
        F.count("cost").alias("staff_months"),
        total("cost").alias("labor_cost"),
        total("sales_actual").alias("sales_actual"),
    )
    has_sales = round_aggregate("sales_actual", 2) > 0
    labor_pct = F.when(has_sales, percentage("labor_cost", "sales_actual"))
    return monthly_df.withColumn("labor_pct", labor_pct)


def correlate_staff_with_outcomes(
    fact_df: DataFrame, outcomes_df: DataFrame, max_lag_months: int = 3
) -> DataFrame:
    """Correlate stores' monthly staff averages with outcomes in the same and following months."""
    lags = list(range(max_lag_months + 1))
    lagged_staff_df = (
        _store_month_means(fact_df, STAFF_MEASURES)
        .withColumn("lag_months", F.explode(F.lit(lags)))
        .withColumn("year_month", F.add_months("year_month", "lag_months"))
    )
    measure_pairs = list(product(STAFF_MEASURES, STORE_MEASURES))
    pair_structs = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in measure_pairs)
    observations_df = (
        lagged_staff_df.join(
            _store_month_means(outcomes_df, STORE_MEASURES), list(STORE_MONTH_KEY)
        )
        .selectExpr("lag_months", f"posexplode(array({pair_structs})) AS (pair, value)")
        .select("pair", "lag_months", "value.*")
    )
    correlations_df = group_by_non_null(
        drop_nulls(observations_df, "x", "y"), "pair", "lag_months"
    ).agg(
        F.count("*").alias("pairs"),
        correlation("x", "y", ignore_noise=True).alias("correlation"),
    )
    combinations_df = create_local_dataframe(
        fact_df.sparkSession,
        [
            (pair_id, *names, lag)
            for pair_id, names in enumerate(measure_pairs)
            for lag in lags
        ],
        "pair INT, staff_measure STRING, store_measure STRING, lag_months INT",
    )
    return (
        combinations_df.join(correlations_df, ["pair", "lag_months"], "left")
        .fillna({"pairs": 0})
        .select("staff_measure", "store_measure", "lag_months", "pairs", "correlation")
    )


def transfer_networks(history_df: DataFrame) -> DataFrame:
    """Assign each store to its connected component in the graph of staff transfers."""
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    edges_df = history_df.select(
        F.lag("store_id").over(employee_window).alias("a"), F.col("store_id").alias("b")
    )
    edges_df = checkpoint(drop_nulls(edges_df, "b").groupBy("a", "b").count())

    stores_df = (
        edges_df.groupBy(F.col("b").alias("node"))
        .agg(total(F.expr("if(a <> b, count, 0)")).alias("arrivals"))
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "node AS store_id", "coalesce(component, node) AS component", "arrivals"
        )
    )
    stores_df = checkpoint(stores_df)
    networks_df = stores_df.groupBy("component").agg(
        F.min("store_id").alias("network_id"),
        F.count("*").alias("network_stores"),
        F.sum("arrivals").alias("network_moves"),
    )
    return join_null_safe(stores_df, networks_df, ["component"], "inner").drop(
        "component", "arrivals"
    )


def _store_month_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return group_by_non_null(df, *STORE_MONTH_KEY).agg(
        *(F.avg(name).alias(name) for name in measures)
    )
