"""Manager and month rankings, and employee KPI scores relative to peers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.measures import means
from rosterlake.functions.months import monthly_window
from rosterlake.functions.numbers import EPSILON, round_for_comparison, snap_to_zero
from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.keyed import group_by_non_null, drop_nulls, top_overall
from rosterlake.sources.workspace import checkpoint
from rosterlake.warehouse.views import team_summary

KPI_SLOTS = (1, 2, 3)


def top_managers(fact: DataFrame, employees: DataFrame, limit: int = 10) -> DataFrame:
    """Return the managers whose teams have the highest mean rating, regardless of team size."""
    teams = drop_nulls(
        team_summary(fact, employees, *means("avg_performance")), "avg_performance"
    )
    top_teams = top_overall(
        teams, [round_for_comparison("avg_performance").desc(), "manager_id"], limit
    )
    return top_teams.select("place", *teams.columns)


def rank_months_by_rating(fact: DataFrame) -> DataFrame:
    """Rank months by mean rating, within each year and overall, and add the prior-year mean."""
    monthly_ratings = (
        group_by_non_null(drop_nulls(fact, "performance_rating"), "year_month")
        .agg(F.count("*").alias("ratings"), F.sum("performance_rating").alias("points"))
        .withColumn("avg_performance", F.expr("points / ratings"))
    )
    # The data is already aggregated to one row per calendar month, so these windows are small.
    year_window = Window.partitionBy(F.year("year_month"))
    prior_year_window = monthly_window().rangeBetween(-12, -12)
    rank_order = round_for_comparison("avg_performance").desc()
    return monthly_ratings.select(
        "year_month",
        "ratings",
        "avg_performance",
        (F.sum("points").over(year_window) / F.sum("ratings").over(year_window)).alias(
            "year_avg"
        ),
        F.rank().over(year_window.orderBy(rank_order)).alias("rank_in_year"),
        F.rank().over(Window.orderBy(rank_order)).alias("overall_rank"),
        F.max("avg_performance").over(prior_year_window).alias("avg_year_before"),
    )


def kpi_scores(kpis: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the z-score of each employee's yearly mean per named KPI, within their job role.

    KPIs have different units and can appear in any slot, so only the z-scores are comparable.
    """
    stack_args = ", ".join(f"kpi_{slot}_name, kpi_{slot}_value" for slot in KPI_SLOTS)
    unpivoted = kpis.selectExpr(
        "employee_id",
        "year",
        f"stack({len(KPI_SLOTS)}, {stack_args}) AS (kpi_name, value)",
    )
    yearly_kpis = checkpoint(
        group_by_non_null(
            drop_nulls(unpivoted, "value"), "employee_id", "year", "kpi_name"
        )
        .agg(F.count("*").alias("readings"), F.avg("value").alias("avg_value"))
        .join(
            drop_nulls(roster, "job_role").select("employee_id", "job_role"),
            "employee_id",
        )
    )

    # One role can cover much of the workforce, so aggregate and join to avoid a skewed window.
    peer_keys = ["job_role", "year", "kpi_name"]
    peer_stats = yearly_kpis.groupBy(*peer_keys).agg(
        F.count("*").alias("peers"),
        F.avg("avg_value").alias("peer_avg"),
        F.stddev_samp("avg_value").alias("deviation"),
    )
    z_score = snap_to_zero(F.expr("try_divide(avg_value - peer_avg, deviation)"))
    return join_null_safe(yearly_kpis, peer_stats, peer_keys, "inner").select(
        "employee_id",
        "year",
        "kpi_name",
        "job_role",
        "readings",
        "avg_value",
        "peers",
        "peer_avg",
        F.when(F.col("deviation") >= EPSILON, z_score).alias("z_score"),
    )
