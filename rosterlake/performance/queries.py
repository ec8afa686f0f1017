"""Entry points for running performance analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dataset import Dataset
from rosterlake.performance import (
    calibration,
    drilldown,
    promotions,
    rankings,
    relations,
    trends,
)
from rosterlake.sources.workspace import save
from rosterlake.warehouse.star import with_kpis


def top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten managers whose teams have the highest mean rating."""
    data = Dataset(spark, data_dir)
    return rankings.top_managers(data.fact, data.employees)


def best_performance_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months by mean rating, within their year and overall."""
    return rankings.rank_months_by_rating(Dataset(spark, data_dir).fact)


def role_kpi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each employee's yearly KPI results against peers in the same role."""
    data = Dataset(spark, data_dir)
    return rankings.kpi_scores(data.kpis, data.roster)


def employee_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each employee's rating with moving averages and the prior-year value."""
    return trends.rating_trend(Dataset(spark, data_dir).reviews)


def overtime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive months, each with at least 20 overtime hours."""
    return trends.overtime_streaks(Dataset(spark, data_dir).reviews)


def training_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings in the three months before and after training, by training bucket."""
    return trends.training_before_after(Dataset(spark, data_dir).reviews)


def promotion_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three promotion candidates per store."""
    data = Dataset(spark, data_dir)
    return promotions.shortlist_candidates(
        with_kpis(data.reviews, data.kpis), data.roster
    )


def promotion_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-year promotion rate for each promotion score band."""
    data = Dataset(spark, data_dir)
    return promotions.score_backtest(with_kpis(data.reviews, data.kpis))


def promotion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to each promotion and the employee's mean rating before it."""
    data = Dataset(spark, data_dir)
    return promotions.intervals(data.reviews, data.roster)


def training_performance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on training hours, per department and overall."""
    return relations.regress_rating_on_training(Dataset(spark, data_dir).fact)


def age_performance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mean rating on age per job level, with one observation per employee."""
    data = Dataset(spark, data_dir)
    return relations.regress_rating_on_age(data.roster, data.reviews)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the ten workforce measures."""
    return relations.measure_correlations(Dataset(spark, data_dir).fact)


def workforce_drilldown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the dashboard cube over year, store, department and job level."""
    data = Dataset(spark, data_dir)
    cube = drilldown.workforce_cube(data.fact, data.employees)
    return save(cube, "workforce_drilldown", output_dir)


def manager_evaluation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust yearly evaluations for manager leniency so they are comparable across teams."""
    data = Dataset(spark, data_dir)
    return calibration.calibrated_evaluations(data.roster, data.reviews)
