"""Entry points for running store analytics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dataset import Dataset
from rosterlake.history.job_history import job_history
from rosterlake.stores import neighbours, sales, staffing


def top_and_bottom_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service and staff measures for the top five and bottom five stores by sales."""
    dataset = Dataset(spark, data_dir)
    ranked_df = staffing.extreme_stores(dataset.outcomes, dataset.store_list)
    return staffing.with_staff_measures(
        ranked_df, dataset.reviews, dataset.kpis, dataset.employees
    )


def store_sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly sales against target at chain, city, store and department level."""
    dataset = Dataset(spark, data_dir)
    return sales.sales_drilldown(dataset.outcomes, dataset.store_list)


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's year-to-date and prior-year sales and consecutive months below target."""
    return sales.sales_trend(Dataset(spark, data_dir).outcomes)


def store_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each department's sales achievement, such as data entry errors."""
    return sales.sales_outliers(Dataset(spark, data_dir).outcomes)


def store_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly cost of salaries, bonuses and benefits with its sales."""
    dataset = Dataset(spark, data_dir)
    return staffing.labor_cost(dataset.reviews, dataset.roster, dataset.outcomes)


def staff_vs_store_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate staff measures with store outcomes at lags of up to three months."""
    dataset = Dataset(spark, data_dir)
    return staffing.correlate_staff_with_outcomes(dataset.fact, dataset.outcomes)


def store_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into networks connected by staff transfers."""
    return staffing.transfer_networks(job_history(Dataset(spark, data_dir).changes))


def nearby_store_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly sales with those of the other stores within 50 km."""
    dataset = Dataset(spark, data_dir)
    return neighbours.nearby_benchmark(dataset.store_list, dataset.outcomes)
