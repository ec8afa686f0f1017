"""Sales against target: drill-down, trend and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.months import to_month_index, monthly_window
from rosterlake.functions.numbers import (
    EPSILON,
    round_for_comparison,
    percentage,
    round_aggregate,
    total,
)
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.ranking import exact_median
from rosterlake.operators.summaries import fill_missing_months
from rosterlake.sources.workspace import checkpoint, save

SERIES_KEY = ("store_id", "department")

# The median absolute deviation (MAD) of a standard normal distribution.
_STANDARD_NORMAL_MAD = 0.6745

# A series of up to this many rows is cheap to process in a single task.
_SINGLE_TASK_MAX_ROWS = 500_000


def sales_totals() -> list[Column]:
    """Return sums of target and actual sales that keep their column names and default to zero."""
    return [total(name).alias(name) for name in ("sales_target", "sales_actual")]


def sales_drilldown(outcomes_df: DataFrame, store_list_df: DataFrame) -> DataFrame:
    """Roll up quarterly sales at four depths: chain (0), city (1), store (2) and department (3)."""
    quarterly_df = (
        drop_nulls(outcomes_df, "store_id", "year_month")
        .groupBy(F.trunc("year_month", "quarter").alias("quarter_start"), *SERIES_KEY)
        .agg(*sales_totals())
        .join(store_list_df.select("store_id", "city"), "store_id", "left")
    )
    levels = ["city", *SERIES_KEY]
    grouping_sets = [
        ["quarter_start", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    return (
        quarterly_df.groupingSets(grouping_sets, "quarter_start", *levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_distinct("store_id").alias("stores"),
            *sales_totals(),
        )
        .select(
            "quarter_start", "depth", *levels, "stores", "sales_target", "sales_actual"
        )
        .withColumn("achievement_pct", percentage("sales_actual", "sales_target"))
    )


def sales_trend(outcomes_df: DataFrame) -> DataFrame:
    """Compute year-to-date sales, prior-year sales and consecutive months below target.

    The result has one row per store and month, with missing months filled in.
    """
    monthly_df = group_by_non_null(outcomes_df, "store_id", "year_month").agg(
        *sales_totals()
    )
    store_window = monthly_window("store_id")
    ytd_window = Window.partitionBy("store_id", F.year("year_month")).orderBy(
        "year_month"
    )

    month_index = to_month_index("year_month")
    on_target = round_aggregate("sales_actual", 2) >= F.col("sales_target")
    streak_reset_month = F.coalesce(
        F.max(F.when(on_target, month_index)).over(store_window),
        F.min(month_index).over(store_window) - 1,
    )
    ytd_sales = F.sum("sales_actual").over(ytd_window)
    ytd_target = F.sum("sales_target").over(ytd_window)
    return fill_missing_months(monthly_df, "store_id").select(
        "store_id",
        "year_month",
        "reported",
        "sales_actual",
        "sales_target",
        ytd_sales.alias("ytd_sales"),
        percentage(ytd_sales, ytd_target).alias("ytd_achievement_pct"),
        F.lag("sales_actual", 12).over(store_window).alias("sales_year_before"),
        (month_index - streak_reset_month).alias("months_below_target"),
    )


def sales_outliers(
    outcomes_df: DataFrame,
    threshold: float = 3.5,
    min_rows: int = 6,
    one_task_rows: int = _SINGLE_TASK_MAX_ROWS,
) -> DataFrame:
    """Return rows whose sales achievement has an absolute robust z-score above ``threshold``.

    Scores are computed per series (store and department) from the exact median and MAD, which,
    unlike the mean and standard deviation, are not distorted by the outliers being detected.
    Most series need one shuffle; those above ``one_task_rows`` are distributed across many tasks.
    """
    columns = [*SERIES_KEY, "year_month", "sales_achievement_pct"]
    sales_df = drop_nulls(outcomes_df, *columns).select(*columns)
    counts_df = sales_df.groupBy(*SERIES_KEY).agg(F.count("*").alias("series_rows"))
    skewed_keys_df = checkpoint(counts_df.filter(F.col("series_rows") > one_task_rows))
    if skewed_keys_df.isEmpty():
        stats_df = _with_mad_by_window(sales_df)
    else:
        stats_df = _with_mad_by_window(
            sales_df.join(skewed_keys_df, list(SERIES_KEY), "left_anti")
        ).unionByName(
            _with_mad_by_buckets(
                save(sales_df.join(skewed_keys_df, list(SERIES_KEY)), "huge_series")
            )
        )

    deviation = F.col("sales_achievement_pct") - F.col("median_pct")
    robust_z = F.try_divide(_STANDARD_NORMAL_MAD * deviation, "median_deviation")
    return (
        stats_df.filter(
            (F.col("series_rows") >= min_rows) & (F.col("median_deviation") >= EPSILON)
        )
        .withColumn("robust_z", robust_z)
        .filter(F.abs(round_for_comparison("robust_z")) > threshold)
        .select(*columns, "median_pct", "median_deviation", "robust_z")
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col("sales_achievement_pct") - F.col("median_pct"))


def _with_mad_by_window(df: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY)
    return df.withColumns(
        {
            "series_rows": F.count("*").over(series_window),
            "median_pct": F.median("sales_achievement_pct").over(series_window),
        }
    ).withColumn(
        "median_deviation", F.median(_absolute_deviation()).over(series_window)
    )


def _with_mad_by_buckets(df: DataFrame) -> DataFrame:
    measures = {
        "median_pct": F.col("sales_achievement_pct"),
        "median_deviation": _absolute_deviation(),
    }
    for name, expr in measures.items():
        medians_df = checkpoint(
            exact_median(df.withColumn("value", expr), SERIES_KEY, "value")
        )
        df = df.join(medians_df.withColumnRenamed("median", name), list(SERIES_KEY))
    return df
