"""Benchmark each store against nearby stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_salted
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.others import with_leave_one_out_sums
from rosterlake.operators.proximity import totals_within_radius
from rosterlake.sources.workspace import store

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def nearby_benchmark(
    store_list_df: DataFrame, outcomes_df: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Divide each store's mean monthly sales by the mean of the other stores within the radius.

    Stores without valid coordinates are excluded.
    """
    sales_df = group_by_non_null(
        drop_nulls(outcomes_df, "year_month", "sales_actual"), "store_id"
    ).agg(
        (F.sum("sales_actual") / F.size(F.collect_set("year_month"))).alias(
            "monthly_sales"
        )
    )
    stores_df = store(
        store_list_df.select("store_id", "city_latitude", "city_longitude")
        .toDF("store_id", "latitude", "longitude")
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .join(sales_df, "store_id", "left")
    )

    measures = {
        "stores": F.lit(1),
        "sellers": F.isnotnull("monthly_sales").cast("int"),
        "sales": F.coalesce("monthly_sales", F.lit(0.0)),
    }
    stores_df = stores_df.withColumns(measures)
    colocated_df = with_leave_one_out_sums(
        stores_df, _COORDINATE_COLUMNS, "store_id", list(measures)
    )
    nearby_df = store(totals_within_radius(stores_df, radius_km, list(measures)))
    return (
        join_salted(
            colocated_df.drop(*measures),
            nearby_df,
            _COORDINATE_COLUMNS,
            "left",
            skewed_like=stores_df,
        )
        .withColumns(
            {name: F.expr(f"other_{name} + ifnull({name}, 0)") for name in measures}
        )
        .select(
            "store_id",
            "monthly_sales",
            F.col("stores").alias("neighbours"),
            F.try_divide("sales", "sellers").alias("neighbour_avg_sales"),
        )
        .withColumn("sales_index", F.try_divide("monthly_sales", "neighbour_avg_sales"))
    )
