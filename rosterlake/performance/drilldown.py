"""The dashboard cube: performance aggregated over every combination of four dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.measures import partial_mean_aggs, merge_partial_means

CUBE_DIMENSIONS = ("year", "store_id", "department", "job_level")
_MEANS = ("avg_performance", "avg_satisfaction", "avg_productivity")


def workforce_cube(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute row counts, exact distinct employee counts and three means per grouping set.

    Covers all 16 subsets of ``CUBE_DIMENSIONS``. ``rolled_up`` is the grouping id bitmask
    (8, 4, 2, 1), which distinguishes rolled-up dimensions from null values.

    A distinct count in a cube would shuffle every employee sixteen times. An id with a single
    employee row falls in one cell per year, so those counts are additive, provided only the first
    year is counted when years are rolled up. Only duplicate ids need the distinct count.
    """
    duplicate_flags = employees.groupBy("employee_id").agg(
        F.expr("count(*) > 1 AS repeated")
    )
    employee_window = Window.partitionBy("employee_id", *CUBE_DIMENSIONS[1:]).orderBy(
        "year"
    )
    totals = fact.groupBy("employee_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("fact_rows"), *partial_mean_aggs(*_MEANS)
    )
    cells = (
        totals.withColumn("nth_year", F.row_number().over(employee_window))
        .join(duplicate_flags.filter("repeated"), "employee_id", "left")
        .withColumn("single", F.expr("employee_id IS NOT NULL AND repeated IS NULL"))
        .groupBy(
            *CUBE_DIMENSIONS, F.expr("if(repeated, employee_id, NULL) AS repeated_id")
        )
        .agg(
            F.count_if("single").alias("singles"),
            F.expr("count_if(single AND nth_year = 1) AS new_singles"),
            *(
                F.sum(name).alias(name)
                for name in totals.columns[1 + len(CUBE_DIMENSIONS) :]
            ),
        )
    )
    additive_count = F.when(F.grouping("year") == 1, F.sum("new_singles")).otherwise(
        F.sum("singles")
    )
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("fact_rows").alias("fact_rows"),
        (additive_count + F.count_distinct("repeated_id")).alias("employees"),
        *merge_partial_means(*_MEANS),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, "fact_rows", "employees", *_MEANS)
