"""Scalability tests: column pruning, no Python UDFs in query plans, and data skew handling."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.dataset import Dataset
from rosterlake.errors import RosterlakeError
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import join_null_safe
from rosterlake.plans.catalog import ANALYTICS_TABLES, FACT_TABLE
from rosterlake.registry import discover_batch_queries
from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import get_shared_folder
from rosterlake.stores.sales import sales_outliers
from rosterlake.warehouse import star, views
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    rows,
    staged,
    write_tables,
)

# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ANALYTICS_TABLES)
def test_warehouse_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample, name
):
    dataset = Dataset(spark, sample)
    table = ANALYTICS_TABLES[name]
    df = table.build(
        *(dataset.fact if n == FACT_TABLE else dataset.staged(n) for n in table.inputs)
    )
    for forbidden in (
        "Python",
        "InPandas",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in get_executed_plan(df)


def test_view_prunes_unused_columns(spark, sample):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            views.performance_by_month(Dataset(spark, sample).fact)
        )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "employee_id:string,year_month:string,performance_rating:double",
        "employee_id:string,year_month:string",
        "employee_id:string",
    }


def test_deduplication_applies_partial_window_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(Dataset(spark, sample).roster)
    )


@pytest.mark.parametrize("hot_id", ["agency", None])
def test_fact_distributes_skewed_key_across_partitions(spark, hot_id):
    ids = [hot_id] * 500 + [f"E{i}" for i in range(1000)]
    months = [f"{year}-{month}" for year in (2023, 2024) for month in range(1, 13)]
    reviews = [
        {"employee_id": emp_id, "year_month": month}
        for emp_id in ids
        for month in months
    ]
    employees = [{"employee_id": emp_id, "age": 30} for emp_id in set(ids)]
    with temporary_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        fact_df = star.fact_employee_monthly(
            staged(spark, "monthly_performance", reviews),
            staged(spark, "role_kpis", reviews[-1:]),
            staged(spark, "employees", employees),
        )
        assert max_partition_share(fact_df) < 0.1
        assert (
            tuple(fact_df.agg(F.count("*"), F.count("age")).first())
            == (len(reviews),) * 2
        )


@pytest.fixture(scope="module")
def one_busy_month(tmp_path_factory):
    """Write a skewed single-month dataset where one employee ID has a third of the reviews."""
    ids = ["agency"] * 6000 + [f"E{i}" for i in range(12_000)]
    reviews = [(emp_id, "2024-1", i % 500 / 100) for i, emp_id in enumerate(ids)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        monthly_performance=rows("employee_id year_month performance_rating", *reviews),
        role_kpis=rows("employee_id year_month productivity_index", *reviews[5999:]),
        employees=rows("employee_id age", *((emp_id, 30) for emp_id in ids[5999:])),
    )


def test_both_fact_joins_handle_skew_within_single_month(spark, one_busy_month):
    dataset = Dataset(spark, one_busy_month)
    with temporary_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert max_partition_share(star.with_kpis(dataset.reviews, dataset.kpis)) < 0.1
        assert max_partition_share(dataset.fact) < 0.1
        assert (
            dataset.fact.count()
            == dataset.fact.dropna(subset=["age", "productivity_index"]).count()
        )
        view = ANALYTICS_TABLES["v_age_vs_performance"]
        assert_same_rows(view.build_alone(dataset.staged), view.build(dataset.fact))


def test_connected_components_handles_skew_from_high_degree_node(spark):
    nodes_df = spark.range(20_000)
    hub_id = nodes_df.orderBy(F.xxhash64(F.lit(0), "id")).first()["id"]
    hub_edges_df = nodes_df.selectExpr(f"{hub_id}L AS a", "id AS b")
    chain_edges_df = spark.range(19_999, 20_003).selectExpr("id AS a", "id + 1 AS b")
    with temporary_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        components_df = connected_components(hub_edges_df.union(chain_edges_df))
        assert max_partition_share(components_df) < 0.1
        assert [
            row["count"] for row in components_df.groupBy("component").count().collect()
        ] == [20_004]


def test_join_to_group_totals_uses_aqe_skew_join(spark):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with temporary_settings(spark, LARGE_SCALE_CONF | skew_conf):
        joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"], "inner")
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_outliers_match_reference_when_series_exceeds_task_row_limit(spark, sample):
    outliers_df = sales_outliers(Dataset(spark, sample).outcomes, one_task_rows=35)
    assert_same_rows(outliers_df, run_reference_sql(sample, "store_sales_outliers"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RosterlakeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"
