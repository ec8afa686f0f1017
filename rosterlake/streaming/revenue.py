"""Streaming aggregation of monthly business outcomes into yearly store revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.numbers import percentage, total
from rosterlake.operators.keyed import group_by_non_null
from rosterlake.sources.stored_tables import StoredTable
from rosterlake.staging.tables import stage_business_outcomes
from rosterlake.streaming.live_table import LiveTable

_KEY = ("store_id", "year")


class LiveStoreRevenue(LiveTable):
    """Sales against target per store and year, from a stream of ``business_outcomes``.

    Running totals are kept in streaming state. Only year partitions with changes are rewritten.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, store_list: DataFrame) -> None:
        super().__init__(spark, root)
        self._names = store_list.select("store_id", "store_name")
        self._revenue = StoredTable(spark, f"{root}/revenue", "year")

    def read(self) -> DataFrame:
        return self._revenue.read()

    def _updates(self, outcomes: DataFrame) -> DataFrame:
        totals = group_by_non_null(stage_business_outcomes(outcomes), *_KEY).agg(
            F.count("*").alias("reports"),
            F.max("year_month").alias("latest_month"),
            total("sales_target").alias("total_sales_target"),
            total("sales_actual").alias("total_sales_actual"),
        )
        achievement_pct = percentage("total_sales_actual", "total_sales_target")
        return totals.withColumn("achievement_pct", achievement_pct)

    def _create(self, empty_batch: DataFrame) -> None:
        self._revenue.create(self._named(empty_batch).schema)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._revenue.upsert(self._named(batch), _KEY, replacing=batch)

    def _named(self, totals: DataFrame) -> DataFrame:
        measure_columns = [name for name in totals.columns if name not in _KEY]
        return totals.join(self._names, "store_id", "left").select(
            *_KEY, "store_name", *measure_columns
        )
