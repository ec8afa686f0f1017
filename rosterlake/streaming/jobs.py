"""Registry of streaming jobs by name, with their input feeds and static lookup tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from rosterlake.dataset import Dataset
from rosterlake.sources.parquet_files import read_parquet_stream
from rosterlake.streaming.fact import LiveFact
from rosterlake.streaming.live_table import LiveTable
from rosterlake.streaming.revenue import LiveStoreRevenue
from rosterlake.streaming.reviews import LiveMonthlyRatings, LivePromotionScores
from rosterlake.streaming.staff import LiveHeadcount, LiveWeeklyMovements
from rosterlake.streaming.uploads import LiveUploads


class StreamJob(NamedTuple):
    """A streaming job. ``open`` builds its live table at a path, using a dataset for lookups."""

    feeds: tuple[str, ...]
    open: Callable[[Dataset, str], LiveTable]

    def follow(
        self,
        table: LiveTable,
        landing_dir: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``<landing_dir>/<feed>`` into the table."""
        streams = (
            read_parquet_stream(
                table.spark, f"{landing_dir}/{feed}", feed, files_per_batch
            )
            for feed in self.feeds
        )
        return table.start(*streams, every=every)


STREAM_JOBS = {
    "performance_uploads": StreamJob(
        ("upload_files",), lambda dataset, root: LiveUploads(dataset.spark, root)
    ),
    "fact_employee_monthly": StreamJob(
        ("monthly_performance", "role_kpis"),
        lambda dataset, root: LiveFact(dataset.spark, root, dataset.employees),
    ),
    "corrected_ratings_by_month": StreamJob(
        ("performance_corrections",),
        lambda dataset, root: LiveMonthlyRatings(dataset.spark, root, dataset.reviews),
    ),
    "yearly_store_revenue": StreamJob(
        ("business_outcomes",),
        lambda dataset, root: LiveStoreRevenue(dataset.spark, root, dataset.store_list),
    ),
    "promotion_candidates": StreamJob(
        ("monthly_performance",),
        lambda dataset, root: LivePromotionScores(
            dataset.spark, root, dataset.kpis, dataset.employees
        ),
    ),
    "store_headcount": StreamJob(
        ("employee_changes",), lambda dataset, root: LiveHeadcount(dataset.spark, root)
    ),
    "weekly_staff_movements": StreamJob(
        ("employee_changes",),
        lambda dataset, root: LiveWeeklyMovements(dataset.spark, root),
    ),
}
