"""Streaming ingestion of uploaded files into staging tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.concurrency import run_concurrently
from rosterlake.sources.layouts import MONTHLY_PERFORMANCE, Layout
from rosterlake.sources.stored_tables import AppendTable
from rosterlake.streaming.live_table import LiveTable
from rosterlake.uploads.files import deduplicate_files
from rosterlake.uploads.loading import sort_out


class LiveUploads(LiveTable):
    """Staged records for one layout, loading each file in an ``upload_files`` stream exactly once.

    Invalid records and files are quarantined in separate tables, so they do not fail the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = MONTHLY_PERFORMANCE,
        as_of: date | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._sort_out = partial(sort_out, layout=layout, as_of=as_of)
        self._layout = layout
        self.staged = AppendTable(spark, f"{root}/staged")
        self.rejected_records = AppendTable(spark, f"{root}/rejected_records")
        self.refused_files = AppendTable(spark, f"{root}/refused_files")
        self._tables = (self.staged, self.rejected_records, self.refused_files)

    def read(self) -> DataFrame:
        return self.staged.read()

    def _updates(self, uploads: DataFrame) -> DataFrame:
        return deduplicate_files(uploads, self._layout.name)

    def _create(self, empty_batch: DataFrame) -> None:
        with self._sort_out(empty_batch) as load_result:
            for table, df in zip(self._tables, load_result):
                table.create(df.schema)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with self._sort_out(batch) as load_result:
            outputs = zip(self._tables, load_result)
            append_tasks = [
                partial(table.append, df, batch_id) for table, df in outputs
            ]
            run_concurrently(self.spark, append_tasks)
