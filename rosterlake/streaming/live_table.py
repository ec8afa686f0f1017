"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import cached


class LiveTable(ABC):
    """A table maintained by a streaming query, with its data and checkpoint under ``root``.

    Spark replays the uncommitted micro-batch after a restart, so ``_apply`` must be
    idempotent.
    """

    output_mode = "append"
    caches_batches = True

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``.

        ``partitions`` overrides ``spark.sql.shuffle.partitions`` for this query. The state store
        keeps the partition count of the first run and commits every partition in every batch.
        """
        updates = self._updates(*streams)
        self._create(create_local_dataframe(self.spark, [], updates.schema.toDDL()))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            updates.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._receive)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with temporary_settings(updates.sparkSession, shuffle_conf):
            return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(*streams, partitions=partitions).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""

    @abstractmethod
    def _updates(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw input streams into a streaming DataFrame of updates."""

    @abstractmethod
    def _create(self, empty_batch: DataFrame) -> None:
        """Create the stored tables if they do not exist."""

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``_updates`` to the stored tables."""

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        if not self.caches_batches:
            self._apply(batch, batch_id)
            return
        # count() evaluates every partition, which stateful operators need in order to commit, and
        # gives the optimizer accurate size statistics for planning joins.
        with cached(batch):
            if batch.count():
                self._apply(batch, batch_id)
