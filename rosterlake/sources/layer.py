"""Storage layer that publishes tables as Parquet and CSV and tracks their completion status."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.errors import IncompleteTableError, MissingTableError
from rosterlake.sources.csv_files import read_csv, write_csv
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.parquet_files import write_parquet
from rosterlake.sources.workspace import cached

logger = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

# Tables up to this size on disk are sorted in one task, avoiding a sampling job and a shuffle.
_SINGLE_TASK_MAX_BYTES = 1024 * 1024

# Uncompressed CSV is about ten times the size of Parquet, so it is gzipped when the Parquet exceeds
# this size. The setting overrides this with one codec for all tables, such as "none".
PLAIN_CSV_BYTES = 16 * 1024 * 1024
CSV_COMPRESSION_SETTING = "spark.rosterlake.csv.compression"

# Published Parquet uses Zstandard, which is smaller than Snappy, unless the session sets a codec.
PARQUET_COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"


class Layer:
    """Tables stored as ``<name>.parquet`` and ``<name>.csv`` under one root.

    ``_status/<name>.json`` marks a table as incomplete before any of its files change, and as
    complete once both formats are written. This prevents ``read`` from returning partial output
    from an interrupted run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)

    def path(self, name: str, file_format: str = "parquet") -> str:
        return self._folder.path(f"{name}.{file_format}")

    def has(self, name: str) -> bool:
        """Return whether a write of this table was ever started in this layer."""
        return self._folder.has(_status_file(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table was published to this layer and its last write completed."""
        return bool((self._status(name) or {}).get("complete"))

    def publish(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[Column] = (),
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite a table in both formats.

        ``df`` is computed and sorted once: the CSV is written from the Parquet output or from
        the cached sort result. Reading the files in name order yields rows sorted by ``order``.
        ``built_from`` records the input lineage checked by ``is_current``.
        """
        compression = self.spark.conf.get(PARQUET_COMPRESSION_SETTING, "zstd")
        self.mark_unfinished(name)
        if order:
            with cached(df.orderBy(*order)) as sorted_df:
                stored_df = write_parquet(sorted_df, self.path(name), compression)
                self._write_csv(name, sorted_df)
        else:
            stored_df = write_parquet(df, self.path(name), compression)
            self._write_csv(name, stored_df)
        status = {
            "complete": True,
            "built_from": built_from,
            "schema": stored_df.schema.jsonValue(),
        }
        self._folder.write_json(_status_file(name), status)
        logger.info("Wrote %s", self._folder.path(name))

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Apply ``transform`` to a table in place, leaving no extra copy of the old or new data.

        The new rows are written to a temporary path first. If the overwrite is interrupted, the
        next call recovers the table from that path before continuing. The existing lineage is
        preserved unless ``built_from`` replaces it.
        """
        temp_path, recovery_file = self._rewrite_files(name)
        pending_rewrite = self._folder.read_json(recovery_file)
        if pending_rewrite and not self.is_complete(name):
            self.publish(name, self.spark.read.parquet(temp_path), **pending_rewrite)

        self._folder.write_json(recovery_file, {})
        transformed_df = write_parquet(transform(self.read(name)), temp_path)
        lineage = {
            "built_from": built_from or (self._status(name) or {}).get("built_from")
        }
        self._folder.write_json(recovery_file, lineage)
        self.publish(name, transformed_df, **lineage)
        self.clear_rewrite(name)

    def clear_rewrite(self, name: str) -> None:
        """Clear any temporary data and recovery metadata left by a ``rewrite`` of the table."""
        temp_path, recovery_file = self._rewrite_files(name)
        if self._folder.has(recovery_file):
            self._folder.write_json(recovery_file, {})
            write_parquet(self.spark.range(0), temp_path)

    def mark_unfinished(self, name: str) -> None:
        """Block reads of a table and force the next refresh to rebuild it, even when resuming."""
        self._folder.write_json(_status_file(name), {"complete": False})

    def is_current(self, name: str, built_from: Mapping[str, str]) -> bool:
        """Return whether the table is complete in both formats and matches ``built_from``."""
        status = self._status(name) or {}
        return status.get("built_from") == built_from and all(
            self._folder.has(f"{name}.{file_format}") for file_format in FORMATS
        )

    def read(
        self, name: str, file_format: str = "parquet", order: Sequence[Column] = ()
    ) -> DataFrame:
        """Read a table. Externally written Parquet without a status file is also accepted.

        Raises:
            MissingTableError: The table does not exist.
            IncompleteTableError: The table's last write did not finish.
        """
        status = self._status_if_readable(name)
        reader = self.spark.read
        if status:
            reader = reader.schema(StructType.fromJson(status["schema"]))
        df = reader.parquet(self.path(name))
        if file_format == "csv":
            df = read_csv(self.spark, self.path(name, "csv"), df.schema)
        return self._sorted(name, df, order)

    def _write_csv(self, name: str, df: DataFrame) -> None:
        is_large = Folder(self.spark, self.path(name)).size() > PLAIN_CSV_BYTES
        compression = self.spark.conf.get(
            CSV_COMPRESSION_SETTING, "gzip" if is_large else "none"
        )
        write_csv(df, self.path(name, "csv"), compression)

    def _rewrite_files(self, name: str) -> tuple[str, str]:
        return self._folder.path(f"_rewrites/{name}.parquet"), f"_rewrites/{name}.json"

    def _sorted(self, name: str, df: DataFrame, order: Sequence[Column]) -> DataFrame:
        if not order:
            return df
        if Folder(self.spark, self.path(name)).size() <= _SINGLE_TASK_MAX_BYTES:
            return df.coalesce(1).sortWithinPartitions(*order)
        return df.orderBy(*order)

    def _status(self, name: str) -> dict[str, Any] | None:
        return self._folder.read_json(_status_file(name))

    def _status_if_readable(self, name: str) -> dict[str, Any] | None:
        status = self._status(name)
        if status is not None and not status.get("complete"):
            raise IncompleteTableError(
                f"{self.path(name)} is half written; run the refresh again"
            )
        if not self._folder.has(f"{name}.parquet"):
            raise MissingTableError(f"The table {name} is missing: {self.path(name)}")
        return status


def _status_file(name: str) -> str:
    return f"_status/{name}.json"
