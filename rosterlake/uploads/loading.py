"""Upload ingestion logic shared by the batch and streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterlake.sources.layouts import Layout
from rosterlake.sources.workspace import cached
from rosterlake.uploads.files import check_headers, extract_records, refused_files
from rosterlake.uploads.records import (
    check_records,
    rejected_records,
    stage_valid_records,
)


class LoadResult(NamedTuple):
    """The outputs of a load. Every input record is accounted for in one of the three."""

    staged: DataFrame
    rejected_records: DataFrame
    refused_files: DataFrame


@contextmanager
def sort_out(
    files: DataFrame, layout: Layout, as_of: date | None = None
) -> Iterator[LoadResult]:
    """Split deduplicated files of one layout into staged rows, rejected records and refused files.

    The parsed records stay cached inside the ``with`` block, so write the outputs there.
    """
    checked_files = check_headers(files)
    with cached(
        check_records(extract_records(checked_files), [layout])
    ) as checked_records:
        yield LoadResult(
            stage_valid_records(checked_records, layout, as_of),
            rejected_records(checked_records),
            refused_files(checked_files),
        )
