"""Detect record boundaries in WARC files so that splits can be read in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as
a nested archive. Each task therefore only lists candidates: the offsets of the magic bytes, and
where a record starting at each would end (its successor). The real records are those reachable
along the successor chain from offset 0. Pointer jumping traverses that chain in a logarithmic
number of steps, using arrays within a split and joins on about one row per split across splits.
"""

import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import warc_records
from rosterlake.llm.arrays import find_sorted
from rosterlake.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    CorruptArchiveError,
    Record,
)
from rosterlake.sources.filesystem import list_files
from rosterlake.sources.workspace import store

_TASK_BYTES = 128 << 20
_RECORD_KEY = ["path", "offset"]
_CANDIDATES_SCHEMA = (
    "offsets ARRAY<BIGINT>, successors ARRAY<BIGINT>, exits ARRAY<BIGINT>"
)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path for use within a task."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Return the splits where a real record starts, with their candidates and ``entry`` offset."""
    files = list_files(spark, path).filter("length > 0")
    max_size, total_size = files.selectExpr(
        "ifnull(max(length), 1)", "ifnull(sum(length), 1)"
    ).first()
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / split_bytes)
    )
    num_partitions = max(parallelism, math.ceil(total_size / _TASK_BYTES))
    splits = files.selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    ).selectExpr("*", f"least(start + {split_bytes}, length) AS stop")
    schema = (
        f"path STRING, length BIGINT, start BIGINT, stop BIGINT, {_CANDIDATES_SCHEMA}"
    )
    splits = store(
        splits.repartition(num_partitions).mapInArrow(_list_candidates, schema)
    )

    entry_offsets = _find_entry_offsets(
        splits, rounds=((max_size - 1) // split_bytes).bit_length()
    )
    entries = entry_offsets.selectExpr(
        "path", f"offset - offset % {split_bytes} AS start", "offset AS entry"
    )
    return splits.join(entries, ["path", "start"]).repartition(num_partitions)


def iter_split_records(split: dict) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for each reachable record in one row of ``plan_splits``.

    Raises:
        CorruptArchiveError: The successor chain points to bytes that are not a valid record.
    """
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = offsets == split["entry"]
    jumps = _find_successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        reachable[jumps[reachable]] = True
        jumps = jumps[jumps]

    offset = successors[reachable].max(initial=split["entry"])
    try:
        if offset < split["stop"]:
            raise CorruptArchiveError("no whole record starts here")
        with _open(split["path"]) as stream:
            compressed = _is_compressed(stream)
            for offset in offsets[reachable].tolist():
                yield offset, warc_records.read(stream, offset, compressed)
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{split['path']}, byte {offset}: {error}") from None


def _find_entry_offsets(splits: DataFrame, rounds: int) -> DataFrame:
    """Find the offsets where the successor chain from the start of each file enters a split."""
    reachable = splits.filter("start = 0").selectExpr("path", "start AS offset")
    edges = splits.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    targets = reachable.union(edges.select("path", "target")).distinct()
    edges = edges.join(targets, _RECORD_KEY, "left_semi")
    for _ in range(rounds):
        edges = store(edges)
        reachable = store(
            reachable.union(reachable.join(edges, _RECORD_KEY).select("path", "target"))
        )
        first_hops = edges.selectExpr("path", "offset AS origin", "target AS offset")
        edges = first_hops.join(edges, _RECORD_KEY).selectExpr(
            "path", "origin AS offset", "target"
        )
    return reachable


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidates, their successors, and where each chain breaks or exits."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        offsets, successors = (
            np.array(list(_iter_candidate_links(split)), np.int64).reshape(-1, 2).T
        )
        jumps = _find_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            jumps = jumps[jumps]
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[jumps],
        }
        yield pa.RecordBatch.from_pylist([split | candidates])


def _iter_candidate_links(split: dict) -> Iterator[tuple[int, int]]:
    with _open(split["path"]) as stream:
        compressed = _is_compressed(stream)
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        stream.seek(split["start"])
        content = stream.read(split["stop"] - split["start"] + len(magic) - 1)
        for match in re.finditer(re.escape(magic), content):
            offset = split["start"] + match.start()
            if end := warc_records.find_record_end(
                stream, offset, split["length"], compressed
            ):
                yield offset, end


def _find_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own if the split has no such candidate."""
    successor_indices = find_sorted(offsets, successors)
    return np.where(successor_indices < 0, np.arange(len(offsets)), successor_indices)


def _open(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def _is_compressed(stream: BinaryIO) -> bool:
    return stream.raw.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
