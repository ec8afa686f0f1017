"""Bloom filter over 64-bit hashes, used to drop non-matching keys before a shuffle.

The filter has no false negatives and scales with the key count from 8 MB to 64 MB. Beyond that,
its false positive rate rises, which costs time and disk space but does not affect results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key sets three bits in one 64-bit cell. Each segment of cells is built by a single task.
_LEAST_CELLS, _MOST_CELLS = 1 << 20, 1 << 23
_KEYS_PER_CELL = 8
_SEGMENT_CELLS = 256


@dataclass(frozen=True)
class KeyFilter:
    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a Bloom filter from the ``key`` column."""
        required_cells = 1 << (df.count() // _KEYS_PER_CELL).bit_length()
        n_cells = min(max(required_cells, _LEAST_CELLS), _MOST_CELLS)
        segment_id = F.expr(f"(key & {n_cells - 1}) div {_SEGMENT_CELLS}")
        keys = df.select("key").repartition(segment_id)
        segments = keys.mapInArrow(
            partial(_build_filter_segments, n_cells=n_cells),
            "segment BIGINT, bits BINARY",
        )
        cells = np.zeros(n_cells, np.int64)
        for segment, bits in segments.collect():
            cells.reshape(-1, _SEGMENT_CELLS)[segment] |= np.frombuffer(bits, np.int64)
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = _bits(keys)
        return self.cells.take(keys & len(self.cells) - 1) & masks == masks


def _bits(keys: np.ndarray) -> np.ndarray:
    return 1 << (keys >> 40 & 63) | 1 << (keys >> 46 & 63) | 1 << (keys >> 52 & 63)


def _build_filter_segments(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    cells = np.zeros(n_cells, np.int64)
    for batch in batches:
        keys = batch["key"].to_numpy()
        np.bitwise_or.at(cells, keys & n_cells - 1, _bits(keys))
    segments = cells.reshape(-1, _SEGMENT_CELLS)
    nonempty_ids = np.flatnonzero(segments.any(axis=1))
    bits = pa.array(
        [segments[segment].tobytes() for segment in nonempty_ids], pa.binary()
    )
    yield pa.record_batch({"segment": nonempty_ids, "bits": bits})
