"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``budget``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, n)`` with ``starts[i] <= n < stops[i]``, about ``batch_size`` at a time."""
    sizes = np.maximum(stops - starts, 0)
    for batch in slice_by_budget(sizes, batch_size):
        range_indices = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
        shifts = np.repeat(
            starts[batch] - sizes_to_offsets(sizes[batch])[:-1], sizes[batch]
        )
        yield range_indices, np.arange(len(range_indices)) + shifts


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def factorize_rows(codes: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Assign a small integer code to each distinct row of the non-negative 31-bit columns."""
    for column in other_columns:
        packed = codes.astype(np.int64) << 32 | column
        codes = pa.array(packed).dictionary_encode().indices.to_numpy()
    return codes


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Build an Arrow list array from values that are already sorted by parent index."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
