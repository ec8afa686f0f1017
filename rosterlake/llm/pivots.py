"""Hamming-distance similarity search over 64-bit fingerprints, using pivot distance tables.

A pivot distance table stores each fingerprint's distance to a fixed set of reference fingerprints
(the pivots). By the triangle inequality, two fingerprints within ``d`` bits differ by at most ``d``
in every column. Pairs that exceed this bound are pruned, and the remaining candidates are verified.

A single global table would still leave a constant fraction of all pairs to check. Fingerprints are
therefore partitioned into many small shards, each with its own table. Every close pair shares at
least one shard, so sharding introduces no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import expand_ranges
from rosterlake.operators.joins import join_salted
from rosterlake.operators.keyed import union_all
from rosterlake.sources.workspace import store

PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, size=32, dtype=np.uint64)

_CELL_KEY = ["mask", "bits"]
_SHARDS_PER_FULL_CELL = 8


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 8192
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within ``max_distance`` bits.

    Each shard emits a spanning forest instead of every close pair. This preserves the connected
    components, and a dense cluster produces no more rows than it has members. ``cell_size`` bounds
    the work per shard and does not affect the components.
    """

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        roots = np.arange(len(values))
        for left, right in find_close_pairs(values.view(np.uint64), max_distance):
            _union_sets(roots, left, right)
        is_non_root = roots != np.arange(len(values))
        return pa.table({"a": values[roots[is_non_root]], "b": values[is_non_root]})

    n_replicated_rows = (max_distance + 1) * fingerprints.count()
    n_shards = max(1, math.ceil(_SHARDS_PER_FULL_CELL * n_replicated_rows / cell_size))
    return (
        _assign_cells(fingerprints, max_distance, cell_size)
        .select(
            "fingerprint",
            F.pmod(F.xxhash64(*_CELL_KEY), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(build_spanning_forest, "a BIGINT, b BIGINT")
    )


def find_close_pairs(
    values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for unsigned fingerprints within ``max_distance`` bits.

    The distance table is sorted by its first three columns, so pairs ruled out by those pivots are
    pruned as whole ranges and never materialized.
    """
    distances = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    keys = distances[:, :3].astype(np.int64) @ [1 << 16, 1 << 8, 1]
    order = np.argsort(keys)
    keys = keys[order]
    distances = distances[order]
    values = values[order]

    for first_delta, second_delta in product(
        range(-max_distance, max_distance + 1), repeat=2
    ):
        probe_keys = keys + (first_delta << 16) + (second_delta << 8)
        starts = np.searchsorted(keys, probe_keys - max_distance)
        stops = np.searchsorted(keys, probe_keys + max_distance, "right")
        for a, b in expand_ranges(np.maximum(starts, np.arange(len(keys)) + 1), stops):
            is_candidate = (
                np.abs(distances[a] - distances[b]).max(axis=1) <= max_distance
            )
            a, b = a[is_candidate], b[is_candidate]
            is_match = np.bitwise_count(values[a] ^ values[b]) <= max_distance
            yield order[a[is_match]], order[b[is_match]]


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint to several cells, keyed by a ``mask`` and the masked ``bits``.

    By the pigeonhole principle, a close pair agrees on at least one of ``max_distance + 1``
    disjoint bit sets. Oversized cells are split recursively on their unmasked bits.
    """
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assigned = [0], []
    while True:
        pending = pending.withColumn(
            "mask", F.explode(_refine_masks(masks, max_distance + 1))
        )
        pending = pending.withColumn("bits", F.expr("fingerprint & mask"))
        can_split = f"count > {cell_size} AND bit_count(~mask) > {max_distance}"
        oversized = store(
            pending.groupBy(*_CELL_KEY).count().filter(can_split).select(*_CELL_KEY)
        )
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return union_all([*assigned, pending])
        assigned.append(join_salted(pending, oversized, _CELL_KEY, "left_anti"))
        pending = store(join_salted(pending, oversized, _CELL_KEY, "left_semi"))


def _refine_masks(masks: list[int], n_parts: int) -> Column:
    """Expand a row's ``mask`` into ``n_parts`` masks, each adding a disjoint set of unset bits."""
    bits = np.int64(1) << np.arange(64)
    cases = []
    for mask in masks:
        unset_bits = bits[bits & mask == 0]
        refined = (
            f"{mask | int(unset_bits[part::n_parts].sum())}L" for part in range(n_parts)
        )
        cases.append(f"WHEN {mask}L THEN array({', '.join(refined)})")
    return F.expr(f"CASE mask {' '.join(cases)} END")


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, keeping the smallest member as the root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
