"""Deterministic k-means for low-dimensional, standardised features.

A single Spark ML k-means run can converge to a poor local optimum, and its initialisation depends
on how the rows are partitioned. Here Spark aggregates the points into a coarse grid of bounded
size, many initialisations are tried on that grid, and only the best is refined on the full data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.errors import RosterlakeError
from rosterlake.functions.numbers import EPSILON

# Each axis has 2 * 8 + 1 cells, a third of a unit wide at zero and wider in the tails. Four
# dimensions therefore produce at most 83,521 cells.
_CELLS_PER_UNIT = 3
_MAX_CELL_INDEX = 8
_MAX_COORDINATES = 4

_NUM_STARTS = 30
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3

# Squared distances within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-8


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Fit ``k`` centres, one per row. ``points`` must be non-empty and is read on every pass."""
    if len(feature_cols) > _MAX_COORDINATES:
        raise ValueError(
            f"The grid is bounded only for up to {_MAX_COORDINATES} coordinates"
        )
    cell_indices = [
        F.expr(
            f"greatest(least(rint(asinh({name}) * {_CELLS_PER_UNIT}), {_MAX_CELL_INDEX}),"
            f" -{_MAX_CELL_INDEX})"
        )
        for name in feature_cols
    ]
    grid = (
        points.groupBy(*cell_indices)
        .agg(F.count("*"), *map(F.avg, feature_cols))
        .collect()
    )
    weights, *cell_means = np.array(sorted(grid)).T[len(cell_indices) :]

    rng = np.random.default_rng(seed)
    runs = [
        _fit_grid(np.column_stack(cell_means), weights, k, rng)
        for _ in range(_NUM_STARTS)
    ]
    centres = min(runs, key=lambda run: run[0])[1]
    sizes = np.zeros(k)
    for _ in range(_MAX_ITERATIONS):
        prev_centres = centres
        centres, sizes = _refine(points, feature_cols, centres, sizes)
        if _has_converged(prev_centres, centres):
            return centres
    raise RosterlakeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def nearest(
    feature_cols: Sequence[str], centres: np.ndarray, sizes: np.ndarray | None = None
) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and cluster ``number``.

    Ties are broken by the smallest cluster in ``sizes``, which lowers the total distance, then by
    the lowest index. Floating-point error, which varies with partitioning, does not break ties.
    """
    sizes = np.zeros(len(centres)) if sizes is None else sizes
    tie_penalties = (
        1 + _TIE_TOLERANCE * sizes.argsort(kind="stable").argsort()
    ).tolist()
    candidates = []
    for cluster_id, (centre, penalty) in enumerate(
        zip(centres.tolist(), tie_penalties)
    ):
        distance = " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(feature_cols, centre)
        )
        candidates.append(
            f"struct(({distance}) * {penalty!r}D AS distance, {cluster_id} AS number)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _refine(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Recompute cluster means and sizes, reinitialising one empty cluster at the farthest point."""
    clusters = (
        points.withColumn("nearest", nearest(feature_cols, centres, sizes))
        .groupBy("nearest.number")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.max(F.array("nearest.distance", *feature_cols)).alias("farthest"),
        )
        .collect()
    )
    new_centres = centres.copy()
    sizes = np.zeros(len(centres))
    for cluster in clusters:
        new_centres[cluster.number], sizes[cluster.number] = cluster.mean, cluster.size
    empty_clusters = set(range(len(centres))) - {cluster.number for cluster in clusters}
    distance, *farthest_point = max(cluster.farthest for cluster in clusters)
    if empty_clusters and distance > EPSILON**2:
        new_centres[min(empty_clusters)] = farthest_point
    return new_centres, sizes


def _has_converged(prev_centres: np.ndarray, centres: np.ndarray) -> bool:
    """Check whether the centre shift is small relative to the minimum distance between centres."""
    distances = np.sqrt(_squared_distances(centres, centres))
    min_distance = distances[distances > 0].min(initial=1.0)
    return np.abs(centres - prev_centres).max() <= max(
        _CONVERGENCE_TOLERANCE * min_distance, EPSILON
    )


def _fit_grid(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the sum of squared distances and the centres."""
    centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
    while len(centres) < k:
        costs = weights * _squared_distances(cells, centres).min(axis=1)
        sampled_index = (
            rng.choice(len(cells), p=costs / costs.sum()) if costs.any() else 0
        )
        centres = np.vstack([centres, cells[sampled_index]])

    for _ in range(_MAX_ITERATIONS):
        prev_centres = centres.copy()
        labels = _squared_distances(cells, centres).argmin(axis=1)
        for cluster_id in np.unique(labels):
            mask = labels == cluster_id
            centres[cluster_id] = np.average(cells[mask], axis=0, weights=weights[mask])
        if _has_converged(prev_centres, centres):
            break
    return weights @ _squared_distances(cells, centres).min(axis=1), centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
