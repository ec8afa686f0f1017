"""Single-pass, numerically stable means and covariance matrices over many columns."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares and correlation over a set of rows.

    ``scatter`` holds the sums of products of deviations from the means. Adding two instances
    returns the moments of their combined rows.
    """

    count: int
    means: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_no_rows(cls, num_cols: int) -> "Moments":
        infinities = np.full(num_cols, np.inf)
        return cls(
            0,
            np.zeros(num_cols),
            infinities,
            -infinities,
            np.zeros((num_cols, num_cols)),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Exact, unlike a variance check."""
        return self.least < self.greatest

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.means - self.means
        return Moments(
            count,
            self.means + delta * (other.count / count),
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        if not (self.varies[i] and self.varies[j]):
            return None
        return self.scatter[i, j] / np.sqrt(self.scatter[i, i] * self.scatter[j, j])


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[Hashable, Moments]:
    """Compute the moments of non-null columns per group. The number of groups must be bounded.

    Each matrix row is aggregated as a separate group. Computing the whole matrix in one aggregate
    would disable Spark's code generation for it and run ten times slower.
    """
    double_casts = ", ".join(f"double({name})" for name in columns)
    matrix_rows = (
        df.select(group_key.alias("_group"), *columns)
        .selectExpr("*", f"posexplode(array({double_casts})) AS (_position, _value)")
        .groupBy("_group", "_position")
        .agg(
            F.count("*"),
            F.avg("_value"),
            F.min("_value"),
            F.max("_value"),
            F.expr(
                f"array({', '.join(f'covar_pop(_value, {name})' for name in columns)})"
            ),
        )
        .collect()
    )
    stats_by_group = defaultdict(list)
    for key, _, *stats in sorted(matrix_rows):
        stats_by_group[key].append(stats)

    moments_by_group = {}
    for key, stats in stats_by_group.items():
        counts, means, minima, maxima, covariances = map(np.array, zip(*stats))
        moments_by_group[key] = Moments(
            int(counts[0]), means, minima, maxima, covariances * counts[0]
        )
    return moments_by_group


def solve_ols_slopes(scatter: np.ndarray) -> np.ndarray | None:
    """Regress the last column on the others and return the slopes, or None if not unique."""
    if not np.isfinite(scatter).all() or not (scatter.diagonal()[:-1] > 0).all():
        return None
    scale = np.sqrt(scatter.diagonal()[:-1])
    correlations = scatter[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, scatter[:-1, -1] / scale) / scale
