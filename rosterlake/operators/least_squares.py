"""Weighted least squares for sparse design matrices, such as categorical fixed effects.

Spark aggregates the input into normal equations. Small systems are solved directly on the driver.
Large systems stay distributed and are solved with the conjugate gradient method.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.errors import RosterlakeError
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import checkpoint, store

# 1,000 terms produce at most a million entries, or an 8 MB matrix.
MAX_DIRECT_TERMS = 1000

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def solve_least_squares(
    equations: DataFrame, max_direct_terms: int = MAX_DIRECT_TERMS
) -> DataFrame:
    """Return the ``coefficient`` per ``term`` that minimises the weighted sum of squared errors.

    Each equation has a positive ``weight``, a ``target`` and ``terms``, a small map from term name
    to value. If the solution is not unique, one of the optimal solutions is returned.
    """
    # The entry with a null ``other`` holds the term's right-hand side.
    terms_with_target = (
        "array_append(map_entries(terms), struct(string(NULL) AS key, target AS value))"
    )
    entries = checkpoint(
        equations.selectExpr("*", "explode(terms) AS (term, value)")
        .selectExpr(
            "weight",
            "term",
            "value",
            f"inline({terms_with_target}) AS (other, other_value)",
        )
        .groupBy("term", "other")
        .agg(F.expr("sum(weight * value * other_value) AS entry"))
    )
    if entries.filter("other IS NULL").count() <= max_direct_terms:
        return _solve_directly(entries)
    return _solve_by_conjugate_gradients(entries)


def _solve_directly(entries: DataFrame) -> DataFrame:
    rows = entries.collect()
    term_index = {term: i for i, term in enumerate(sorted({row.term for row in rows}))}
    augmented = np.zeros((len(term_index), len(term_index) + 1))
    for term, other, entry in rows:
        augmented[term_index[term], term_index.get(other, -1)] = entry
    matrix, rhs = augmented[:, :-1], augmented[:, -1]

    # Scale to a unit diagonal so rare terms are not truncated as noise next to very frequent ones.
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1.0))
    scaled_solution = np.linalg.lstsq(
        matrix / np.outer(scale, scale), rhs / scale, rcond=_TOLERANCE
    )[0]
    coefficients = zip(term_index, scaled_solution / scale)
    return create_local_dataframe(
        entries.sparkSession, coefficients, "term STRING, coefficient DOUBLE"
    )


def _solve_by_conjugate_gradients(entries: DataFrame) -> DataFrame:
    """Solve with a Jacobi preconditioner, storing each vector as a column with one row per term."""
    state = (
        entries.groupBy("term")
        .agg(
            F.expr(
                "coalesce(max(entry) FILTER (WHERE other = term AND entry > 0), 1) AS diagonal"
            ),
            F.expr("max(entry) FILTER (WHERE other IS NULL) AS residual"),
        )
        .selectExpr("*", "0D AS coefficient", "residual / diagonal AS direction")
    )
    sq_norm_expr = F.expr("sum(residual * residual / diagonal)")
    initial_sq_norm = sq_norm = state.agg(sq_norm_expr).first()[0]
    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= initial_sq_norm * _TOLERANCE**2:
            return state.select("term", "coefficient")
        product = (
            entries.join(state.selectExpr("term AS other", "direction"), "other")
            .groupBy("term")
            .agg(F.expr("sum(entry * direction) AS product"))
        )
        state = store(state.join(product, "term"))
        step_size = sq_norm / state.agg(F.expr("sum(direction * product)")).first()[0]
        state = state.withColumns(
            {
                "coefficient": F.col("coefficient") + F.col("direction") * step_size,
                "residual": F.col("residual") - F.col("product") * step_size,
            }
        ).drop("product")
        prev_sq_norm = sq_norm
        sq_norm = state.agg(sq_norm_expr).first()[0]
        direction = F.expr("residual / diagonal") + F.col("direction") * (
            sq_norm / prev_sq_norm
        )
        state = state.withColumn("direction", direction)
    raise RosterlakeError(
        f"Least squares did not converge in {_MAX_ITERATIONS} iterations"
    )
