"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked of itself and its neighbours. Ranks are
hashes reseeded per iteration, so a constant fraction of the nodes is eliminated regardless of
graph topology. This takes O(log n) iterations, each over a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_salted
from rosterlake.sources.workspace import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list (``a``, ``b``).

    Self-loops are ignored. A component's ID is one of its nodes, chosen deterministically.
    """
    mappings: list[DataFrame] = []
    edges = store(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(store(_choose_leaders(edges, seed=len(mappings))))
        a_relabelled = _relabel_nodes(edges, "a", mappings[-1])
        edges = store(
            _normalize_edges(
                _relabel_nodes(a_relabelled, "b", mappings[-1], skewed_like=edges)
            )
        )

    if not mappings:
        return edges.selectExpr("a AS node", "a AS component")
    # Compose the mappings in reverse so that only the last join is as large as the original graph.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS leader"
    )
    return candidates.groupBy("node").agg(F.min("leader")["id"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component, if mapped, salting high-degree nodes."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS merged_into")
    return (
        join_salted(df, lookup, [column], "left", skewed_like=skewed_like)
        .withColumn(column, F.coalesce("merged_into", column))
        .drop("merged_into")
    )
