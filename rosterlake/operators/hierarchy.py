"""Parent-child hierarchy traversal by pointer jumping.

Every node tracks a segment of its ancestor path. Each iteration appends the segment tracked by
the next ancestor, so a path of any depth takes about log2(depth) self-joins. The state stays at
one row per node; the transitive closure is never materialised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_salted
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.sources.workspace import store

_UNRESOLVED_CONDITION = "beyond IS NOT NULL AND loop IS NULL"


def resolve_hierarchy(edges: DataFrame, weight_cols: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` from every ``node`` in ``edges``, which must have one row per node.

    Returns one row per ``node`` with:

    * ``status``: ``rooted`` (the path ends at a null parent), ``broken`` (it ends at a missing
      parent), ``in_loop`` (the node is in a cycle) or ``under_loop`` (it descends from a cycle).
    * ``top``: the last node on the path, or the minimum node of its cycle.
    * ``depth``: the number of hops to the last node; null if the path reaches a cycle.
    * each of ``weight_cols``, which must be non-null, summed over the node's descendants,
      excluding the node itself.
    """
    state = store(
        edges.selectExpr(
            "node",
            "node AS last",
            "node AS least",
            "parent AS beyond",
            "1L AS length",
            "false AS broken",
            "if(false, node, NULL) AS loop",
            *weight_cols,
            *(
                f"CAST(0 AS {dict(edges.dtypes)[name]}) AS below_{name}"
                for name in weight_cols
            ),
        )
    )
    while not state.filter(_UNRESOLVED_CONDITION).isEmpty():
        state = store(
            _accumulate_descendant_weights(
                _pointer_jump(state, weight_cols), state, weight_cols
            )
        )
    return _classify_nodes(state, weight_cols)


def _pointer_jump(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Extend each node's path segment with that of its next ancestor, ``beyond``.

    If both segments have the same minimum node, the path has visited it twice, so it is the
    minimum node of a cycle. Many paths converge on a few top-level nodes, so the join is salted.
    """
    segment = "struct(last, least, beyond, length, broken, loop)"
    ancestors = state.selectExpr("node AS beyond", f"{segment} AS up")
    extended = join_salted(
        drop_nulls(state, "beyond"), ancestors, ["beyond"], "left", spread_by=["node"]
    ).selectExpr(
        "node",
        "coalesce(up.last, last) AS last",
        "least(up.least, least) AS least",
        "up.beyond",
        "length + coalesce(up.length, 0) AS length",
        "coalesce(up.broken, true) AS broken",
        "coalesce(loop, up.loop, if(up.least = least, least, NULL)) AS loop",
        *weight_cols,
        *(f"below_{name}" for name in weight_cols),
    )
    return extended.unionByName(state.filter("beyond IS NULL"))


def _accumulate_descendant_weights(
    state: DataFrame, previous_state: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Propagate each node's own and accumulated weights to the first ancestor past its segment."""
    if not weight_cols:
        return state
    contributions = (
        previous_state.filter(_UNRESOLVED_CONDITION)
        .groupBy(F.col("beyond").alias("node"))
        .agg(
            *(
                F.expr(f"sum({name} + below_{name}) AS new_{name}")
                for name in weight_cols
            )
        )
    )
    sums = {
        f"below_{name}": F.expr(f"below_{name} + coalesce(new_{name}, 0)")
        for name in weight_cols
    }
    return (
        state.join(contributions, "node", "left")
        .withColumns(sums)
        .select(state.columns)
    )


def _classify_nodes(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    acyclic = state.filter("loop IS NULL").selectExpr(
        "node",
        "if(broken, 'broken', 'rooted') AS status",
        "last AS top",
        "int(length - 1) AS depth",
        *(f"below_{name} AS {name}" for name in weight_cols),
    )

    # All cyclic paths have the same length, so together their pointers cover every cycle member.
    cyclic = drop_nulls(state, "loop")
    cycle_members = cyclic.selectExpr("beyond AS node", "true AS is_member").distinct()
    cyclic = cyclic.join(cycle_members, "node", "left")
    if weight_cols:
        totals = group_by_non_null(state, "loop").agg(
            *(F.sum(name).alias(f"all_{name}") for name in weight_cols)
        )
        cyclic = join_salted(cyclic, totals, ["loop"], "inner", spread_by=["node"])
    return acyclic.unionByName(
        cyclic.selectExpr(
            "node",
            "if(is_member, 'in_loop', 'under_loop') AS status",
            "loop AS top",
            "int(NULL) AS depth",
            *(
                f"if(is_member, all_{name} - {name}, below_{name}) AS {name}"
                for name in weight_cols
            ),
        )
    )
