"""Aggregate a parent-child hierarchy of any depth, which may contain cycles.

Uses pointer jumping (pointer doubling). Each node stores a pointer, `jump`, to the ancestor
`stride` levels up, and the totals of its descendants fewer than `stride` levels down. Each
iteration doubles the stride, so a depth of d takes about log2(d) iterations, each over one row per
node. Ancestor and descendant lists are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import drop_materialized, materialized


def roll_up(nodes: DataFrame) -> DataFrame:
    """Roll up one (node, parent, amount) row per node into (node, top, depth, size, amount, total).

    A node whose parent is null or unknown is a root. `top` is the node's root and `depth` is the
    distance to it; both are null if the ancestor path reaches a cycle. `size` and `total` are the
    count and sum over the node and all its descendants, each included once.
    """
    state, _ = materialized(_init_pointer_jumping(nodes))
    stride = 1
    while True:
        # `height` is the longest descendant path found so far, at most the new stride minus one.
        # A tree contains every height below its maximum. So once no node has `max_height - 1`,
        # all trees have converged and only nodes on cycles reach `max_height`.
        max_height = 2 * stride - 1
        not_converged = expr(
            f"bool_or(height = {max_height - 1} OR (height = {max_height} AND relabelled))"
        )
        previous_state = state
        state, metrics = materialized(
            _jump_pointers(previous_state, stride), unsettled=not_converged
        )
        drop_materialized(previous_state)
        if not metrics["unsettled"]:
            return _with_cycle_totals(state, on_loop=f"height = {max_height}")
        stride *= 2


def _init_pointer_jumping(nodes: DataFrame) -> DataFrame:
    parent_lookup = nodes.selectExpr("node AS parent", "node AS jump")
    return lookup_join(nodes, parent_lookup, "parent").selectExpr(
        "node",
        "jump",
        "if(jump IS NULL, node, NULL) AS top",
        "if(jump IS NULL, 0L, NULL) AS depth",
        "node AS label",
        "0L AS height",
        "1L AS size",
        "amount",
        "amount AS total",
    )


def _jump_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping iteration.

    `label` is the minimum id on the ancestor path so far, and ends up identifying each cycle.
    """
    ancestors = state.selectExpr(
        "node AS jump", "struct(jump, top, depth, label) AS above"
    )
    descendant_totals = (
        state.filter("jump IS NOT NULL")
        .groupBy(col("jump").alias("node"))
        .agg(
            expr(
                "struct(max(height) height, sum(size) size, sum(total) total) AS below"
            )
        )
    )
    return (
        state.join(ancestors, "jump", "left")
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "above.jump",
            "coalesce(top, above.top) AS top",
            f"coalesce(depth, above.depth + {stride}) AS depth",
            "least(label, above.label) AS label",
            "label != above.label AS relabelled",
            f"coalesce(below.height + {stride}, height) AS height",
            "size + coalesce(below.size, 0) AS size",
            "amount",
            "total + coalesce(below.total, 0) AS total",
        )
    )


def _with_cycle_totals(state: DataFrame, on_loop: str) -> DataFrame:
    """Assign each node on a cycle the size and total of its whole connected component.

    Any node that reaches a cycle is a descendant of every node on that cycle.
    """
    cycle_labels = state.filter(on_loop).selectExpr("node AS jump", "label")
    cycle_totals = (
        state.select("jump", "amount")
        .join(cycle_labels, "jump")
        .groupBy("label")
        .agg(expr("count(1) AS loop_size"), expr("sum(amount) AS loop_total"))
    )
    return lookup_join(state, cycle_totals, "label").selectExpr(
        "node",
        "top",
        "depth",
        f"if({on_loop}, loop_size, size) AS size",
        "amount",
        f"if({on_loop}, loop_total, total) AS total",
    )
