"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows and paths shrink geometrically, so even long paths converge in few iterations. Edges always
point from the `high` id to the `low` id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import drop_materialized, materialized, materialize_lookups


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for every connected node except each component's root.

    The root is the smallest node id and serves as the component id. Each node is first contracted
    into its minimum neighbour. That resolves pairs and stars, which are nearly all components, so
    the iterations needed for long paths only process the remaining edges.
    """
    edges_df, _ = materialized(_canonicalize_edges(edges_df, src_col, dst_col))
    (parents_df,) = materialize_lookups(_find_min_neighbours(edges_df))
    for endpoint in ("high", "low"):
        edges_df = edges_df.join(
            parents_df.selectExpr(f"high AS {endpoint}", "lowest"), endpoint, "left"
        )
        edges_df = edges_df.withColumn(endpoint, coalesce("lowest", endpoint)).drop(
            "lowest"
        )
    roots_df = _contract_to_stars(
        _canonicalize_edges(edges_df, "high", "low")
    ).selectExpr("high AS lowest", "low")
    merged_df = parents_df.join(roots_df, "lowest", "left")
    unmerged_df = roots_df.join(
        parents_df.selectExpr("high AS lowest"), "lowest", "left_anti"
    )
    return merged_df.selectExpr(
        "high AS node", "coalesce(low, lowest) AS component"
    ).union(unmerged_df)


def _canonicalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (
        f"greatest({src_col}, {dst_col}) AS high",
        f"least({src_col}, {dst_col}) AS low",
    )
    return edges_df.filter(f"{src_col} != {dst_col}").selectExpr(*endpoints).distinct()


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Iterate until every edge points to the smallest id in its component."""
    edges_df, _ = materialized(edges_df)
    while True:
        previous_df = edges_df
        edges_df, metrics = materialized(
            _small_star(_large_star(previous_df)), moved=bool_or("moved")
        )
        drop_materialized(previous_df)
        if not metrics["moved"]:
            return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges_df, _find_min_neighbours(edges_df), "high", how="inner")
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", col("lowest").alias("low"))
        .agg(bool_or("moved").alias("moved"))
    )
