"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from learnframe.llm.workspace import Materializer
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import collect_single_row


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id connected to it.

    The smallest node of each component is omitted. ``edges`` must have two id columns. No step
    increases the edge count, and a path converges in a number of steps logarithmic in its length.
    """
    oriented_df = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    parent_edges = materialize(oriented_df.where("child != parent").distinct())
    while not _is_star_forest(parent_edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_df = _with_min_parent(
            parent_edges, "parent", materialize
        ).selectExpr("child", "coalesce(least, parent) AS parent")
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star_df = _with_min_parent(
            large_star_df, "child", materialize
        ).selectExpr("if(parent = least, child, parent) AS child", "least AS parent")
        parent_edges = materialize(small_star_df.distinct())
    return parent_edges.toDF("id", "component")


def _with_min_parent(
    edges: DataFrame, join_key: str, materialize: Materializer
) -> DataFrame:
    min_parents = edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return lookup(edges, materialize(min_parents), [join_key])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either only a parent or only the child of a single parent."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    role_counts = endpoints.groupBy("node").agg(
        expr("sum(is_child) + max(1 - is_child) AS roles")
    )
    return collect_single_row(role_counts.selectExpr("count_if(roles > 1) = 0"))[0]
