"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.sizing import broadcast_if_small
from varve.scratch import Stager


def connected_components(edge_list: DataFrame, stager: Stager) -> DataFrame:
    """Map each non-root `node` of a two-column `edge_list` to its `root`, the smallest node in its component.

    Each iteration points a node at the minimum parent of its minimum parent (pointer jumping) and hooks its other
    parents to the minimum one. This preserves the components, adds no edges and halves long chains. Minimum parents
    are computed with an aggregate and a join, so a high-degree node's edges are never collected in a single task.
    """
    node = F.col("node")
    root = F.col("root")
    min_parent = F.col("least")
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = oriented_edges.filter(node != root)
    while True:
        parents = broadcast_if_small(
            stager(edges.groupBy("node").agg(F.min(root).alias("least")))
        )
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .select(
                F.when(root == min_parent, node).otherwise(root).alias("node"),
                F.when(root == min_parent, F.coalesce("above", root))
                .otherwise(min_parent)
                .alias("root"),
                ((root != min_parent) | F.col("above").isNotNull()).alias("changed"),
            )
        )
        updated_edges = stager(updated_edges)
        edges = updated_edges.drop("changed")
        if updated_edges.filter("changed").isEmpty():
            return parents.toDF("node", "root")
