"""Distributed connected components, without collecting any component into a single task."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfspark.llm import frames


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges between nodes ``0..num_nodes - 1`` to at most one per node.

    Each node is connected to its smallest reachable node, which preserves the components.
    """
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    nodes = np.flatnonzero(root != np.arange(num_nodes))
    return nodes, root[nodes]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component_id``, the smallest id in its component.

    ``pairs_df`` lists edges as ``left`` and ``right`` ids. The smallest id in each component has no
    output row.

    Each iteration applies the large-star and small-star steps of Kiveris et al. (2014) until all
    components are stars. The number of iterations is roughly logarithmic in their diameter.
    """
    edges_df, num_active_edges = frames.materialize_and_count(
        pairs_df.filter("left <> right").selectExpr(
            "greatest(left, right) AS node", "least(left, right) AS parent"
        )
    )
    while num_active_edges:
        edges_df, num_active_edges = _contract_edges(edges_df)
    return edges_df.selectExpr("node AS id", "parent AS component_id")


def _contract_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Run one contraction iteration and return the new edges and the number that changed."""
    min_parent_df, _ = frames.materialize_and_count(
        edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    reparented_df = frames.join_lookup_table(
        edges_df, min_parent_df, "node"
    ).selectExpr(
        "if(parent = lowest, node, parent) AS child",
        "lowest AS node",
        "parent <> lowest AS moved",
    )
    observation = Observation()
    contracted_df = (
        frames.join_lookup_table(reparented_df, min_parent_df, "node")
        .groupBy(
            F.col("child").alias("node"), F.coalesce("lowest", "node").alias("parent")
        )
        .agg(F.expr("bool_or(moved OR lowest IS NOT NULL) AS moved"))
        .observe(observation, F.count_if("moved").alias("moved"))
    )
    return (
        frames.materialize_and_count(contracted_df.drop("moved"))[0],
        observation.get["moved"],
    )
