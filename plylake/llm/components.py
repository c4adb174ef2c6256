"""Connected components for edge DataFrames and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.llm.frames import join_salted
from plylake.scratch import ScratchDir


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (node, component) for edges (high, low) with high > low. Each component is identified
    by its smallest node, which has no row of its own.

    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is rewired
    to the grandparent, and every other edge to the parents of its endpoints, halving path lengths
    until only stars remain. No task collects an adjacency list, and every iteration is materialized.
    """
    while True:
        parents_df = edges.groupBy("high").agg(F.min("low").alias("parent"))
        low_parents_df = parents_df.selectExpr("high AS low", "parent AS above")
        joined_df = join_salted(
            edges.join(parents_df, "high"), low_parents_df, "low", spread_by="high"
        )
        rewired_df = joined_df.selectExpr(
            "if(low = parent, high, parent) AS one",
            "coalesce(above, low) AS other",
            "low != parent OR above IS NOT NULL AS moved",
        ).where("one != other")
        deduplicated_df = rewired_df.groupBy(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        ).agg(F.max("moved").alias("moved"))
        edges, metrics = scratch.keep_measured(deduplicated_df, moves="count_if(moved)")
        if not metrics["moves"]:
            return edges.selectExpr("high AS node", "low AS component")
