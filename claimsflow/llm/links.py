"""Merge the edges found in each tile into connected components across the whole table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from claimsflow.operators.graph import connected_components
from claimsflow.operators.joins import lookup, salted_lookup


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge. ``roots`` maps each node to the smallest in its set.

    Tasks emit each node with its root instead of every edge, so the row count for a tile of
    near-duplicates is linear rather than quadratic in its number of nodes.
    """
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum of ``value_col`` in the connected component of each ``node``.

    ``nodes`` has one row per node and is read several times. ``edges`` has the columns ``node``
    and ``linked``.
    """
    roots = connected_components(edges, "node", "linked")
    nodes_with_root = lookup(nodes, roots, "node").withColumn(
        "root", coalesce("root", "node")
    )
    component_mins = nodes_with_root.groupBy("root").agg(
        F.min(value_col).alias("smallest")
    )
    return salted_lookup(
        nodes_with_root, component_mins, "root", spread_by="node"
    ).drop("root")
