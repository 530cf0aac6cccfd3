"""Iterative graph algorithms using joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsflow.functions.expressions import aliased_exprs, quoted
from claimsflow.operators.joins import lookup
from claimsflow.session import checkpoint_with_metrics, checkpoint

_ITERATIONS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the iteration count scales
    with the logarithm of component size rather than with its diameter.
    """
    endpoints = f"{quoted(src_col)}, {quoted(dst_col)}"
    oriented_edges = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    )
    edges = checkpoint(oriented_edges.where("node != root").distinct())
    while True:
        neighbours = edges.unionByName(edges.selectExpr("root AS node", "node AS root"))
        node_stats = neighbours.groupBy("node").agg(
            *aliased_exprs(lowest="least(min(root), node)", degree="count(*)")
        )
        # At convergence, every node with a smaller neighbour has degree 1.
        unconverged_count = "count_if(lowest < node AND degree > 1)"
        node_stats, metrics = checkpoint_with_metrics(
            node_stats, unsettled=unconverged_count
        )
        if not metrics["unsettled"]:
            return edges
        edges = checkpoint(_small_star(_large_star(edges, node_stats)))


def propagate_scores(
    edges: DataFrame, src_col: str, dst_col: str, iterations: int, seed_weight: float
) -> DataFrame:
    """Propagate scores over a bipartite graph and return ``score`` for each ``dst_col`` node.

    ``edges`` has one row per node pair, with its ``weight`` and the ``seed`` of its source node,
    and is read many times. Each iteration sets a destination's score to the weighted mean of its
    neighbours. Each source then blends its seed (by ``seed_weight``) with its neighbours' mean.
    """
    mean = "sum(weight * score) / sum(weight)"
    blend = f"{seed_weight}D * max(seed) + {1 - seed_weight}D * ({mean})"
    scores = (
        edges.withColumn("score", col("seed"))
        .groupBy(dst_col)
        .agg(*aliased_exprs(score=mean))
    )
    for iteration in range(1, iterations):
        src_scores = (
            lookup(edges, scores, dst_col)
            .groupBy(src_col)
            .agg(*aliased_exprs(score=blend))
        )
        scores = (
            lookup(edges, src_scores, src_col)
            .groupBy(dst_col)
            .agg(*aliased_exprs(score=mean))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = node_stats.selectExpr("node AS root", "lowest")
    return (
        lookup(edges, min_neighbours, "root")
        .selectExpr("node", "lowest AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased_exprs(lowest="min(root)"))
    joined = lookup(edges, min_neighbours, "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
