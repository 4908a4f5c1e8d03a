"""Local and distributed connected components over an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.frames import Materializer, broadcast_if_small


def local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node in their component, given edges ``left[i], right[i]``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Given undirected edges ``node, root``, return each connected node with the smallest node in its component.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., "Connected components in
    MapReduce and beyond", 2014), which converges in few iterations even for long chains. Each step needs only a
    node's minimum neighbour, so the adjacency lists of high-degree nodes are never collected.
    """
    edges = materializer(_canonicalize_edges(input_edges))
    use_large_star = False
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        neighbour_stats = materializer(
            symmetric_edges.groupBy(F.col("node").alias("centre")).agg(
                F.min(F.least("node", "root")).alias("lowest"),
                F.count_if(F.col("root") < F.col("node")).alias("below"),
                F.count_if(F.col("root") > F.col("node")).alias("above"),
            )
        )
        has_chains, has_multiple_parents = neighbour_stats.selectExpr(
            "bool_or(below > 0 AND above > 0)", "bool_or(below > 1)"
        ).first()
        if not has_chains and not has_multiple_parents:
            return neighbour_stats.selectExpr("centre AS node", "lowest AS root")
        use_large_star = has_chains and not (use_large_star and has_multiple_parents)
        min_neighbours = broadcast_if_small(neighbour_stats.select("centre", "lowest"))
        if use_large_star:
            new_edges = edges.join(
                min_neighbours, F.col("root") == F.col("centre")
            ).select("node", "lowest")
        else:
            new_edges = edges.join(
                min_neighbours, F.col("node") == F.col("centre")
            ).select("root", "lowest")
            new_edges = new_edges.union(neighbour_stats.select("centre", "lowest"))
        edges = materializer(_canonicalize_edges(new_edges.toDF("node", "root")))
