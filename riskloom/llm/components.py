"""Connected components, computed distributed over an edge table or locally over a small edge list in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Iteratively rewrite edges (``node``, ``root``) until ``root`` is the smallest node of each component.

    The result has one row per connected node, excluding the roots. Alternates the large-star and
    small-star steps of Kiveris et al. (2014), so long chains converge in few iterations. Neighbourhoods are
    only aggregated to their minimum, so there is no limit on node degree.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    large_star = False
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(node, root AS lower), struct(root AS node, NULL AS lower)))"
        )
        neighbor_stats = endpoints.groupBy("node").agg(
            F.min("lower").alias("lowest"), F.count("*").alias("degree")
        )
        # The graph has converged to stars once no node has both a smaller neighbour and another edge.
        unconverged = materialize(
            neighbor_stats.filter("lowest IS NOT NULL AND degree > 1").select(
                "node", "lowest"
            )
        )
        if unconverged.isEmpty():
            return edges
        if large_star:
            updated_edges = edges.join(
                unconverged.withColumnRenamed("node", "root"), "root", "left"
            )
            updated_edges = updated_edges.select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
        else:
            updated_edges = edges.join(unconverged, "node", "left")
            updated_edges = updated_edges.selectExpr(
                "IF(lowest < root, root, node) AS node", "least(lowest, root) AS root"
            )
        edges = materialize(updated_edges.distinct())
        large_star = not large_star


def find_local_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(node_count)``, given the edge endpoints."""
    roots = np.arange(node_count)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
