"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tickertone.llm.relational import stored, with_group_totals


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Root nodes are omitted. Large-star and small-star steps alternate until every component is a
    star (Kiveris et al., SoCC 2014). Neither step increases the edge count, and a path of n nodes
    converges in about log n steps. Each iteration is materialised in the shared folder.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = stored(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node of an in-memory edge list to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrise_edges(edges), "centre", "other", lowest=F.min("other")
    )
    larger_neighbours = neighbours.filter("other > centre")
    return larger_neighbours.selectExpr(
        "other AS node", "least(centre, lowest) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_totals(edges, "node", "root", lowest=F.min("root"))
    return smaller_neighbours.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = count("*").alias("degree"), F.min("other").alias("lowest")
    nodes = _symmetrise_edges(edges).groupBy("centre").agg(*aggregates)
    return nodes.filter("lowest < centre AND degree > 1").count() == 0
