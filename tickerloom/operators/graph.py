"""Maximum spanning forests and connected components of weighted ticker graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tickerloom.operators.contraction import (
    find_component_roots,
    find_spanning_edges,
    map_to_roots,
)
from tickerloom.operators.skew import with_group_totals

_ENDPOINT_COLUMNS = ("ticker_a", "ticker_b")


def find_max_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of a maximum spanning forest, weighted by correlation."""
    return find_spanning_edges(
        edges.select(*_ENDPOINT_COLUMNS, "correlation"),
        _ENDPOINT_COLUMNS,
        [desc("correlation")],
    )


def find_connected_components(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ticker with the minimum ticker and the size of its connected component."""
    singletons = tickers.select("ticker", col("ticker").alias("root"))
    members = map_to_roots(
        singletons, "root", find_component_roots(edges, _ENDPOINT_COLUMNS), ["ticker"]
    )
    aggregations = {
        "cluster_ticker": (F.min, "ticker"),
        "cluster_size": (F.sum, lit(1)),
    }
    return with_group_totals(members, "root", ["ticker"], aggregations).drop("root")


def spanning_forest_from_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray, weights: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a maximum spanning forest of a graph that fits in one task's memory.

    Returns each node's root and the index of the edge that contracted the node (-1 for roots).
    """
    root = np.arange(num_nodes)
    merged_by = np.full(num_nodes, -1)
    edge_indices = np.argsort(-weights, kind="stable")
    src = src_nodes[edge_indices]
    dst = dst_nodes[edge_indices]
    while (crosses_trees := src != dst).any():
        edge_indices = edge_indices[crosses_trees]
        src = src[crosses_trees]
        dst = dst[crosses_trees]
        parent, selected_edges = _merge_trees(src, dst, num_nodes)
        merged_by[selected_edges >= 0] = edge_indices[
            selected_edges[selected_edges >= 0]
        ]
        root = parent[root]
        src = parent[src]
        dst = parent[dst]
    return root, merged_by


def spanning_forest_from_matrix(weights: np.ndarray, column_offset: int) -> np.ndarray:
    """Return the row and column indices of a maximum spanning forest, without sorting all edges.

    Cell (i, j) is the weight of the edge between nodes i and j + `column_offset`, or -inf for no
    edge. Ties are broken by cell order. `weights` is overwritten in place.
    """
    num_rows, num_cols = weights.shape
    root = np.arange(column_offset + num_cols)
    forest_edges = [np.empty((2, 0), int)]
    while True:
        rows = np.concatenate(
            [np.arange(num_rows), (weights == weights.max(axis=0)).argmax(axis=0)]
        )
        columns = np.concatenate([weights.argmax(axis=1), np.arange(num_cols)])
        max_weights = weights[rows, columns]
        order = np.lexsort((columns, rows, -max_weights))[
            : np.count_nonzero(max_weights > -np.inf)
        ]
        if not order.size:
            return np.hstack(forest_edges)
        candidates = np.array([rows[order], columns[order]])
        parent, selected_edges = _merge_trees(
            root[candidates[0]], root[candidates[1] + column_offset], len(root)
        )
        forest_edges.append(candidates[:, selected_edges[selected_edges >= 0]])
        root = parent[root]
        np.putmask(weights, root[:num_rows, None] == root[column_offset:], -np.inf)


def _merge_trees(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each tree with a neighbour along its first incident edge.

    Returns each node's new root and the index of the edge it merged along (-1 for none).
    """
    node_ids = np.arange(num_nodes)
    best_edges = np.full(num_nodes, src.size)
    for endpoints in (src, dst):
        np.minimum.at(best_edges, endpoints, np.arange(src.size))
    has_edge = best_edges < src.size
    parent = node_ids.copy()
    parent[has_edge] = (
        src[best_edges[has_edge]] + dst[best_edges[has_edge]] - node_ids[has_edge]
    )
    # If two trees select each other, the one with the smaller ID remains a root.
    parent = np.where(parent[parent] == node_ids, np.minimum(parent, node_ids), parent)
    selected_edges = np.where(parent != node_ids, best_edges, -1)
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent, selected_edges
