"""Distributed spanning forests and connected components using Boruvka's algorithm.

In each step, every node attaches to a neighbour along its best edge, pointer jumping finds the root
of each resulting tree, and the trees are contracted into the nodes of the next step. This at least
halves the number of nodes with edges. Every step is materialized to shared storage to limit
recomputation after an executor is lost.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    when,
)

from tickerloom.operators.keyed import first_per_key, union_by_name
from tickerloom.operators.skew import Columns, salted_left_join
from tickerloom.storage.scratch import materialize

_ENDPOINT_COLUMNS = ("low_end", "high_end")


def find_spanning_edges(
    edges: DataFrame, endpoints: tuple[str, str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the edges of a spanning forest, preferring those that sort first in `order_by`."""
    forest_edges = [
        selected
        for selected, _ in _iter_contraction_steps(
            edges, endpoints, [*order_by, *endpoints]
        )
    ]
    return union_by_name(edges.limit(0), *forest_edges).select(*edges.columns)


def find_component_roots(edges: DataFrame, endpoints: tuple[str, str]) -> DataFrame:
    """Map each `node` in `edges` to the `root` of its component. Root nodes are omitted."""
    step_roots = [
        roots
        for _, roots in _iter_contraction_steps(
            edges.select(*endpoints), endpoints, endpoints
        )
    ]
    roots = (
        step_roots.pop()
        if step_roots
        else edges.select(*endpoints).limit(0).toDF("node", "root")
    )
    for prev_roots in reversed(step_roots):
        roots = materialize(
            roots.unionByName(map_to_roots(prev_roots, "root", roots, ["node"]))
        )
    return roots


def map_to_roots(
    df: DataFrame, node_col: str, roots: DataFrame, salt_cols: Columns
) -> DataFrame:
    """Replace nodes in `node_col` with their roots; `salt_cols` distinguish rows sharing a node."""
    root_lookup = roots.select(
        col("node").alias(node_col), col("root").alias("moved_to")
    )
    joined = salted_left_join(df, root_lookup, node_col, salt_cols)
    return joined.withColumn(node_col, coalesce("moved_to", node_col)).drop("moved_to")


def _iter_contraction_steps(
    edges: DataFrame, endpoints: tuple[str, str], order_by: Columns
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the selected edges and the node-to-root mapping for each contraction step."""
    low, high = map(col, _ENDPOINT_COLUMNS)
    while not (
        edges := materialize(_deduplicate_edges(edges, endpoints, order_by))
    ).isEmpty():
        best_edges = first_per_key(
            edges.withColumn("node", explode(array(*_ENDPOINT_COLUMNS))),
            ["node"],
            order_by,
        )
        # If two nodes select the same edge, the one with the smaller ID remains a root.
        selected_edges = materialize(
            first_per_key(best_edges, _ENDPOINT_COLUMNS, [desc("node")])
        )
        parent = when(col("node") == low, high).otherwise(low)
        roots = _compress_paths(selected_edges.select("node", parent.alias("root")))
        yield selected_edges, roots
        for endpoint in _ENDPOINT_COLUMNS:
            edges = map_to_roots(edges, endpoint, roots, _ENDPOINT_COLUMNS)
        endpoints = _ENDPOINT_COLUMNS


def _deduplicate_edges(
    edges: DataFrame, endpoints: tuple[str, str], order_by: Columns
) -> DataFrame:
    non_loop_edges = edges.filter(col(endpoints[0]) != col(endpoints[1]))
    sorted_endpoints = dict(
        zip(_ENDPOINT_COLUMNS, (least(*endpoints), greatest(*endpoints)))
    )
    return first_per_key(
        non_loop_edges.withColumns(sorted_endpoints), _ENDPOINT_COLUMNS, order_by
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points to its root; each pass halves the depth."""
    while True:
        parents = forest.select(col("root").alias("node")).distinct()
        if parents.join(forest, "node", "left_semi").isEmpty():
            return forest
        forest = materialize(map_to_roots(forest, "root", forest, ["node"]))
