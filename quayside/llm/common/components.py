"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from quayside.llm.common.workspace import Workspace, coalesce_by_row_count, stored

EDGE_SCHEMA = "node long, parent long"
_EDGE_BATCH_SIZE = 1 << 19


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node (root) and minimum `id` (component_id).

    `nodes` has one (node, id) row per node, and `edges` follows EDGE_SCHEMA.
    """
    n_nodes = nodes.count()
    with Workspace(nodes.sparkSession, "components") as workspace:
        root = coalesce("parent", "node").alias("root")
        node_roots = nodes.join(
            _contract_to_stars(edges, workspace), "node", "left"
        ).select("node", "id", root)
        node_roots = workspace.table(coalesce_by_row_count(node_roots, n_nodes))
        component_ids = node_roots.groupBy("root").agg(
            F.min("id").alias("component_id")
        )
        # Materialize first so that AQE can split a skewed component in the join.
        labelled = node_roots.join(
            workspace.table(coalesce_by_row_count(component_ids, n_nodes)), "root"
        )
        return stored(
            coalesce_by_row_count(
                labelled.select("node", "root", "component_id"), n_nodes
            )
        )


def build_star_edges(sources: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a star forest that links each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return {"node": nodes[is_child], "parent": nodes[roots[is_child]]}


def contracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `build_star_edges` to a partition's edges in chunks of bounded size."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return pa.record_batch(
            build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _EDGE_BATCH_SIZE:
            yield contract_buffer(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield contract_buffer(buffer)


def _contract_to_stars(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one edge from each non-root node to its root, the component's minimum node.

    Each iteration merges a node's parents, then halves path lengths by pointer jumping.
    """
    previous_tables, n_edges = [], edges.count()
    while True:
        by_node = coalesce_by_row_count(
            edges.repartition("node"), n_edges
        ).sortWithinPartitions("node")
        forest = workspace.table(by_node.mapInArrow(contracted, EDGE_SCHEMA))
        workspace.drop(*previous_tables)
        node_states = (
            forest.unionByName(forest.select(col("parent").alias("node")), True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("parent"),
                (F.min("parent") != F.max("parent")).alias("forks"),
                bool_or(col("parent").isNull()).alias("has_children"),
            )
            .filter(col("parent").isNotNull())
        )
        node_states = workspace.table(coalesce_by_row_count(node_states, n_edges))
        if node_states.filter(col("forks") | col("has_children")).isEmpty():
            return node_states.select("node", "parent")
        grandparents = node_states.filter("has_children").select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        edges = forest.join(grandparents, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        previous_tables = [forest, node_states]
