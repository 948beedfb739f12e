"""Deduplicate embeddings by cosine similarity using sharded approximate nearest-neighbour search.

Each distinct vector is assigned to several of its nearest cells, so cells overlap. A robust-pruned
graph is built for each shard of a cell, and each vector's adjacency lists are merged across shards.
Every vector then queries that graph from the medoids of its shards, expanding until it finds no
more nodes in range. Edges are verified in double precision and audited against brute force.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quayside.frames import empty, union_all
from quayside.llm.common.arrays import runs
from quayside.llm.common.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from quayside.llm.common.documents import sample_by_hash
from quayside.llm.common.workspace import Workspace, stored
from quayside.llm.embeddings.cells import (
    ResidualQuantizer,
    normalize_vectors,
    get_median_dimension,
)
from quayside.llm.embeddings.graph import NeighbourGraph, to_padded_matrix

_EDGE_COUNT_SCHEMA = "node long, n_links long"
# Searches also traverse nodes this far below the threshold, to tolerate rounding error.
_SIMILARITY_MARGIN = 0.05
# Upper bound on how much summation order can change a cosine similarity.
_FLOAT_TOLERANCE = 1e-9
_AUDIT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the graph index and auditing its recall.

    Cells target half of `shard_size`. A cell that exceeds a shard is partitioned, and all its
    vectors search each partition. Cells are fitted on at most `sample_size` vectors. The audit
    compares every vector whose id is divisible by `audit_every` with all others, about
    `audit_block` of them per scan, so raise `audit_every` for very large tables. If recall is below
    `min_recall`, the job retries with `overlap` and `beam` doubled, failing after `attempts` tries.
    """

    shard_size: int = 1024
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    sample_size: int = 50_000
    audit_every: int = 100
    audit_block: int = 4096
    min_recall: float = 0.95
    attempts: int = 4


def embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Find near duplicates among (vec_id, embedding) rows.

    Returns vec_id, n_links, component_id, kept and audited_recall for each row. n_links counts the
    other rows linked directly, and component_id is the minimum id in the connected component.
    audited_recall is null (not measured) if no audited vector matches a different vector.

    Identical vectors, including duplicate rows, are always linked. Vectors of different dimensions
    are never linked, nor are those that are null, empty or zero or contain a null or non-finite
    value. Rows with a null id are never marked as kept.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < inf) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, struct(xxhash64(vector), xxhash64(lit(1), vector)))
    hashed_df = vectors.select(col("vec_id").cast("long"), digest, vector)
    hashed_df = hashed_df.toDF("vec_id", "digest", "vector")
    with Workspace(vectors.sparkSession, "embeddings") as workspace:
        nodes = workspace.table(
            hashed_df.filter(col("digest").isNotNull())
            .groupBy("digest", "vector")
            .agg(
                F.min("vec_id").alias("id"),
                count("*").alias("copies"),
                bool_or(col("vec_id") % index.audit_every == 0).alias("audited"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components, edge_counts, recall = _cluster_and_measure_recall(
            nodes, min_cosine, index, workspace
        )
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        results_by_digest = stored(
            nodes.join(components, "node")
            .join(edge_counts, "node", "left")
            .select("digest", "component_id", n_links.alias("n_links"))
        )
    component_id = coalesce("component_id", "vec_id")
    return hashed_df.join(results_by_digest, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _cluster_and_measure_recall(
    nodes: DataFrame, min_cosine: float, index: IndexSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return each node's component, n_links for nodes with edges, and the audited recall."""
    if not (n_nodes := nodes.count()):
        spark = nodes.sparkSession
        return (
            empty(spark, "node long, component_id long"),
            empty(spark, _EDGE_COUNT_SCHEMA),
            None,
        )
    sample = (
        sample_by_hash(nodes, ["digest"], index.sample_size).select("vector").toArrow()
    )
    ground_truth = _count_ground_truth_edges(
        nodes, min_cosine, index.audit_block, workspace
    )
    for _ in range(index.attempts):
        n_cells = ceil(2 * index.overlap * n_nodes / index.shard_size)
        quantizer = ResidualQuantizer.fit(
            normalize_vectors(sample[0], get_median_dimension(sample[0])), n_cells
        )
        shards = workspace.table(_shards(nodes, quantizer, index, workspace))
        graph = workspace.table(_merge_shard_graphs(shards, index))
        edges = workspace.table(_search_shards(shards, graph, min_cosine, index.beam))
        components = find_connected_components(nodes.select("node", "id"), edges)
        endpoints = edges.select(
            explode(array("node", "parent")).alias("node")
        ).distinct()
        roots = components.join(endpoints, "node").select("node", "root")
        edge_counts = workspace.table(
            _count_edges(shards.join(roots, "node"), min_cosine)
        )
        recall = _compute_recall(ground_truth, edge_counts)
        if recall is None or recall >= index.min_recall:
            return components, edge_counts, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise RuntimeError(f"recall is {recall:.3f} after {index.attempts} attempts")


def _shards(
    nodes: DataFrame,
    quantizer: ResidualQuantizer,
    index: IndexSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per (node, cell), with the node's partition and the cell's partition count."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(quantizer.nearest(vectors, index.overlap)), pa.list_(pa.int64())
        )

    assignments = workspace.table(
        nodes.withColumn("cells", arrow_udf(assign_cells, "array<long>")("vector"))
    )
    members = assignments.select(
        "*", size("vector").alias("width"), explode("cells").alias("cell")
    )
    n_partitions = F.ceil(count("*") / index.shard_size).alias("parts")
    partition_counts = workspace.table(
        members.groupBy("width", "cell").agg(n_partitions)
    )
    partition_id = pmod(xxhash64("digest"), col("parts")).alias("part")
    return members.join(partition_counts, ["width", "cell"]).select(
        "width", "cell", "parts", partition_id, "node", "copies", "cells", "vector"
    )


def _merge_shard_graphs(shards: DataFrame, index: IndexSettings) -> DataFrame:
    """Build a graph per shard and merge each node's neighbours (at most overlap * degree)."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = NeighbourGraph.build(
            normalize_vectors(shard["vector"]), index.degree, index.beam, index.alpha
        )
        sources, targets = graph.edges()
        offsets = np.searchsorted(sources, np.arange(len(shard) + 1)).astype(np.int32)
        adjacency_lists = pa.ListArray.from_arrays(
            offsets, shard["node"].to_numpy()[targets]
        )
        return pa.table({"node": shard["node"], "near": adjacency_lists})

    by_shard = _repartition_and_group(shards, "width", "cell", "part")
    merged_neighbours = array_distinct(flatten(collect_list("near"))).alias("near")
    return (
        by_shard.applyInArrow(build_shard_graph, "node long, near array<long>")
        .groupBy("node")
        .agg(merged_neighbours)
    )


def _search_shards(
    shards: DataFrame, graph: DataFrame, min_cosine: float, beam_width: int
) -> DataFrame:
    """Query each partition of a cell with its own nodes and those of every earlier partition."""
    return _group_partition_pairs(shards.join(graph, "node")).applyInArrow(
        lambda table: _search_partition(table, min_cosine, beam_width), EDGE_SCHEMA
    )


def _group_partition_pairs(shards: DataFrame) -> GroupedData:
    other_partition = explode(sequence(lit(0), col("parts") - 1)).alias("other")
    replicated_df = shards.select("*", other_partition).withColumns(
        {"asking": least("part", "other"), "asked": greatest("part", "other")}
    )
    return _repartition_and_group(replicated_df, "width", "cell", "asking", "asked")


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small but compute-heavy tasks."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _search_partition(table: pa.Table, min_cosine: float, beam_width: int) -> pa.Table:
    """Search one partition pair and reduce the matches to a minimal set of star edges."""
    table = table.sort_by([("part", "descending"), ("node", "ascending")])
    nodes = table["node"].to_numpy()
    star_edges = build_star_edges(*_find_verified_pairs(table, min_cosine, beam_width))
    return pa.table({name: nodes[indices] for name, indices in star_edges.items()})


def _find_verified_pairs(
    table: pa.Table, min_cosine: float, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct matching pairs as (lower, higher) row indices.

    Rows of the target (`asked`) partition must come first in `table`.
    """
    partition_ids = table["part"].to_numpy()
    points = normalize_vectors(table["vector"])
    n_targets = int((partition_ids == table["asked"][0].as_py()).sum())
    query_rows = np.flatnonzero(partition_ids == table["asking"][0].as_py())
    pair_keys = [np.zeros(0, np.int64)]
    if n_targets and len(query_rows):
        graph = NeighbourGraph(
            points[:n_targets], _get_local_neighbours(table.slice(0, n_targets))
        )
        queries = points[query_rows].astype(np.float32)
        entry_points = graph.search(queries, beam_width)
        if query_rows[0] < n_targets:
            entry_points = np.column_stack([entry_points, query_rows])
        for query, node in graph.range_search(
            queries, entry_points, min_cosine - _SIMILARITY_MARGIN
        ):
            low = np.minimum(query_rows[query], node)
            high = np.maximum(query_rows[query], node)
            cosines = np.einsum("ij,ij->i", points[low], points[high])
            pair_keys.append(
                (low * len(table) + high)[(low != high) & (cosines >= min_cosine)]
            )
    sorted_keys = np.sort(np.concatenate(pair_keys))
    return np.divmod(sorted_keys[runs(sorted_keys)[0]], len(table))


def _get_local_neighbours(shard: pa.Table) -> np.ndarray:
    """Map merged adjacency lists to local row indices, dropping neighbours in other shards."""
    neighbours = shard["near"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), shard["node"].combine_chunks())
    sources = pc.list_parent_indices(neighbours).filter(targets.is_valid())
    return to_padded_matrix(
        sources.to_numpy(), targets.drop_null().to_numpy(), len(shard)
    )


def _is_first_shared_cell(
    table: pa.Table, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that share no earlier cell, so that each pair is counted only once."""
    cells = pc.list_flatten(table["cells"]).to_numpy().reshape(len(table), -1).T
    is_first = np.ones(len(low), bool)
    for left_cells in cells:
        earlier_cells = np.where(left_cells < table["cell"][0].as_py(), left_cells, -1)[
            low
        ]
        for right_cells in cells:
            is_first &= earlier_cells != right_cells[high]
    return is_first


def _count_edges(linked_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Count each node's edges (n_links) to nodes in the same component that share a cell with it.

    Counting is a separate pass because the search may miss an edge in one cell but find it in
    another.
    """
    partial_counts = _group_partition_pairs(linked_nodes).applyInArrow(
        lambda table: _count_partition_edges(table, min_cosine), _EDGE_COUNT_SCHEMA
    )
    return partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _count_partition_edges(table: pa.Table, min_cosine: float) -> pa.Table:
    table = table.sort_by("part")
    partition_ids, roots, copies = (
        table[name].to_numpy() for name in ("part", "root", "copies")
    )
    low, high = (
        np.flatnonzero(partition_ids == table[name][0].as_py())
        for name in ("asking", "asked")
    )
    points = normalize_vectors(table["vector"])
    cosines = points[low] @ points[high].T
    is_candidate = (cosines >= min_cosine - _FLOAT_TOLERANCE) & (
        roots[low, None] == roots[high]
    )
    left, right = np.nonzero(is_candidate & (low[:, None] < high))
    low = low[left]
    high = high[right]
    is_match = cosines[left, right] > min_cosine + _FLOAT_TOLERANCE
    # Recompute borderline pairs with the same summation as the search so that the results agree.
    borderline = np.flatnonzero(~is_match)
    is_match[borderline] = (
        np.einsum("ij,ij->i", points[low[borderline]], points[high[borderline]])
        >= min_cosine
    )
    should_count = is_match & _is_first_shared_cell(table, low, high)
    n_links = np.zeros(len(table), np.int64)
    np.add.at(n_links, low[should_count], copies[high[should_count]])
    np.add.at(n_links, high[should_count], copies[low[should_count]])
    return pa.table({"node": table["node"], "n_links": n_links}).filter(n_links > 0)


def _count_ground_truth_edges(
    nodes: DataFrame, min_cosine: float, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return the brute-force edge count (n_true) for each audited node with at least one edge."""
    audited = nodes.filter("audited")
    all_nodes = nodes.select("node", "copies", "vector")
    n_blocks = 1 + audited.count() // block_size

    def count_block_matches(block_id: int) -> DataFrame:
        block_df = audited.filter(pmod(xxhash64("digest"), lit(n_blocks)) == block_id)
        queries = block_df.select("node", "vector").toArrow()
        count_matches = partial(
            _count_brute_force_matches, asked=queries, min_cosine=min_cosine
        )
        partial_counts = all_nodes.mapInArrow(count_matches, "node long, n_true long")
        return workspace.table(
            partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))
        )

    return union_all([count_block_matches(block_id) for block_id in range(n_blocks)])


def _count_brute_force_matches(
    batches: Iterable[pa.RecordBatch], asked: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    query_ids = asked["node"].to_numpy()
    queries = normalize_vectors(asked["vector"])
    query_dims = pc.list_value_length(asked["vector"]).to_numpy()
    counts = np.zeros(len(query_ids), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
            chunk = batch.slice(start, _AUDIT_BATCH_SIZE)
            is_match = (
                queries @ normalize_vectors(chunk["vector"], queries.shape[1]).T
                >= min_cosine
            )
            is_match &= (
                query_dims[:, None] == chunk["vector"].value_lengths().to_numpy()
            )
            is_match &= query_ids[:, None] != chunk["node"].to_numpy()
            counts += is_match @ chunk["copies"].to_numpy()
    yield pa.record_batch({"node": query_ids[counts > 0], "n_true": counts[counts > 0]})


def _compute_recall(ground_truth: DataFrame, edge_counts: DataFrame) -> float | None:
    """Return recall macro-averaged over audited nodes, so large clusters get no extra weight."""
    node_recall = coalesce("n_links", lit(0)) / col("n_true")
    return (
        ground_truth.join(edge_counts, "node", "left").agg(avg(node_recall)).first()[0]
    )
