from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.embeddings import IndexSettings, embedding_duplicates
from quayside.llm.embeddings.cells import (
    ResidualQuantizer,
    normalize_vectors,
    get_median_dimension,
)
from quayside.llm.embeddings.graph import NeighbourGraph
from tests.llm.brute_force import smallest_reachable

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_unit_vectors(seed: int, count: int) -> np.ndarray:
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, 32)))


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_link_counts_are_exact_for_cluster_larger_than_shard(cluttered):
    base = generate_unit_vectors(0, 400)
    cluster = l2_normalize(base[0] + 0.05 * generate_unit_vectors(1, 300))
    near_duplicates = l2_normalize(base[1:40] + 0.1 * generate_unit_vectors(2, 39))
    vectors = np.vstack([base, cluster, near_duplicates, base[:9], cluster[:5]])
    embeddings_df = cluttered(EMBEDDING_SCHEMA, *enumerate(vectors.tolist()))
    actual = sorted(
        embedding_duplicates(
            embeddings_df, index=IndexSettings(shard_size=128)
        ).collect()
    )
    adjacency = build_adjacency_matrix(vectors)
    expected = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert {row.vec_id: row.component_id for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_audit_widens_index_when_recall_is_low(frame):
    base = generate_unit_vectors(0, 600)
    vectors = np.vstack(
        [base, l2_normalize(base + 0.47 * generate_unit_vectors(1, 600))]
    )
    embeddings_df = frame(EMBEDDING_SCHEMA, *enumerate(vectors.tolist()))
    exact_counts = build_adjacency_matrix(vectors).sum(axis=1)
    index_options = {"shard_size": 128, "overlap": 1, "audit_every": 3}
    with pytest.raises(RuntimeError, match="recall"):
        embedding_duplicates(
            embeddings_df, index=IndexSettings(**index_options, attempts=1)
        )
    actual = sorted(
        embedding_duplicates(
            embeddings_df, index=IndexSettings(**index_options)
        ).collect()
    )
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= exact_counts
    ).all() and n_links.sum() >= 0.93 * exact_counts.sum() > 0


def test_audit_covers_all_queries_across_multiple_blocks(frame):
    base = generate_unit_vectors(0, 300)
    vectors = np.vstack(
        [base, l2_normalize(base + 0.47 * generate_unit_vectors(1, 300))]
    )
    embeddings_df = frame(EMBEDDING_SCHEMA, *enumerate(vectors.tolist()))
    exact_counts = build_adjacency_matrix(vectors).sum(axis=1)
    low_recall_settings = IndexSettings(
        shard_size=64, overlap=1, audit_every=3, audit_block=70, min_recall=0
    )
    actual = sorted(
        embedding_duplicates(embeddings_df, index=low_recall_settings).collect()
    )
    recalls = [
        row.n_links / exact_count
        for row, exact_count in zip(actual[::3], exact_counts[::3])
        if exact_count
    ]
    assert 0 < np.mean(recalls) < 1
    assert actual[0].audited_recall == pytest.approx(np.mean(recalls))


def test_link_found_in_any_cell_is_counted_once(frame, monkeypatch):
    # Using so few cells forces them to be split, and a low-recall search misses links across splits.
    monkeypatch.setattr(
        ResidualQuantizer,
        "fit",
        lambda vectors, _, fit=ResidualQuantizer.fit: fit(vectors, 6),
    )
    base = generate_unit_vectors(0, 600)
    vectors = np.vstack(
        [base, l2_normalize(base + 0.4 * generate_unit_vectors(1, 600))]
    )
    low_recall_settings = IndexSettings(shard_size=128, degree=3, beam=3, min_recall=0)
    actual = embedding_duplicates(
        frame(EMBEDDING_SCHEMA, *enumerate(vectors.tolist())), index=low_recall_settings
    ).collect()
    component_sizes = Counter(row.component_id for row in actual)
    assert max(component_sizes.values()) == 2
    assert (
        sum(row.n_links != component_sizes[row.component_id] - 1 for row in actual) == 0
    )


def test_recall_is_null_without_ground_truth_links(frame):
    result_df = embedding_duplicates(
        frame(EMBEDDING_SCHEMA, (0, [1.0, 0.0]), (1, [0.0, 1.0]))
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert [row.audited_recall for row in result_df.collect()] == [None, None]


def test_greedy_search_finds_nearest_neighbour():
    vectors = generate_unit_vectors(0, 800)
    queries = generate_unit_vectors(1, 200).astype(np.float32)
    nearest_indices = NeighbourGraph.build(vectors, 16, 24, 1.2).search(queries, 24)[
        :, 0
    ]
    assert np.mean(nearest_indices == (queries @ vectors.T).argmax(axis=1)) >= 0.9


def test_quantizer_supports_more_cells_than_centroids():
    quantizer = ResidualQuantizer.fit(generate_unit_vectors(0, 4000), 5000)
    cell_ids = quantizer.nearest(pa.array(generate_unit_vectors(1, 4000).tolist()), 3)
    assert (
        len(np.unique(cell_ids)) > 2 * len(quantizer.coarse)
        and (np.diff(cell_ids) > 0).all()
    )


def test_oversized_vector_is_truncated_to_median_dimension():
    vectors = pa.array([*[[3.0, 4.0]] * 50_000, [2.0], [1.0] * 1_000_000])
    normalized = normalize_vectors(vectors, get_median_dimension(vectors))
    assert normalized[-3:] == pytest.approx(
        np.array([[0.6, 0.8], [1, 0], [0.001, 0.001]])
    )


def test_handles_edge_case_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, *[(100, [0.0, 1.0])] * 2]
    actual = Counter(
        row[:4]
        for row in embedding_duplicates(frame(EMBEDDING_SCHEMA, *rows)).collect()
    )
    singleton_rows = [(i, 0, i, True) for i in [*range(12), 22]]
    linked_rows = [(20, 1, 20, True), (21, 1, 20, False), *[(100, 1, 100, True)] * 2]
    assert actual == Counter([*singleton_rows, *linked_rows, (None, 0, None, False)])


def test_empty_input_and_empty_audit_sample(frame):
    assert embedding_duplicates(frame(EMBEDDING_SCHEMA)).collect() == []
    assert embedding_duplicates(frame(EMBEDDING_SCHEMA, (1, [1.0]))).first()[:4] == (
        1,
        0,
        1,
        True,
    )
