from random import Random

import numpy as np
import pyarrow as pa

from quayside.llm.common.arrays import argsort_hashes
from quayside.llm.common.components import find_connected_components
from quayside.llm.common.documents import sample_by_hash
from quayside.llm.common.words import (
    MAX_BATCH_TEXT_BYTES,
    split_words,
    split_batches_by_text_size,
)
from quayside.llm.common.workspace import Workspace
from quayside.paths import SharedPath
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpus import EDGE_CASE_ROWS, words_of


def test_argsort_hashes_sorts_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 3000, 1000).astype(np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_split_words_splits_on_ascii_whitespace_only():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    words, counts = split_words(pa.array(texts))
    assert words.to_pylist() == [word for text in texts for word in words_of(text)]
    assert counts.tolist() == [len(words_of(text)) for text in texts]


def test_split_batches_preserves_row_count_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["a", "b" * (MAX_BATCH_TEXT_BYTES + 1), "", "c"]})
    assert [len(chunk) for chunk in split_batches_by_text_size([batch])] == [1, 1, 2]


def test_connected_components_of_path_and_star_graphs_across_partitions(
    frame, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = Random(0).sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(200, 260))]
    nodes = [*path, *range(200, 261), 999]
    components_df = find_connected_components(
        frame("node long, id long", *zip(nodes, nodes)),
        frame("node long, parent long", *edges),
    )
    assert dict(components_df["node", "component_id"].collect()) == smallest_reachable(
        nodes, edges
    )


def test_sample_by_hash_caps_row_count_and_keeps_all_rows_of_small_input(spark):
    assert sample_by_hash(spark.range(5000), ["id"], 300).count() == 300
    assert sample_by_hash(spark.range(50), ["id"], 300).count() == 50


def test_workspace_deletes_files_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        file = SharedPath(spark, workspace.table(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()
