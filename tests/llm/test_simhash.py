import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest

from quayside.llm import simhash as search
from quayside.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import get_query_plan
from tests.llm.brute_force import simhash, smallest_reachable
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts by successive one-word edits, so distant texts match only transitively."""
    rng = Random(seed)
    words = generate_prose(seed, 300).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("max_distance, passes", [(4, 3), (3, 1), (0, 1)])
def test_groups_match_brute_force(documents, max_distance, passes):
    texts = [
        text for seed in range(4) for text in generate_near_duplicate_chain(seed, 25)
    ]
    rows = [
        *enumerate([*texts, texts[0].upper(), generate_prose(9, 8000)]),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    components = smallest_reachable(fingerprints, edges)

    def get_component_id(fingerprint: int) -> int | None:
        doc_ids = (
            i
            for (i, _), other in zip(rows, fingerprints)
            if components[other] == components[fingerprint]
        )
        return min((i for i in doc_ids if i is not None), default=None)

    groups_df = find_near_duplicate_groups(
        documents(rows), max_distance=max_distance, passes=passes
    )
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ) == (
        Counter(
            (doc_id, fingerprint, get_component_id(fingerprint))
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
        )
    )


@pytest.mark.parametrize("max_distance, passes", [(4, 3), (6, 1), (1, 1), (0, 1)])
def test_groups_are_independent_of_shard_count(
    documents, monkeypatch, max_distance, passes
):
    texts = [
        text for seed in range(4) for text in generate_near_duplicate_chain(seed, 25)
    ]
    docs_df = documents([*enumerate(texts), *EDGE_CASE_ROWS])
    single_shard_rows = find_near_duplicate_groups(
        docs_df, max_distance=max_distance, passes=1
    ).collect()
    monkeypatch.setattr(search, "_NODES_PER_SHARD", 8)
    multi_shard_rows = find_near_duplicate_groups(
        docs_df, max_distance=max_distance, passes=passes
    ).collect()
    assert Counter(multi_shard_rows) == Counter(single_shard_rows)


def test_near_duplicates_generate_each_variant_once_without_bucket_skew(frame):
    rng, ball = Random(1), search._HammingBall(4)
    fingerprints = [rng.getrandbits(63)]
    for bit in rng.sample(range(63), 9):
        fingerprints += [fingerprint ^ 1 << bit for fingerprint in fingerprints]
    fingerprints += [fingerprint - 2**63 for fingerprint in fingerprints]
    shard_masks = search._build_shard_masks(100_000, ball)
    sharded_nodes = search._with_shards(
        frame("node BIGINT", *zip(fingerprints)), ball, shard_masks
    ).toArrow()
    shards = [
        sharded_nodes.filter(pc.field("shard") == shard_id)
        for shard_id in sharded_nodes["shard"].unique()
    ]
    buckets = [
        variants
        for rows in shards
        for variants, _ in search._variants_by_bucket(rows, ball, shard_masks)
    ]

    expected = np.sort(
        (np.array(fingerprints).view(np.uint64)[:, None] ^ ball.masks).ravel()
    )
    assert np.array_equal(np.sort(np.concatenate(buckets)), expected)
    assert sum(len(np.unique(bucket)) for bucket in buckets) == len(np.unique(expected))
    assert max(map(len, buckets)) < 3 * len(expected) / len(buckets)


def test_shuffles_fingerprints_instead_of_variants(spark):
    nodes_df = spark.range(100_000).selectExpr("xxhash64(id) AS node")
    (edges_df,) = search._generate_edges(nodes_df, search._HammingBall(4), passes=1)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(edges_df)
    )
    assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs] == [
        ["node"],
        ["node", "shard"],
    ]


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_prose(1, 100)
    docs_df = documents([(None, text), (4, text), (3, text.upper()), *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs_df, passes=1)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [3, 9001, 9004, 9005, None, 9006, 9007, 9007, 9008]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
