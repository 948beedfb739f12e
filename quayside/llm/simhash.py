"""SimHash near-duplicate detection using a meet-in-the-middle search of the Hamming ball.

Two fingerprints within the search radius share a variant that lies within half the radius of both.
All such variants are generated for each distinct fingerprint, and fingerprints that share one are
verified and linked. No variant can become a hot key: only the fingerprints in its own ball generate
it, once each.

Variants are generated after the shuffle. A variant's shard is determined by the parities of a few
sets of its bits, and flipping a bit changes only one parity. A fingerprint's thousands of variants
therefore fall into a few dozen shards, and Spark shuffles only the fingerprint to each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit, shiftleft, struct
from xxhash import xxh64_intdigest

from quayside.frames import union_all
from quayside.llm.common.arrays import (
    argsort_hashes,
    ranges,
    row_hashes,
    runs,
    segment_offsets,
)
from quayside.llm.common.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contracted,
)
from quayside.llm.common.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    unpack_documents,
    pack_documents,
)
from quayside.llm.common.words import (
    get_string_buffers,
    split_words,
    split_batches_by_text_size,
)
from quayside.llm.common.workspace import Workspace, stored

BITS = 64
SEED = 42
# A Hamming ball of radius 3 has 43,745 variants; radius 4 has fifteen times as many.
MAX_DISTANCE = 6
# Each shard is processed by one task. The node limit applies when the ball has few variants.
_VARIANTS_PER_SHARD = 1 << 24
_NODES_PER_SHARD = 1 << 16
# Parities under six arbitrary bit masks split a shard into 64 buckets, one in memory at a time.
_BUCKET_BITS = row_hashes(np.arange(6))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's doc_id, document key and 64-bit SimHash fingerprint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text with fewer than `shingle_words` words is a single shingle, and a text
    without words has fingerprint 0.
    """
    fingerprint_batches = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_keyed_text(docs).mapInArrow(
        fingerprint_batches, f"doc_id long, {DOC_KEY_SCHEMA}, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, passes: int = 4
) -> DataFrame:
    """Return each row's doc_id, document key, fingerprint, root and component_id.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. In each connected
    component, root is the smallest fingerprint and component_id is the smallest doc_id (null only
    if all are null). Texts without words form one group. Shards are searched in up to `passes`
    sequential passes, which reduces peak disk usage without changing the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    with Workspace(docs.sparkSession, "simhash") as workspace:
        nodes = workspace.table(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("id")
            )
        )
        edge_dfs = [
            workspace.table(edges)
            for edges in _generate_edges(nodes, _HammingBall(max_distance), passes)
        ]
        components = find_connected_components(nodes, union_all(edge_dfs))
    return fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, choosing the smallest doc_id."""
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", *DOC_KEY_COLUMNS)).alias(
        "first"
    )
    representatives = (
        find_near_duplicate_groups(docs, **kwargs).groupBy("root").agg(first_doc)
    )
    keys = stored(
        representatives.select(*(f"first.{name}" for name in DOC_KEY_COLUMNS))
    )
    return unpack_documents(
        pack_documents(docs).dropDuplicates(DOC_KEY_COLUMNS).join(keys, DOC_KEY_COLUMNS)
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        hashes, counts = _hash_shingles(batch["text"], shingle_words)
        fingerprints = pa.array(_majority_bits(hashes, counts))
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    content, offsets = get_string_buffers(
        pc.binary_join_element_wise(words, empty, space)
    )
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = ranges(segment_offsets(n_words), counts)
    bounds = zip(
        offsets[first_words].data,
        (offsets[first_words + np.repeat(widths, counts)] - 1).data,
    )
    normalized_text = content.tobytes()
    hashes = (
        xxh64_intdigest(normalized_text[start:stop], SEED) for start, stop in bounds
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes.

    Counting byte values rather than individual bits takes 8 passes instead of 64.
    """
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


class _HammingBall:
    """All XOR masks of up to ceil(`max_distance` / 2) bits, with their lowest and highest bits."""

    def __init__(self, max_distance: int) -> None:
        sizes = range(ceil(max_distance / 2) + 1)
        flips = [bits for size in sizes for bits in combinations(range(BITS), size)]
        self.max_distance = max_distance
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in flips], np.uint64
        )
        self.lowest = np.array([min(bits, default=BITS) for bits in flips])
        self.highest = np.array([max(bits, default=-1) for bits in flips])


def _generate_edges(
    nodes: DataFrame, ball: _HammingBall, passes: int
) -> Iterator[DataFrame]:
    shard_masks = _build_shard_masks(nodes.count(), ball)
    n_shards = 1 << len(shard_masks)
    shards_per_pass = ceil(n_shards / passes)
    # Repartition explicitly: Spark would size tasks by the fingerprints, which are thousands of
    # times smaller than their variants.
    repartitioned = nodes.select("node").repartition(shards_per_pass, "node")
    sharded_nodes = _with_shards(repartitioned, ball, shard_masks)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        buckets = _variants_by_bucket(shard, ball, shard_masks)
        return pa.Table.from_batches(
            contracted(_build_bucket_edges(*bucket, ball) for bucket in buckets)
        )

    for first_shard in range(0, n_shards, shards_per_pass):
        pass_nodes = sharded_nodes.filter(
            col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        shards = pass_nodes.repartitionById(shards_per_pass, "shard").groupBy("shard")
        yield shards.applyInArrow(build_shard_edges, EDGE_SCHEMA)


def _build_shard_masks(n_nodes: int, ball: _HammingBall) -> np.ndarray:
    """Build enough disjoint bit masks for their parities to index the required shards."""
    nodes_per_shard = min(_VARIANTS_PER_SHARD // len(ball.masks), _NODES_PER_SHARD)
    n_masks = (n_nodes // nodes_per_shard).bit_length()
    bit_sets = (range(first_bit, BITS, n_masks) for first_bit in range(n_masks))
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _compute_parities(values: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return, for each value, an integer whose nth bit is the value's parity under the nth mask.

    The mapping is linear over XOR: `parities(a ^ b) == parities(a) ^ parities(b)`.
    """
    parities = np.zeros(len(values), np.int64)
    for position, mask in enumerate(masks):
        parities |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << position
    return parities


def _with_shards(
    nodes: DataFrame, ball: _HammingBall, shard_masks: np.ndarray
) -> DataFrame:
    """Return a (node, shard) row for every shard that contains a variant of the node."""
    base_shard = lit(0)
    for position, mask in enumerate(shard_masks.view(np.int64).tolist()):
        base_shard += shiftleft(bit_count(col("node").bitwiseAND(mask)) % 2, position)
    mask_parities = lit(np.unique(_compute_parities(ball.masks, shard_masks)).tolist())
    return (
        nodes.select("node", base_shard.alias("own"))
        .withColumn("step", explode(mask_parities))
        .selectExpr("node", "own ^ step AS shard")
    )


def _variants_by_bucket(
    shard: pa.Table, ball: _HammingBall, shard_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's variants by bucket, with the index of the mask that generated each one."""
    parity_masks = np.concatenate([_BUCKET_BITS, shard_masks])
    fingerprints = shard["node"].to_numpy().view(np.uint64)
    base_buckets, mask_parities = _compute_parities(
        fingerprints, parity_masks
    ), _compute_parities(ball.masks, parity_masks)
    order = np.argsort(base_buckets)
    fingerprints, base_buckets = fingerprints[order], base_buckets[order]
    n_buckets = 1 << len(_BUCKET_BITS)
    first_bucket = shard["shard"][0].as_py() * n_buckets
    for bucket in range(first_bucket, first_bucket + n_buckets):
        # Each mask maps exactly one source bucket to this bucket.
        starts, stops = (
            np.searchsorted(base_buckets, bucket ^ mask_parities, side)
            for side in ("left", "right")
        )
        flips = np.repeat(np.arange(len(mask_parities)), stops - starts)
        yield fingerprints[ranges(starts, stops - starts)] ^ ball.masks[flips], flips


def _build_bucket_edges(
    variants: np.ndarray, flips: np.ndarray, ball: _HammingBall
) -> pa.RecordBatch:
    """Link fingerprints that share a variant to the one nearest that variant, not pairwise."""
    order = argsort_hashes(row_hashes(variants))
    _, sizes = runs(variants[order])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[_is_canonical_match(variants[order], flips[order], ball)]
    order = order[np.lexsort((flips[order], variants[order]))]
    fingerprints = variants[order] ^ ball.masks[flips[order]]
    starts, sizes = runs(variants[order])
    nearest = np.repeat(fingerprints[starts], sizes)
    is_match = (fingerprints != nearest) & (
        np.bitwise_count(fingerprints ^ nearest) <= ball.max_distance
    )
    return pa.record_batch(
        {
            "node": fingerprints[is_match].view(np.int64),
            "parent": nearest[is_match].view(np.int64),
        }
    )


def _is_canonical_match(
    variants: np.ndarray, flips: np.ndarray, ball: _HammingBall
) -> np.ndarray:
    """Return a mask that drops redundant matches, as a close pair can share 100 or more variants.

    Every such pair has a canonical match, in which one fingerprint flips the lower of their
    differing bits and the other flips the rest.
    """
    starts, sizes = runs(variants)
    lowest = ball.lowest[flips]
    highest = ball.highest[flips]
    flips_lower_bits = highest < np.repeat(np.maximum.reduceat(lowest, starts), sizes)
    flips_upper_bits = lowest > np.repeat(np.minimum.reduceat(highest, starts), sizes)
    return flips_lower_bits | flips_upper_bits
