"""Additive counts by key, with a compact serialisation format for shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from quayside.llm.common.arrays import groups, argsort_hashes, row_hashes, runs
from quayside.llm.language_model.hash_arrays import ShardedHashTable

BLOCK_SCHEMA = "shard long, block binary"
ARROW_BLOCK_SCHEMA = pa.schema({"shard": pa.int64(), "block": pa.binary()})
TARGET_BATCH_ROWS = 1_200_000


@dataclass(frozen=True)
class KeyCounts:
    """A batch of key columns and count columns, all stored as unsigned integers."""

    keys: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    def summed(self) -> tuple[np.ndarray, KeyCounts]:
        """Sum counts by key and return the sorted key hashes with the aggregated rows."""
        hashes = row_hashes(*self.keys)
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        starts, sizes = runs(hashes)
        first, last = order[starts], starts + sizes - 1
        totals = (
            np.cumsum(column[order], dtype=np.int64)[last] for column in self.counts
        )
        counts = [_downcast(np.diff(total, prepend=0)) for total in totals]
        return hashes[starts], KeyCounts(
            [column[first] for column in self.keys], counts
        )


def concat_counts(batches: Sequence[KeyCounts]) -> KeyCounts:
    """Concatenate batches of counts without aggregating them."""
    return KeyCounts(
        [np.concatenate(parts) for parts in zip(*(batch.keys for batch in batches))],
        [np.concatenate(parts) for parts in zip(*(batch.counts for batch in batches))],
    )


def rebatch_counts(batches: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Merge batches to about TARGET_BATCH_ROWS rows so pre-aggregation combines more keys."""
    pending: list[KeyCounts] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= TARGET_BATCH_ROWS:
            yield concat_counts(pending)
            pending = []
    if pending:
        yield concat_counts(pending)


def to_blocks(batch: KeyCounts, table: ShardedHashTable) -> pa.RecordBatch:
    """Pre-aggregate counts so each hot key takes one row, then serialise one block per shard."""
    hashes, batch = batch.summed()
    compressor = zstandard.ZstdCompressor(level=1)
    shards, blocks = [], []
    for shard, rows in groups(table.shards_of(hashes)):
        rows = rows[np.argsort(batch.keys[0][rows])]
        columns = [column[rows] for column in [*batch.keys, *batch.counts]]
        columns[0] = np.diff(columns[0], prepend=columns[0].dtype.type(0))
        shards.append(shard)
        blocks.append(_compress_columns(columns, compressor))
    return pa.record_batch([shards, blocks], ARROW_BLOCK_SCHEMA)


def from_blocks(blocks: pa.ChunkedArray, n_keys: int, n_counts: int) -> KeyCounts:
    """Deserialise blocks into a single batch, skipping null blocks."""
    empty_column = np.zeros(0, np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    batches = [KeyCounts([empty_column] * n_keys, [empty_column] * n_counts)]
    for block in blocks.drop_null():
        columns = _decompress_columns(block.as_py(), n_keys + n_counts, decompressor)
        columns[0] = _downcast(np.cumsum(columns[0], dtype=np.uint64))
        batches.append(KeyCounts(columns[:n_keys], columns[n_keys:]))
    return concat_counts(batches)


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


def _compress_columns(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Write a header of column byte widths, then compress each byte plane in separate blocks."""
    columns = [_downcast(column) for column in columns]
    stream = compressor.compressobj(size=sum(column.nbytes for column in columns))
    parts = [bytes(column.itemsize for column in columns)]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_columns(
    block: bytes, n_columns: int, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    widths = list(block[:n_columns])
    planes = np.frombuffer(decompressor.decompress(block[n_columns:]), np.uint8)
    by_column = np.split(planes.reshape(sum(widths), -1), np.cumsum(widths)[:-1])
    return [column.T.copy().view(f"u{len(column)}").ravel() for column in by_column]
