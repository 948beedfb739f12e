"""Count tables keyed by 64-bit hash, stored as sorted arrays that tasks write and memory-map."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from quayside.llm.common.arrays import groups, row_hashes


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of `width` counts per hash, sharded into files by the leading hash bits.

    The next bits select a bucket of at most about 16 entries, and only the following `key_bits` are
    stored. With 32-bit keys, the false positive rate is 1 in 250 million, regardless of table size.
    """

    prefix: str
    shard_bits: int
    width: int
    key_bits: int = 32

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.shard_bits)

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from sorted, distinct hashes. Idempotent across task retries."""
        bucket_bits = (len(hashes) // 16).bit_length()
        buckets, keys = self.split(hashes, bucket_bits)
        bucket_sizes = np.bincount(buckets, minlength=1 << bucket_bits)
        # Dictionary-encode the rows of counts, since few of them are distinct.
        encoded = pa.array(row_hashes(*columns)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        arrays = {
            "bounds": np.append(0, np.cumsum(bucket_sizes)).astype(np.uint32),
            "keys": keys,
            "codes": codes.astype(np.min_scalar_type(len(unique_indices))),
            "counts": np.concatenate(
                [column[unique_indices].astype(np.int64) for column in columns]
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(x)], x)
                for name, x in arrays.items()
            }
        )
        filesystem, path = self._file(shard)
        temp_path = f"{path}.{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def mapped(self, shard: int) -> Shard:
        """Memory-map a shard. Remote shards are downloaded first, once per executor."""
        filesystem, path = self._file(shard)
        if not isinstance(filesystem, fs.LocalFileSystem):
            path = _get_local_copy(filesystem, path)
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        bounds, keys, codes, counts = (
            column.values.to_numpy() for column in batch.columns
        )
        return Shard(
            bounds, keys, codes, counts.reshape(self.width, len(counts) // self.width)
        )

    def split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket index and stored key."""
        remaining_bits = hashes << self.shard_bits
        keys = (remaining_bits << bucket_bits >> (64 - self.key_bits)).astype(
            f"uint{self.key_bits}"
        )
        return (remaining_bits >> (64 - bucket_bits)).view(np.int64), keys

    def _file(self, shard: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.prefix}-{shard}.arrow")


@dataclass(frozen=True)
class Shard:
    """A loaded shard. Bucket b spans bounds[b]:bounds[b + 1]; entry i has counts[:, codes[i]]."""

    bounds: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @property
    def bucket_bits(self) -> int:
        return (len(self.bounds) - 2).bit_length()

    def find(
        self, buckets: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of matched keys, binary-searching all buckets at once."""
        positions = self.bounds[buckets].astype(np.int64)
        bucket_ends = self.bounds[buckets + 1]
        for power in reversed(range(int((bucket_ends - positions).max()).bit_length())):
            probes = positions + (1 << power)
            positions = np.where(
                (probes < bucket_ends) & (self.keys.take(probes, mode="clip") <= keys),
                probes,
                positions,
            )
        nonempty = np.flatnonzero(positions < bucket_ends)
        matches = nonempty[self.keys[positions[nonempty]] == keys[nonempty]]
        return matches, self.counts[:, self.codes[positions[matches]]]


class ShardReader:
    """A per-task table reader that lazily memory-maps shards."""

    def __init__(self, table: ShardedHashTable) -> None:
        self._table = table
        self._shards: dict[int, Shard] = {}

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return counts with shape (width, len(hashes)), using 0 for missing hashes."""
        result = np.zeros((self._table.width, len(hashes)), np.int64)
        for shard_id, query_indices in groups(self._table.shards_of(hashes)):
            if shard_id not in self._shards:
                self._shards[shard_id] = self._table.mapped(shard_id)
            shard = self._shards[shard_id]
            matches, counts = shard.find(
                *self._table.split(hashes[query_indices], shard.bucket_bits)
            )
            result[:, query_indices[matches]] = counts
        return result


def _get_local_copy(filesystem: fs.FileSystem, path: str) -> str:
    cache_key = (
        f"{filesystem.type_name}:{path}:{filesystem.get_file_info(path).mtime_ns}"
    )
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), xxh3_128_hexdigest(cache_key.encode())
    )
    if not os.path.exists(local_path):
        temp_path = os.path.abspath(f"{local_path}.{uuid4().hex}")
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path
