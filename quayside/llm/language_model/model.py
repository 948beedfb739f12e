"""Tokenization and model metadata shared by training and scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from quayside.llm.common.arrays import ranges, segment_offsets
from quayside.llm.common.words import EncodedWords
from quayside.llm.language_model.hash_arrays import ShardedHashTable
from quayside.paths import SharedPath

UNKNOWN, START, END, FIRST_WORD = range(4)
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class ModelTables:
    """The stored count tables and their summary statistics.

    The vocabulary holds each word's id and frequency. grams[k - 1] holds each k-gram's count: the
    raw frequency at the highest order, and the continuation count (distinct preceding words) at
    lower orders. Lower orders also hold four context statistics: the total count of the n-grams
    that extend the k-gram, and how many of those have a count of 1, 2 and 3+.
    """

    vocabulary: ShardedHashTable
    grams: Sequence[ShardedHashTable]
    empty_context: Sequence[int]
    discounts: Sequence[Sequence[float]]
    n_texts: int
    n_tokens: int
    n_types: int

    @property
    def order(self) -> int:
        return len(self.grams)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in a directory that all executors can read."""

    folder: str
    tables: ModelTables

    def save(self, spark: SparkSession) -> None:
        metadata = json.dumps(asdict(self.tables)).encode()
        (SharedPath(spark, self.folder) / _METADATA_FILE).create(metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        metadata = json.loads(
            (SharedPath(spark, model_dir) / _METADATA_FILE).read_bytes()
        )
        metadata["vocabulary"] = ShardedHashTable(**metadata["vocabulary"])
        metadata["grams"] = [ShardedHashTable(**table) for table in metadata["grams"]]
        return cls(model_dir, ModelTables(**metadata))


def tokenize_and_hash(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the ASCII-lowercased words and a hash of each distinct word."""
    words = EncodedWords(pc.ascii_lower(texts))
    return words, np.fromiter(map(xxh3_64_intdigest, words.distinct_bytes()), np.uint64)


def build_token_stream(
    words: EncodedWords, word_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token stream and the positions of its non-padding tokens.

    Each text's word ids are left-padded with `order - 1` START tokens and followed by END.
    """
    lengths = words.counts + order
    starts = segment_offsets(lengths) + order - 1
    stream = np.full(
        lengths.sum(), START, np.min_scalar_type(word_ids.max(initial=END))
    )
    stream[ranges(starts, words.counts)] = word_ids[words.codes]
    stream[starts + words.counts] = END
    return stream, ranges(starts, words.counts + 1)
