"""N-gram counting: one shuffle for the vocabulary, then one per order from highest to lowest.

Every shuffle is pre-aggregated and keyed by the hash of the full n-gram, so frequent words and
contexts do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, octet_length

from quayside.llm.common.arrays import row_hashes
from quayside.llm.common.documents import select_keyed_text
from quayside.llm.common.words import split_batches_by_text_size
from quayside.llm.common.workspace import Workspace
from quayside.llm.language_model.hash_arrays import ShardedHashTable, ShardReader
from quayside.llm.language_model.model import (
    FIRST_WORD,
    LanguageModel,
    ModelTables,
    tokenize_and_hash,
    build_token_stream,
)
from quayside.llm.language_model.tallies import (
    ARROW_BLOCK_SCHEMA,
    BLOCK_SCHEMA,
    TARGET_BATCH_ROWS,
    KeyCounts,
    from_blocks,
    rebatch_counts,
    concat_counts,
    to_blocks,
)
from quayside.paths import SharedPath
from quayside.scratch import new_scratch_dir

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BYTES_PER_VOCABULARY_ROW = 24


def train_language_model(
    docs_df: DataFrame,
    order: int = 3,
    output_dir: str | None = None,
    shard_rows: int = TARGET_BATCH_ROWS,
) -> LanguageModel:
    """Count all n-grams without pruning and write them to a new directory shared by all executors.

    A text's tokens are its ASCII-lowercased words plus an END token, so a null or empty text has
    one token. Duplicate rows are each counted. With no input rows, every token has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs_df.sparkSession
    corpus_df = select_keyed_text(docs_df).select("text")
    model_dir = (
        SharedPath(spark, output_dir)
        if output_dir
        else new_scratch_dir(spark, "language-model")
    )
    (model_dir / "_STARTED").create(b"")

    def make_table(
        name: str, n_rows: int, width: int, key_bits: int = 32
    ) -> ShardedHashTable:
        shard_bits = (n_rows // shard_rows).bit_length()
        return ShardedHashTable(
            f"{model_dir.uri()}/{name}", shard_bits, width, key_bits
        )

    n_texts, n_bytes = corpus_df.agg(count("*"), F.sum(octet_length("text"))).first()
    vocabulary = make_table(
        "words", (n_bytes or 0) // _TEXT_BYTES_PER_VOCABULARY_ROW, 2, key_bits=64
    )
    with Workspace(spark, "counting") as workspace:
        blocks = corpus_df.mapInArrow(
            partial(_build_word_blocks, vocabulary=vocabulary), BLOCK_SCHEMA
        )
        shard_stats_df = _apply_per_shard(
            blocks, vocabulary, _store_words, "uses long, words long"
        )
        n_occurrences, n_distinct_words = (
            workspace.table(shard_stats_df).agg(F.sum("uses"), F.sum("words")).first()
        )
        n_tokens = n_occurrences + n_texts

        grams = [
            make_table(f"{k}-grams", n_tokens, 5 if k < order else 1)
            for k in range(1, order + 1)
        ]
        count_ngrams = partial(_build_ngram_blocks, vocabulary=vocabulary, grams=grams)
        blocks = corpus_df.mapInArrow(count_ngrams, BLOCK_SCHEMA)
        for k in reversed(range(order)):
            write_shard = partial(_store_ngrams, lower=grams[:k])
            blocks = _apply_per_shard(blocks, grams[k], write_shard, BLOCK_SCHEMA)
        workspace.table(blocks)

    summaries = _summarise_ngram_counts(spark, grams)
    total, n_singletons, n_doubletons, *higher_bins = summaries[0]
    tables = ModelTables(
        vocabulary,
        grams,
        empty_context=[total, n_singletons, n_doubletons, sum(higher_bins)],
        discounts=[discounts(summary[1:5]) for summary in summaries],
        n_texts=n_texts,
        n_tokens=n_tokens,
        n_types=n_distinct_words + (n_texts > 0),
    )
    model = LanguageModel(str(model_dir), tables)
    model.save(spark)
    return model


def discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            c - (c + 1) * ratio * count_of_counts[c] / count_of_counts[c - 1]
            for c in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(FALLBACK_DISCOUNTS)


def _apply_per_shard(
    blocks: DataFrame, table: ShardedHashTable, write_shard: Callable, schema: str
) -> DataFrame:
    """Call `write_shard` with the blocks of every shard, including empty shards."""
    all_shards_df = blocks.sparkSession.range(table.n_shards, numPartitions=1).toDF(
        "shard"
    )
    return (
        blocks.unionByName(all_shards_df, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(
            lambda key, group: write_shard(table, key[0].as_py(), group["block"]),
            schema,
        )
    )


def _build_word_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: ShardedHashTable
) -> Iterator[pa.RecordBatch]:
    def count_words(batch: pa.RecordBatch) -> KeyCounts:
        words, hashes = tokenize_and_hash(batch["text"])
        return KeyCounts([hashes], [np.bincount(words.codes)])

    for key_counts in rebatch_counts(
        map(count_words, split_batches_by_text_size(batches))
    ):
        yield to_blocks(key_counts, vocabulary)


def _store_words(
    vocabulary: ShardedHashTable, shard: int, blocks: pa.ChunkedArray
) -> pa.Table:
    """Write a shard with word ids in descending frequency order, so n-grams compress well."""
    hashes, key_counts = from_blocks(blocks, n_keys=1, n_counts=1).summed()
    frequencies = key_counts.counts[0].astype(np.int64)
    word_ids = np.zeros(len(frequencies), np.int64)
    word_ids[np.argsort(-frequencies, kind="stable")] = (
        np.arange(len(frequencies)) * vocabulary.n_shards
    )
    vocabulary.write(shard, hashes, [FIRST_WORD + shard + word_ids, frequencies])
    return pa.table({"uses": [frequencies.sum()], "words": [len(frequencies)]})


def _build_ngram_blocks(
    batches: Iterable[pa.RecordBatch],
    vocabulary: ShardedHashTable,
    grams: Sequence[ShardedHashTable],
) -> Iterator[pa.RecordBatch]:
    vocab_reader = ShardReader(vocabulary)
    order = len(grams)

    def count_ngrams(batch: pa.RecordBatch) -> KeyCounts:
        words, hashes = tokenize_and_hash(batch["text"])
        stream, positions = build_token_stream(
            words, vocab_reader(row_hashes(hashes))[0], order
        )
        keys = [stream[positions - lag] for lag in reversed(range(order))]
        return KeyCounts(keys, [np.ones(len(positions), np.uint8)])

    for key_counts in rebatch_counts(
        map(count_ngrams, split_batches_by_text_size(batches))
    ):
        yield to_blocks(key_counts, grams[-1])


def _store_ngrams(
    table: ShardedHashTable,
    shard: int,
    blocks: pa.ChunkedArray,
    lower: Sequence[ShardedHashTable],
) -> pa.Table:
    """Write a shard and return its suffix and context counts for the next lower order."""
    hashes, key_counts = from_blocks(
        blocks, n_keys=len(lower) + 1, n_counts=table.width
    ).summed()
    table.write(shard, hashes, key_counts.counts)
    if not lower:
        return ARROW_BLOCK_SCHEMA.empty_table()
    is_observed = key_counts.counts[0] > 0
    keys = [column[is_observed] for column in key_counts.keys]
    counts = key_counts.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    suffix_counts = KeyCounts(keys[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    context_counts = KeyCounts(
        keys[:-1], [zeros, counts, counts == 1, counts == 2, counts >= 3]
    )
    return pa.Table.from_batches(
        [to_blocks(concat_counts([suffix_counts, context_counts]), lower[-1])]
    )


def _summarise_ngram_counts(
    spark: SparkSession, grams: Sequence[ShardedHashTable]
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with counts 1, 2, 3, 4 and 5+."""

    def summarise_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for k, table in enumerate(grams):
                shard = table.mapped(shard_id)
                counts = shard.counts[0][shard.codes]
                count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
                yield pa.record_batch(
                    {"k": [k], "sums": [np.append(counts.sum(), count_of_counts)]}
                )

    partial_sums_df = spark.range(grams[0].n_shards).mapInArrow(
        summarise_shards, "k long, sums array<long>"
    )
    sums = array(*(F.sum(col("sums")[i]) for i in range(6)))
    return [
        summary
        for _, summary in sorted(partial_sums_df.groupBy("k").agg(sums).collect())
    ]
