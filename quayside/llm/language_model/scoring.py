"""Score texts against a stored model in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.llm.common.arrays import row_hashes, segment_offsets
from quayside.llm.common.documents import select_keyed_text
from quayside.llm.common.words import split_batches_by_text_size
from quayside.llm.language_model.hash_arrays import ShardReader
from quayside.llm.language_model.model import (
    LanguageModel,
    ModelTables,
    tokenize_and_hash,
    build_token_stream,
)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, unigram_score, score and perplexity for each row.

    `score` is the log10 probability of the whole text. `unigram_score` is the same measure under a
    unigram baseline with add-one smoothing. Both treat all out-of-vocabulary words as one extra
    type. A null or empty text has only the END token, and duplicate rows get the same scores.
    """
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    score_partition = partial(_score_batches, tables=model.tables)
    scored_df = (
        select_keyed_text(docs_df)
        .select("doc_id", "text")
        .mapInArrow(score_partition, schema)
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], tables: ModelTables
) -> Iterator[pa.RecordBatch]:
    vocab_reader = ShardReader(tables.vocabulary)
    ngram_readers = [ShardReader(table) for table in tables.grams]
    log_denominator = np.log10(tables.n_tokens + tables.n_types + 1)
    for batch in split_batches_by_text_size(batches):
        words, hashes = tokenize_and_hash(batch["text"])
        word_ids, frequencies = vocab_reader(row_hashes(hashes))
        n_tokens = words.counts + 1
        word_log_sums = np.bincount(
            words.owners(), np.log10(frequencies + 1)[words.codes], len(batch)
        )
        log_numerators = word_log_sums + np.log10(tables.n_texts + 1)
        probabilities = _compute_probabilities(
            *build_token_stream(words, word_ids, tables.order), ngram_readers, tables
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": words.total(frequencies > 0) + (tables.n_texts > 0),
                "unigram_score": log_numerators - n_tokens * log_denominator,
                "score": np.add.reduceat(
                    np.log10(probabilities), segment_offsets(n_tokens)
                ),
            }
        )


def _compute_probabilities(
    stream: np.ndarray,
    positions: np.ndarray,
    grams: Sequence[ShardReader],
    tables: ModelTables,
) -> np.ndarray:
    """Compute interpolated Kneser-Ney probabilities for the tokens at `positions`.

    Starting from the uniform distribution, each order redistributes its discounted mass according
    to the next lower order.
    """
    probabilities = np.full(len(positions), 1 / (tables.n_types + 1))
    context_stats = np.array(tables.empty_context)[:, None]
    for k, (reader, discounts) in enumerate(zip(grams, tables.discounts), start=1):
        counts = _lookup_ngram_counts(stream, k, reader)
        ngram_counts = counts[0, positions]
        context_totals = context_stats[0]
        discounted_counts = (
            ngram_counts - np.array([0, *discounts])[np.minimum(ngram_counts, 3)]
        )
        backoff_mass = sum(
            discount * n_ngrams
            for discount, n_ngrams in zip(discounts, context_stats[1:])
        )
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            context_totals,
            out=probabilities,
            where=context_totals > 0,
        )
        context_stats = counts[1:, positions - 1]
    return probabilities


def _lookup_ngram_counts(stream: np.ndarray, k: int, reader: ShardReader) -> np.ndarray:
    """Look up counts for the k-gram ending at each position. The first k - 1 are invalid."""
    if k == 1:
        encoded = pa.array(stream).dictionary_encode()
        return reader(row_hashes(encoded.dictionary.to_numpy()))[
            :, encoded.indices.to_numpy()
        ]
    return reader(row_hashes(*(np.roll(stream, lag) for lag in reversed(range(k)))))
