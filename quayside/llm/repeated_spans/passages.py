"""Detect repeated passages by word count, regardless of their length in bytes.

Each window of words is anchored by its minimizer: the lowest hash among its n-grams of half the
window length. Equal windows have equal anchors and adjacent windows usually share one, so there are
few anchors to shuffle, and only windows with a repeated anchor are compared. If an anchor's windows
contain the same words at every occurrence, as in exact duplicates, they are merged into one long
window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array, struct
from xxhash import xxh3_64_intdigest

from quayside.llm.common.arrays import ranges, row_hashes, runs, segment_offsets
from quayside.llm.common.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA
from quayside.llm.common.words import (
    EncodedWords,
    get_string_buffers,
    split_batches_by_text_size,
)
from quayside.llm.common.workspace import Workspace

# Windows sorted by start are also sorted by stop, so comparing adjacent windows is sufficient.
_MERGE_SPANS_SQL = """zip_with(
    filter(found, (w, i) -> i = 0 OR w.start > get(found, i - 1).stop),
    filter(found, (w, i) -> i = size(found) - 1 OR w.stop < get(found, i + 1).start),
    (a, b) -> named_struct('start', a.start, 'stop', b.stop))"""


def find_passage_spans(
    corpus: DataFrame, n_words: int, workspace: Workspace
) -> DataFrame:
    """Return the key and `passages` (start, stop) of documents with a repeated `n_words`-gram."""

    def filter_repeated(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        duplicate_hashes = (
            df.groupBy("hash")
            .agg(count("*").alias("uses"), *extra_aggs)
            .filter("uses > 1")
        )
        # Materialize so that adaptive execution can split a skewed passage in the join.
        return df.join(
            workspace.table(duplicate_hashes.drop("uses")),
            "hash",
            "inner" if extra_aggs else "semi",
        )

    schema = f"{DOC_KEY_SCHEMA}, hash long, first long, count long, context long"
    anchors = workspace.table(
        corpus.mapInArrow(partial(_find_anchors, n_words=n_words), schema)
    )
    same_context = (F.min("context") == F.max("context")).alias("alike")
    candidate_runs = collect_set(struct("first", "count", "alike")).alias("probes")
    candidates = workspace.table(
        filter_repeated(anchors, same_context)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(candidate_runs)
    )
    workspace.drop(anchors)
    schema = f"{DOC_KEY_SCHEMA}, hash long, start long, stop long"
    windows = corpus.join(candidates, DOC_KEY_COLUMNS).mapInArrow(
        partial(_hash_windows, n_words=n_words), schema
    )
    windows = filter_repeated(workspace.table(windows))
    sorted_spans = sort_array(collect_set(struct("start", "stop"))).alias("found")
    return (
        windows.groupBy(DOC_KEY_COLUMNS)
        .agg(sorted_spans)
        .select(*DOC_KEY_COLUMNS, expr(_MERGE_SPANS_SQL).alias("passages"))
    )


def _find_anchors(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit each run (first, count) of windows that share an anchor, with a hash of its context."""
    ngram_size = n_words // 2 + 1
    for batch in split_batches_by_text_size(batches):
        words = EncodedWords(batch["text"])
        hashes = _hash_word_ngrams(words, ngram_size)
        anchor_indices = _sliding_argmin(hashes, n_words - ngram_size + 1)
        doc_indices = words.owners()
        valid_starts = np.flatnonzero(
            doc_indices[: len(anchor_indices)] == doc_indices[n_words - 1 :]
        )
        run_starts, counts = runs(anchor_indices[valid_starts])
        first_windows = valid_starts[run_starts]
        # The first and last n-grams, together with the anchor, cover every word of the run.
        boundary_hashes = (
            hashes[first_windows],
            hashes[first_windows + counts - 1 + n_words - ngram_size],
        )
        yield pa.record_batch(
            {
                name: batch[name].take(doc_indices[first_windows])
                for name in DOC_KEY_COLUMNS
            }
            | {
                "hash": hashes[anchor_indices[first_windows]].view(np.int64),
                "first": first_windows
                - segment_offsets(words.counts)[doc_indices[first_windows]],
                "count": counts,
                "context": row_hashes(
                    *boundary_hashes,
                    anchor_indices[first_windows] - first_windows,
                    counts,
                ).view(np.int64),
            }
        )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit the hash and byte range (start, stop) of each candidate window."""
    for batch in split_batches_by_text_size(batches):
        words, candidates = EncodedWords(batch["text"]), batch["probes"].flatten()
        first_windows, counts = (
            candidates.field(name).to_numpy() for name in ("first", "count")
        )
        n_merged = (counts - 1) * candidates.field("alike").to_numpy(
            zero_copy_only=False
        )
        counts = counts - n_merged
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["probes"].value_lengths().to_numpy()
        )
        first_words = ranges(
            segment_offsets(words.counts)[doc_indices] + first_windows, counts
        )
        last_words = first_words + np.repeat(n_merged, counts) + n_words - 1
        doc_indices = np.repeat(doc_indices, counts)
        content, offsets = get_string_buffers(batch["text"])
        non_space_offsets = np.flatnonzero(
            (content != 32) & ((content < 9) | (content > 13))
        )
        word_lengths = np.diff(get_string_buffers(words.distinct)[1])[words.codes]
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS}
            | {
                "hash": _hash_word_ngrams(words, n_words)[first_words].view(np.int64),
                "start": non_space_offsets[segment_offsets(word_lengths)[first_words]]
                - offsets[doc_indices],
                "stop": non_space_offsets[np.cumsum(word_lengths)[last_words] - 1]
                + 1
                - offsets[doc_indices],
            }
        )


def _hash_word_ngrams(words: EncodedWords, length: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct_bytes()), np.uint64)
    return _sliding_reduce(word_hashes[words.codes], length, row_hashes)


def _sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `length` hashes."""
    indices = np.arange(len(hashes))
    return _sliding_reduce(
        indices, length, lambda a, b: np.where(hashes[a] <= hashes[b], a, b)
    )


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `length` values by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
