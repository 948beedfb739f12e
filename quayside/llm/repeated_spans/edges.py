"""Exact duplicate check for the windows that prefix doubling leaves unresolved."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quayside.llm.common.arrays import (
    window_coverage_mask,
    groups,
    argsort_hashes,
    ranges,
    row_hashes,
    runs,
)
from quayside.llm.common.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA
from quayside.llm.common.words import get_string_buffers, split_batches_by_text_size
from quayside.llm.common.workspace import Workspace, coalesce_by_row_count
from quayside.llm.repeated_spans.phrases import PhraseParams, hash_spans

# A phrase with more occurrences than this is a hot key: its windows are not sent to a single task.
HOT_USES = 4096
_WINDOWS_PER_BUCKET = 1 << 19
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, unique array<struct<first: long, count: long>>"
_WINDOW_TYPE = (
    "struct<id_hash: long, text_hash: long, start: long, hash: long, uses: long>"
)


def find_exact_spans(
    corpus: DataFrame,
    phrases: DataFrame,
    confirmed_spans: DataFrame,
    shape: PhraseParams,
    workspace: Workspace,
) -> DataFrame:
    """Return the key and all `spans` to remove for each document that may contain repeats."""
    n_phrases = phrases.count()

    def materialize(rows: DataFrame) -> DataFrame:
        return workspace.table(coalesce_by_row_count(rows, n_phrases))

    confirmed_spans = materialize(confirmed_spans)
    candidates = materialize(
        _collect_per_text(
            _find_candidate_windows(phrases, confirmed_spans, shape, materialize),
            "probes",
        )
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, first long, count long, rank long, hot boolean, text binary"
    )
    extract_segments = partial(_extract_segments, length=shape.length)
    segments = materialize(
        corpus.join(candidates, DOC_KEY_COLUMNS).mapInArrow(extract_segments, schema)
    )
    unique_runs = materialize(_find_unique_windows(segments, shape.length))
    unique_by_doc = unique_runs.groupBy(DOC_KEY_COLUMNS).agg(
        flatten(collect_list("unique")).alias("unique")
    )
    joined = (
        _collect_per_text(confirmed_spans, "proven")
        .join(candidates, DOC_KEY_COLUMNS, "full")
        .join(unique_by_doc, DOC_KEY_COLUMNS, "left")
    )
    schema = f"{DOC_KEY_SCHEMA}, spans array<struct<start: long, stop: long>>"
    return coalesce_by_row_count(joined, n_phrases).mapInArrow(
        partial(_resolve_spans, length=shape.length), schema
    )


def _find_candidate_windows(
    phrases: DataFrame,
    confirmed_spans: DataFrame,
    shape: PhraseParams,
    table: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the runs (first, count) of windows to compare, with the rank of their phrase.

    Windows of a unique phrase are unique, and windows inside confirmed spans cannot change the
    result. The rest are compared with every possible match, i.e. the windows of equal phrases.
    """
    first = greatest(col("stop") - shape.reach - shape.middle, lit(0)).cast("long")
    end = least(col("start") + shape.gap - shape.middle, col("size") - shape.length + 1)
    is_hot = (col("uses") > HOT_USES).alias("hot")
    window_runs = phrases.select(
        *DOC_KEY_COLUMNS,
        first.alias("first"),
        (end - first).alias("count"),
        "rank",
        is_hot,
    )
    window_runs = window_runs.filter(col("count") > 0).alias("owned")
    last_stop = col("first") + col("count") - 1 + shape.length
    within_span = [col("start") <= col("first"), last_stop <= col("stop")]
    same_doc = [
        col(f"owned.{name}") == col(f"proven.{name}") for name in DOC_KEY_COLUMNS
    ]
    unresolved = window_runs.join(
        confirmed_spans.alias("proven"), same_doc + within_span, "anti"
    )
    return window_runs.join(table(unresolved.select("rank").distinct()), "rank", "semi")


def _find_unique_windows(segments: DataFrame, length: int) -> DataFrame:
    """Return the runs of candidate windows that occur once, as one array per document and bucket.

    Segments are shuffled by phrase, which costs only a few bytes per window. Windows of hot phrases
    are instead pre-aggregated map-side and shuffled by window hash.
    """
    window_counts = dict(segments.groupBy("hot").sum("count").collect())
    n_regular_buckets, n_hot_buckets = (
        1 + window_counts.get(is_hot, 0) // _WINDOWS_PER_BUCKET
        for is_hot in (False, True)
    )

    def find_unique_in_segments(rows: pa.Table) -> pa.Table:
        return _find_unique_runs(
            _hash_windows(rows.combine_chunks().to_batches()[0], length)
        )

    def find_unique_in_blocks(rows: pa.Table) -> pa.Table:
        windows = pa.RecordBatch.from_struct_array(
            rows["windows"].combine_chunks().flatten()
        )
        return _find_unique_runs(_aggregate_by_hash(windows))

    by_phrase = (
        segments.filter(~col("hot"))
        .groupBy(pmod(xxhash64("rank"), lit(n_regular_buckets)))
        .applyInArrow(find_unique_in_segments, _RUN_SCHEMA)
    )
    build_blocks = partial(_build_window_blocks, length=length, n_buckets=n_hot_buckets)
    by_window = (
        segments.filter("hot")
        .mapInArrow(build_blocks, f"bucket long, windows array<{_WINDOW_TYPE}>")
        .groupBy("bucket")
        .applyInArrow(find_unique_in_blocks, _RUN_SCHEMA)
    )
    return by_phrase.union(by_window)


def _collect_per_text(rows: DataFrame, name: str) -> DataFrame:
    """Collect each document's rows into an array, whose size is bounded by the text length."""
    values = struct(
        *(column for column in rows.columns if column not in DOC_KEY_COLUMNS)
    )
    return rows.groupBy(DOC_KEY_COLUMNS).agg(collect_list(values).alias(name))


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate run, with the bytes its windows cover."""
    for batch in split_batches_by_text_size(batches):
        content, offsets = get_string_buffers(batch["text"])
        candidates = batch["probes"].flatten()
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["probes"].value_lengths().to_numpy()
        )
        starts = offsets[doc_indices] + candidates.field("first").to_numpy()
        stops = starts + candidates.field("count").to_numpy() + length - 1
        segments = (
            content[start:stop].tobytes()
            for start, stop in zip(starts.data, stops.data)
        )
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS}
            | {
                name: candidates.field(name)
                for name in ("first", "count", "rank", "hot")
            }
            | {"text": pa.array(segments, pa.binary())}
        )


def _hash_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the hash, occurrence count and one location of each distinct window in `segments`."""
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    _, first_indices, occurrences = np.unique(
        codes, return_index=True, return_counts=True
    )
    segments = segments.take(first_indices)
    content, offsets = get_string_buffers(segments["text"])
    first, count, rank = (
        segments[name].to_numpy() for name in ("first", "count", "rank")
    )
    starts = ranges(offsets[:-1], count)
    hashes = row_hashes(
        np.repeat(rank, count), hash_spans(content, starts, starts + length)
    )
    window_columns = {"start": ranges(first, count), "hash": hashes.view(np.int64)}
    doc_keys = {
        name: np.repeat(segments[name].to_numpy(), count) for name in DOC_KEY_COLUMNS
    }
    return _aggregate_by_hash(
        pa.record_batch(
            doc_keys | window_columns | {"uses": np.repeat(occurrences, count)}
        )
    )


def _aggregate_by_hash(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row per hash, in input order, with `uses` summed over all its rows."""
    hashes = windows["hash"].to_numpy().view(np.uint64)
    order = argsort_hashes(hashes)
    starts, _ = runs(hashes[order])
    occurrences = np.zeros(len(windows), np.int64)
    occurrences[order[starts]] = np.add.reduceat(
        windows["uses"].to_numpy()[order], starts
    )
    return (
        windows.drop_columns("uses")
        .append_column("uses", pa.array(occurrences))
        .filter(occurrences > 0)
    )


def _build_window_blocks(
    batches: Iterable[pa.RecordBatch], length: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        windows = _hash_windows(batch, length)
        buckets, row_indices = zip(
            *groups((windows["hash"].to_numpy() >> 16) % n_buckets)
        )
        offsets = np.cumsum([0, *map(len, row_indices)], dtype=np.int32)
        by_bucket = windows.take(np.concatenate(row_indices)).to_struct_array()
        blocks = pa.ListArray.from_arrays(offsets, by_bucket)
        yield pa.record_batch({"bucket": list(buckets), "windows": blocks})


def _find_unique_runs(windows: pa.RecordBatch) -> pa.Table:
    unique = windows.filter(windows["uses"].to_numpy() == 1)
    run_keys = unique["start"].to_numpy() - np.arange(len(unique))
    starts, counts = runs(
        row_hashes(*(unique[name].to_numpy() for name in DOC_KEY_COLUMNS), run_keys)
    )
    doc_hashes = row_hashes(
        *(unique[name].to_numpy()[starts] for name in DOC_KEY_COLUMNS)
    )
    order = argsort_hashes(doc_hashes)
    first_windows, (doc_offsets, _) = unique.take(starts[order]), runs(
        doc_hashes[order]
    )
    unique_runs = pa.StructArray.from_arrays(
        [first_windows["start"], counts[order]], ["first", "count"]
    )
    runs_by_doc = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(unique_runs)).astype(np.int32), unique_runs
    )
    return pa.table(
        {name: first_windows[name].take(doc_offsets) for name in DOC_KEY_COLUMNS}
        | {"unique": runs_by_doc}
    )


def _resolve_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in batches:
        rows = zip(batch["proven"], batch["probes"], batch["unique"])
        spans = pa.array(
            [_compute_removed_spans(*row, length) for row in rows], span_type
        )
        yield batch.select(DOC_KEY_COLUMNS).append_column("spans", spans)


def _compute_removed_spans(
    confirmed_spans: pa.ListScalar,
    candidates: pa.ListScalar,
    unique: pa.ListScalar,
    length: int,
) -> list[tuple[int, int]]:
    """Merge a document's confirmed spans with its non-unique candidate windows."""

    def get_window_starts(window_runs: pa.ListScalar) -> np.ndarray:
        return ranges(
            *(window_runs.values.field(name).to_numpy() for name in ("first", "count"))
        )

    spans = [(span["start"], span["stop"]) for span in confirmed_spans.as_py() or []]
    if not candidates.is_valid:
        return sorted(spans)
    candidate_starts = get_window_starts(candidates)
    is_repeated = np.zeros(
        max([candidate_starts.max() + length, *(stop for _, stop in spans)]), bool
    )
    is_repeated[candidate_starts] = True
    if unique.is_valid:
        is_repeated[get_window_starts(unique)] = False
    removal_mask = window_coverage_mask(is_repeated, length)
    for start, stop in spans:
        removal_mask[start:stop] = True
    boundaries = np.flatnonzero(
        np.diff(removal_mask, prepend=False, append=False)
    ).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))
