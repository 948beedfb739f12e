"""Content-defined chunking: split texts into phrases at boundaries set only by nearby bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from quayside.llm.common.arrays import runs
from quayside.llm.common.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA
from quayside.llm.common.words import get_string_buffers, split_batches_by_text_size

_GRAM_BYTES = 8
_SCAN_BYTES = 1 << 16


@dataclass(frozen=True)
class PhraseParams:
    """Phrase chunking parameters for windows of `length` bytes.

    Boundaries are at most `gap` bytes apart. Two consecutive boundaries are determined by the bytes
    from `gap` before the second to `reach` after the first, which form the span of their phrase. A
    window is assigned to the phrase holding its byte at offset `middle` and contains that phrase's
    span, so equal windows map to equal phrases.
    """

    length: int

    def __post_init__(self) -> None:
        if self.length < 3 * _GRAM_BYTES:
            raise ValueError(f"repeats must be at least {3 * _GRAM_BYTES} bytes long")

    @property
    def gap(self) -> int:
        return self.length // 3

    @property
    def reach(self) -> int:
        return self.gap + _GRAM_BYTES

    @property
    def middle(self) -> int:
        return (self.length - _GRAM_BYTES) // 2


def split_into_phrases(corpus: DataFrame, shape: PhraseParams) -> DataFrame:
    """Return each phrase's document key, text size, number, span (start, stop) and hash (name)."""
    schema = f"{DOC_KEY_SCHEMA}, size int, number int, start int, stop int, name long"
    return corpus.mapInArrow(partial(_extract_phrases, shape=shape), schema)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    text = content.tobytes()
    hashes = (
        xxh3_64_intdigest(text[start:stop])
        for start, stop in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _extract_phrases(
    batches: Iterable[pa.RecordBatch], shape: PhraseParams
) -> Iterator[pa.RecordBatch]:
    """Emit only phrases whose span lies within one document, so adjacent rows have no effect."""
    for batch in split_batches_by_text_size(batches):
        content, offsets = get_string_buffers(batch["text"])
        boundaries = _find_boundaries(content, shape.gap)
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        starts = boundaries[1:] - shape.gap
        stops = boundaries[:-1] + shape.reach
        valid_indices = np.flatnonzero(
            (starts >= offsets[doc_indices]) & (stops <= offsets[doc_indices + 1])
        )
        doc_indices, starts, stops = (
            doc_indices[valid_indices],
            starts[valid_indices],
            stops[valid_indices],
        )
        position_columns = {
            "size": np.diff(offsets)[doc_indices],
            "number": valid_indices
            - np.searchsorted(boundaries[1:] - shape.gap, offsets)[doc_indices],
            "start": starts - offsets[doc_indices],
            "stop": stops - offsets[doc_indices],
        }
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS}
            | {
                name: values.astype(np.int32)
                for name, values in position_columns.items()
            }
            | {"name": hash_spans(content, starts, stops)}
        )


def _find_boundaries(content: np.ndarray, gap: int) -> np.ndarray:
    """Find the minimizer offsets: the leftmost lowest-hashing 8-gram in every `gap` positions."""
    chunk_boundaries = [np.zeros(0, np.int64)]
    for start in range(0, len(content) - gap - _GRAM_BYTES + 2, _SCAN_BYTES):
        chunk = content[start : start + _SCAN_BYTES + gap + _GRAM_BYTES - 2]
        ngrams = np.ndarray(len(chunk) - _GRAM_BYTES + 1, "<u8", chunk, strides=(1,))
        minimizers = ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32
        minimizers |= np.arange(len(ngrams), dtype=np.uint64)
        width = 1
        while width < gap:
            step = min(width, gap - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        chunk_boundaries.append(
            start + (minimizers[runs(minimizers)[0]] & 0xFFFFFFFF).astype(np.int64)
        )
    boundaries = np.concatenate(chunk_boundaries)
    return boundaries[runs(boundaries)[0]]
