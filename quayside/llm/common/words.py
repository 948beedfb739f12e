"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.common.arrays import segment_sums

MAX_BATCH_TEXT_BYTES = 2 << 20


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most MAX_BATCH_TEXT_BYTES of text. Oversized rows get their own batch."""
    for batch in batches:
        offsets = np.append(0, np.cumsum(pc.binary_length(batch["text"]).to_numpy()))
        start = 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + MAX_BATCH_TEXT_BYTES, "right")
                - 1
            )
            stop = max(start + 1, int(max_stop))
            yield batch.slice(start, stop - start)
            start = stop


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    counts = segment_sums(non_empty, token_lists.value_lengths().to_numpy())
    return tokens if non_empty.all() else tokens.filter(non_empty), counts


class EncodedWords:
    """Dictionary-encoded words of a text batch, so each distinct word is processed only once."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.counts = split_words(texts)
        encoded = words.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()

    def distinct_bytes(self) -> list[bytes]:
        return (
            self.distinct.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `word_values` (one value per distinct word) over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.codes], self.counts)
