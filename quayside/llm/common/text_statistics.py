"""Per-document text statistics used by the quality rules and the quality ranker."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from quayside.llm.common.arrays import (
    window_coverage_mask,
    argsort_hashes,
    row_hashes,
    runs,
    segment_sums,
)
from quayside.llm.common.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_text,
)
from quayside.llm.common.words import (
    EncodedWords,
    get_string_buffers,
    split_batches_by_text_size,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_letters": "ASCII letters, and all code points beyond ASCII",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words with a small letter and at most one character that is no letter",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, the document key and STATISTICS per row. All counts are 0 for blank text."""
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return select_keyed_text(docs).mapInArrow(
        _compute_batch_statistics, f"doc_id long, {DOC_KEY_SCHEMA}, {stats_schema}"
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two statistics, or null if the denominator is 0."""
    return try_divide(col(numerator), col(denominator))


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words = EncodedWords(batch["text"])
        stats = (
            _compute_character_statistics(words)
            | _compute_repetition_statistics(words)
            | _compute_line_statistics(batch["text"])
        )
        key_columns = {name: batch[name] for name in ["doc_id", *DOC_KEY_COLUMNS]}
        yield pa.record_batch(key_columns | {name: stats[name] for name in STATISTICS})


def _compute_character_statistics(words: EncodedWords) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(words.distinct)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(byte_values))
        return segment_sums(byte_mask[data], np.diff(offsets))

    n_chars = pc.utf8_length(words.distinct).to_numpy()
    n_upper = count_bytes(string.ascii_uppercase.encode())
    n_lower = count_bytes(string.ascii_lowercase.encode())
    n_non_ascii = count_bytes(bytes(range(0xC0, 0x100)))
    n_letters = n_upper + n_lower + n_non_ascii
    not_all_caps = (n_lower > 0) | (n_non_ascii > 0) & (n_upper == 0)
    return {
        "n_words": words.counts,
        "word_chars": words.total(n_chars),
        "n_symbols": words.total(count_bytes(SYMBOLS.encode())),
        "n_letters": words.total(n_letters),
        "n_capitals": words.total(n_upper),
        "n_digits": words.total(count_bytes(string.digits.encode())),
        "n_exclamations": words.total(count_bytes(b"!")),
        "n_letter_words": words.total(n_letters > 0),
        "n_plain_words": words.total(not_all_caps & (n_chars - n_letters <= 1)),
        "n_sentence_ends": words.total(np.isin(data[offsets[1:] - 1], list(b".?!"))),
    }


def _compute_repetition_statistics(words: EncodedWords) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    n_texts = len(words.counts)
    text_word_keys = np.sort(text_indices << 32 | words.codes)
    starts, lengths = runs(text_word_keys)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_word_keys[starts] >> 32, lengths)

    ngram_starts = np.flatnonzero(
        text_indices[REPEAT_WINDOW - 1 :] == text_indices[: 1 - REPEAT_WINDOW]
    )
    hashes = row_hashes(
        text_indices[ngram_starts],
        *(words.codes[ngram_starts + i] for i in range(REPEAT_WINDOW)),
    )
    order = argsort_hashes(hashes)
    _, ngram_counts = runs(hashes[order])
    is_repeat_start = np.zeros(len(text_indices), bool)
    is_repeat_start[ngram_starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]] = (
        True
    )
    return {
        "n_distinct_words": np.bincount(
            text_word_keys[starts] >> 32, minlength=n_texts
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": segment_sums(
            window_coverage_mask(is_repeat_start, REPEAT_WINDOW), words.counts
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[non_blank]
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[non_blank]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
