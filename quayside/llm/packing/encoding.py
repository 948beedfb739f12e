"""Encode batches of text as token ids within a Spark task."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from quayside.llm.common.arrays import argsort_hashes, ranges, segment_offsets
from quayside.llm.common.words import EncodedWords, get_string_buffers

PUNCTUATION = ".,:;!?#$%&*"

_MAX_CACHED_IDS = 1 << 23
_LETTER, _MARK = 1, 2


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return self._encode_each(texts.cast(pa.large_binary()).to_pylist())

    def _encode_each(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.extend(self._ids(text))
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.diff(offsets)

    def _ids(self, text: bytes) -> list[int]:
        batch = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids, keyed by the word's 64-bit hash."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._model = self._tokenizer.model
        self._skips_preparation = self._leaves_small_letters_alone()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > _MAX_CACHED_IDS:
            self._forget()
        words = EncodedWords(_separate_punctuation(texts))
        starts, sizes = self._places(words.distinct_bytes())
        return self._pool[ranges(starts[words.codes], sizes[words.codes])], words.total(
            sizes
        )

    def _forget(self) -> None:
        self._pool, self._hashes = np.zeros(0, "<u4"), np.zeros(0, np.uint64)
        self._starts, self._sizes = np.zeros((2, 0), np.int32)

    def _places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return the offset and length of each word's ids in the pool."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        order = argsort_hashes(hashes)
        pos = np.searchsorted(self._hashes, hashes[order])
        is_new = np.append(self._hashes, np.uint64(0))[pos] != hashes[order]
        ids, sizes = self._encode_each(words[i] for i in order[is_new].tolist())
        self._hashes = np.insert(self._hashes, pos[is_new], hashes[order[is_new]])
        self._starts = np.insert(
            self._starts, pos[is_new], len(self._pool) + segment_offsets(sizes)
        )
        self._sizes = np.insert(self._sizes, pos[is_new], sizes)
        self._pool = np.append(self._pool, ids)
        cache_indices = np.zeros_like(order)
        cache_indices[order] = pos + segment_offsets(is_new)
        return self._starts[cache_indices], self._sizes[cache_indices]

    def _ids(self, word: bytes) -> list[int]:
        if self._skips_preparation and word.isalpha() and word.islower():
            return [token.id for token in self._model.tokenize(word.decode())]
        return super()._ids(word)

    def _leaves_small_letters_alone(self) -> bool:
        """Check whether lowercase ASCII words can skip preprocessing, for a 3x speedup."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        model_ids = [token.id for token in self._model.tokenize(string.ascii_lowercase)]
        pipeline_ids = super()._ids(string.ascii_lowercase.encode())
        return model_ids == pipeline_ids and not any(
            token.content.isalpha() for token in added_tokens
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before PUNCTUATION that follows a letter, leaving far fewer distinct words."""
    content, offsets = get_string_buffers(texts)
    lookup = np.zeros(256, np.uint8)
    lookup[list(string.ascii_letters.encode())], lookup[list(PUNCTUATION.encode())] = (
        _LETTER,
        _MARK,
    )
    char_classes = np.frombuffer(
        content.tobytes().translate(lookup.tobytes()), np.uint8
    )
    positions = 1 + np.flatnonzero(
        (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
    )
    spaced = np.insert(content, positions, ord(" "))
    new_offsets = offsets + np.searchsorted(positions, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(spaced)
    )
