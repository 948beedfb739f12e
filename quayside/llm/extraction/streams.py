"""Concatenated token streams for HTML pages, and suffix arrays over them."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quayside.llm.common.arrays import (
    ranges,
    row_hashes,
    runs,
    segment_sums,
    segment_offsets,
)
from quayside.llm.common.words import EncodedWords
from quayside.llm.extraction.blocks import UNMARKED, extract_text_blocks


class PageTokenStream:
    """The concatenated words of a batch of pages, with a separator after each block and page."""

    def __init__(self, htmls: pa.Array | pa.ChunkedArray) -> None:
        pages = [
            extract_text_blocks(html.decode(errors="replace"))
            for html in htmls.to_pylist()
        ]
        self._n_blocks = np.array([len(page) for page in pages])
        self._texts = [text for page in pages for _, text in page]
        self.roles = np.array([role for page in pages for role, _ in page], int)
        content_roles = [_get_highest_priority_role(page) for page in pages]
        self._is_content = self.roles == np.repeat(content_roles, self._n_blocks)

        self.words = EncodedWords(pa.array(self._texts, pa.large_string()))
        self.page_words = segment_sums(self.words.counts, self._n_blocks)
        page_indices = np.arange(len(pages))
        tokens_per_page = self.page_words + self._n_blocks + 1
        block_starts = segment_offsets(self.words.counts + 1) + np.repeat(
            page_indices, self._n_blocks
        )
        self.word_places = ranges(block_starts, self.words.counts)
        self.pages = np.repeat(page_indices, tokens_per_page)
        self.tokens = np.full(len(self.pages), len(self.words.distinct))
        self.tokens[self.word_places] = self.words.codes
        # End each page with a unique sentinel so that matches cannot cross page boundaries.
        self.tokens[np.cumsum(tokens_per_page) - 1] += 1 + page_indices

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the `length` tokens starting at each position. Hashes are stable across streams."""
        token_hashes = np.arange(self.tokens.max() + 1) - len(self.words.distinct)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.words.distinct_bytes()), np.uint64
        )
        token_hashes[: len(word_hashes)] = word_hashes.view(np.int64)
        padded = np.append(token_hashes[self.tokens], np.zeros(length, int))
        return row_hashes(*(padded[i : i - length] for i in range(length))).view(
            np.int64
        )

    def within_page(self, length: int) -> np.ndarray:
        """Return a mask of positions whose `length`-token window ends before the page sentinel."""
        return np.append(self.pages, np.full(length, -1))[length:] == self.pages

    def contents(self, removal_mask: np.ndarray | None = None) -> list[str]:
        """Join each page's blocks with its highest-priority markup role, omitting masked words."""
        texts = list(self._texts)
        word_counts = self.words.counts
        if removal_mask is not None:
            starts = segment_offsets(word_counts)
            for block in np.flatnonzero(
                (segment_sums(removal_mask, word_counts) > 0) & self._is_content
            ):
                keep_mask = ~removal_mask[
                    starts[block] : starts[block] + word_counts[block]
                ]
                texts[block] = " ".join(compress(texts[block].split(" "), keep_mask))
        page_slices = (
            slice(start, start + n)
            for start, n in zip(segment_offsets(self._n_blocks), self._n_blocks)
        )
        return [
            " ".join(filter(None, compress(texts[p], self._is_content[p])))
            for p in page_slices
        ]


def compute_content_hashes(htmls: pa.Array) -> pa.Array:
    """Hash the text `PageTokenStream.contents` would return for each page, without tokenizing."""
    hashes = np.zeros(len(htmls), np.uint64)
    for page_index, html in enumerate(htmls.to_pylist()):
        blocks = extract_text_blocks(html.decode(errors="replace"))
        content_role = _get_highest_priority_role(blocks)
        content = " ".join(text for role, text in blocks if role == content_role)
        hashes[page_index] = xxh3_64_intdigest(content.encode())
    return pa.array(hashes.view(np.int64))


def _get_highest_priority_role(blocks: list[tuple[int, str]]) -> int:
    return max([UNMARKED, *(role for role, _ in blocks)])


def count_pages_per_ngram(
    tokens: np.ndarray, page_indices: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the `length`-token n-gram starting at each position."""
    suffixes, ranks = _sort_repeated_suffixes(tokens, length)
    rank_page_keys = np.sort(ranks << 32 | page_indices[suffixes])
    page_counts = np.ones(len(tokens), np.int64)
    page_counts[suffixes] = np.bincount(rank_page_keys[runs(rank_page_keys)[0]] >> 32)[
        ranks
    ]
    return page_counts


def _sort_repeated_suffixes(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens; return the non-unique ones and their ranks."""
    suffixes = np.arange(len(tokens))
    ranks = np.append(tokens + 1, np.zeros(depth, int))
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        suffixes = suffixes[ranks[suffixes + step] > 0]
        rank_pairs = ranks[suffixes] << 32 | ranks[suffixes + step]
        sort_order = np.argsort(rank_pairs)
        _, group_sizes = runs(rank_pairs[sort_order])
        is_repeated = group_sizes > 1
        suffixes = suffixes[sort_order[np.repeat(is_repeated, group_sizes)]]
        ranks[:] = 0
        ranks[suffixes] = np.repeat(
            np.flatnonzero(is_repeated) + 1, group_sizes[is_repeated]
        )
        if (prefix_length := prefix_length + step) == depth:
            return suffixes, ranks[suffixes]
