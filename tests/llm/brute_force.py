"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from math import log10

from xxhash import xxh64_intdigest

from tests.llm.corpus import words_of


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbors, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def remove_repeated_spans(
    texts: Sequence[str | None], length: int, n_words: int | None = None
) -> list[tuple[bytes, int]]:
    """Return each text's remaining bytes and the number of contiguous spans removed."""
    contents = [(text or "").encode() for text in texts]
    span_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )

    def iter_word_ngrams(content: bytes) -> Iterable[tuple[bytes, int, int]]:
        words = list(re.finditer(rb"\S+", content))
        for first, last in zip(words, words[n_words - 1 :] if n_words else []):
            start, stop = first.start(), last.end()
            yield b" ".join(content[start:stop].split()), start, stop

    ngram_counts = Counter(
        ngram for c in contents for ngram, _, _ in iter_word_ngrams(c)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for ngram, start, stop in iter_word_ngrams(content):
            if ngram_counts[ngram] > 1:
                removal_mask[start:stop] = b"\1" * (stop - start)
        for i in range(len(content) - length + 1):
            if span_counts[content[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((remaining, (b"\0" + removal_mask).count(b"\0\1")))
    return results


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


class KneserNey:
    """Dictionary-based language model with interpolated modified Kneser-Ney smoothing.

    The start and end tokens contain a space, so they cannot collide with real words.
    """

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(ngram[1:] for ngram in self.counts[k + 1])
        self.discounts = {
            k: self._discounts(counts) for k, counts in self.counts.items()
        }
        self.total, self.set_aside = Counter(), Counter()
        for k, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[k][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [" start"] * (self.order - 1) + words_of(text, lower=True) + [" end"]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[context] * lower_order_prob
        ) / self.total[context]

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n1, n2, n3, n4 = (Counter(counts.values())[count] for count in (1, 2, 3, 4))
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
