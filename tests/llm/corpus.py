"""Synthetic text data for tests."""

from __future__ import annotations

import re
import string
from random import Random

CLASHING_NAMES = (
    "row id_hash text_hash spans kept votes fingerprint node root component_id rate copies score "
    "word feature features domain host shard shards path rule verdict digest vector n_links n_words"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "  Two\u00a0joined ÉWORDS 😀 \n"),
    (None, "a text without an id"),
    (9006, "the same row comes twice"),
    (9006, "the same row comes twice"),
    (9007, "one id"),
    (9007, "with two texts"),
    (9008, "x" * 5000),
]

_SYLLABLES = "an be ci do er fu ga hi is jo ku le mo ni or pa qu re st tu".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, parts = Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [90, 8, 2])[0])
    return "".join(parts).strip()


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate prose with one of three kinds of noise, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )
