"""NumPy idioms for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every row of these integer columns; one-to-one for a single column."""
    hashes = np.full(len(columns[0]), _SECOND)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _FIRST
        hashes ^= hashes >> 32
        hashes *= _SECOND
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sort order of 64-bit hashes, found several times faster than by `argsort`.

    A plain sort, with row numbers in place of the lowest bits, leaves almost nothing to mend.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    order = (tagged & low).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal neighbours."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(values))


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct label, a small whole number, with its rows in their given order."""
    narrow = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    for start, length in zip(*runs(narrow[order])):
        yield int(narrow[order[start]]), order[start : start + length]


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments begins."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every pair, concatenated."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive segments, of which any may be empty."""
    sums = np.zeros(len(lengths), np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, segment_offsets(lengths)[filled], dtype=np.int64
    )
    return sums


def window_coverage_mask(window_starts: np.ndarray, length: int) -> np.ndarray:
    """Given a flag for each position, which positions lie in a window from a flagged one."""
    opened = np.cumsum(window_starts, dtype=np.int32)
    opened[length:] -= opened[:-length]
    return opened > 0
