"""Vectorized NumPy utilities for batches of variable-length sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so that correlated inputs look independent."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def salted_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash uint64 values. Each small non-negative `salt` selects a different hash function."""
    return mix64(
        values + (np.atleast_1d(salt).astype(np.uint64) + 1) * np.uint64(GOLDEN_GAMMA)
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` mod 2^64. Doubling is several times faster than a cumulative product."""
    powers, n_computed = np.empty(count, np.uint64), 1
    powers[0] = base
    while n_computed < count:
        np.multiply(
            powers[: min(n_computed, count - n_computed)],
            powers[n_computed - 1],
            out=powers[n_computed : 2 * n_computed],
        )
        n_computed *= 2
    return powers


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a fast, position-independent 64-bit polynomial hash of each span of unsigned `symbols`."""
    powers, inverse_powers = (
        _powers(pow(GOLDEN_GAMMA, sign, 2**64), len(symbols) + 1) for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by `start_mask`."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def batch_binary_search(
    upper_bounds: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Binary search for the largest integer up to each bound that satisfies `predicate`, or 0 if none does."""
    result = np.zeros(len(upper_bounds), np.int64)
    for bit in reversed(range(int(upper_bounds.max(initial=0)).bit_length())):
        candidate = np.minimum(result + (1 << bit), upper_bounds)
        result = np.where(predicate(candidate), candidate, result)
    return result


def blocks(sizes: np.ndarray, max_block_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_block_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_block_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
