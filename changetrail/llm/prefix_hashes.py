"""Polynomial prefix hashes for comparing any two spans in constant time after one pass over a sequence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from changetrail.llm.arrays import batch_binary_search

PRIME = 2**31 - 1

# Primitive roots modulo PRIME. Changing them invalidates every stored fingerprint.
BASES = (742938285, 950706376)

_CHUNK_SIZE = 1 << 15


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), PRIME) % PRIME]
        )
    return powers


def _partial_mod_reduce(values: np.ndarray) -> np.ndarray:
    """Shrink values by about 31 bits without division, preserving their residues modulo the Mersenne prime."""
    return (values & PRIME) + (values >> 31)


class _PrefixArray:
    """Prefix sums of (symbol + 1) * base^position, modulo `PRIME`."""

    def __init__(self, symbols: np.ndarray, base: int):
        width = min(len(symbols) + 1, _CHUNK_SIZE)
        inverse = pow(base, -1, PRIME)
        self._near = _powers(inverse, width)
        self._far = _powers(
            pow(inverse, _CHUNK_SIZE, PRIME), len(symbols) // _CHUNK_SIZE + 1
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint32)
        powers = _powers(base, width)
        for start in range(0, len(symbols), _CHUNK_SIZE):
            coefficients = symbols[start : start + _CHUNK_SIZE].astype(np.int64) + 1
            chunk_sums = _partial_mod_reduce(
                np.cumsum(
                    _partial_mod_reduce(coefficients * powers[: len(coefficients)])
                )
            )
            global_sums = chunk_sums * pow(base, start, PRIME) + int(self._sums[start])
            self._sums[start + 1 : start + 1 + _CHUNK_SIZE] = _partial_mod_reduce(
                _partial_mod_reduce(global_sums)
            )

    def reader(self, starts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping lengths to hashes of the spans at `starts`, not yet reduced modulo `PRIME`."""
        start_sums = self._sums[starts].astype(np.int64)
        inverse_powers = (
            self._near[starts % _CHUNK_SIZE] * self._far[starts // _CHUNK_SIZE] % PRIME
        )
        return (
            lambda lengths: (self._sums[starts + lengths] - start_sums) * inverse_powers
        )


class PrefixHashes:
    """Span hashes for a sequence of symbols below 2^31. All methods are vectorized over arrays of spans.

    Equal spans always compare equal. Different spans collide with a probability of about 2^-31 per base.
    """

    def __init__(self, symbols: np.ndarray, bases: Sequence[int] = BASES):
        self._arrays = [_PrefixArray(symbols, base) for base in bases]

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return the hashes of the given spans, one array per base."""
        return [array.reader(starts)(lengths) % PRIME for array in self._arrays]

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans of the given lengths starting at `left` and `right` are equal."""
        return self._comparison(left, right)(lengths)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Binary search for the length of the longest common extension at `left` and `right`, up to `limits`."""
        extensions = limits.astype(np.int64)
        mismatches = np.flatnonzero(~self.equal(left, right, limits))
        extensions[mismatches] = batch_binary_search(
            extensions[mismatches] - 1,
            self._comparison(left[mismatches], right[mismatches]),
        )
        return extensions

    def _comparison(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        readers = [(array.reader(left), array.reader(right)) for array in self._arrays]
        return lambda lengths: np.logical_and.reduce(
            [(a(lengths) - b(lengths)) % PRIME == 0 for a, b in readers]
        )
