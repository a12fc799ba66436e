"""Sparse suffix sorting using a merge sort with logarithmic-time comparisons.

Each comparison finds the longest common prefix (LCP) of two suffixes by binary search over prefix hashes, then
compares the next byte. Hash collisions can produce a wrong order, so the result is verified against the raw bytes
and the sort is retried with another hash base on failure. The result is therefore always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from changetrail.llm.arrays import (
    run_start_mask,
    batch_binary_search,
    concat_ranges,
    find_runs,
)
from changetrail.llm.prefix_hashes import PRIME, PrefixHashes

_RADIX_BYTES = 4
_PAIRS_PER_CHECK = 1 << 13
_MAX_ATTEMPTS = 32


def _merge_sort(
    items: np.ndarray,
    is_bucket_start: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Stable-sort each bucket of `items`, vectorizing across all merges of the same width.

    Runs already in order at their boundary are not merged, so a bucket of duplicates takes one comparison per item.
    """
    starts, sizes = find_runs(is_bucket_start)
    items, width = items.copy(), 1
    while (is_active := sizes > width).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        n_merges = (sizes + width - 1) // (2 * width)
        midpoints = (
            np.repeat(starts, n_merges) + (2 * concat_ranges(0, n_merges) + 1) * width
        )
        n_right = np.minimum(np.repeat(starts + sizes, n_merges) - midpoints, width)
        needs_merge = precedes(items[midpoints], items[midpoints - 1])
        midpoints = midpoints[needs_merge]
        n_right = n_right[needs_merge]

        slots = concat_ranges(midpoints - width, width + n_right)
        right_indexes = concat_ranges(midpoints, n_right)
        left_start = np.repeat(midpoints - width, n_right)
        right_items, left_items = (
            items[right_indexes],
            items[concat_ranges(midpoints - width, np.full(len(midpoints), width))],
        )
        max_ranks = width - (right_indexes == left_start + width)
        ranks = batch_binary_search(
            max_ranks, lambda n: ~precedes(right_items, items[left_start + n - 1])
        )
        # Hash collisions can make comparisons inconsistent. The running maximum ensures that no item is overwritten.
        targets = (
            right_indexes
            - width
            + np.maximum.accumulate(left_start + ranks)
            - left_start
        )
        is_free = np.ones(len(items), bool)
        is_free[targets] = False
        items[targets], items[slots[is_free[slots]]] = right_items, left_items
        width *= 2
    return items


class Suffixes:
    """The suffixes of `data` beginning at `starts` and truncated to `lengths`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._width = int(lengths.max(initial=0)) + 1
        self._data = np.concatenate([data, np.zeros(self._width, np.uint8)])
        self._starts, self._lengths = starts, lengths

    def sort(
        self, groups: np.ndarray, bases: Iterable[int] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated per-group suffix arrays and a mask of the entries equal to their predecessor.

        The sort is stable. `bases` are the hash bases to try; they are random by default, so that adversarial
        input cannot force collisions.
        """
        buckets = groups.astype(np.int64)
        for depth in range(int(self._lengths.min(initial=_RADIX_BYTES))):
            buckets = buckets << 8 | self._data[self._starts + depth]
        bucket_order = np.argsort(buckets, kind="stable")
        is_bucket_start = run_start_mask(buckets[bucket_order])
        inner_indexes = np.flatnonzero(~is_bucket_start)
        for base in (
            bases or np.random.default_rng().integers(2, PRIME, _MAX_ATTEMPTS).tolist()
        ):
            order = _merge_sort(
                bucket_order, is_bucket_start, self._hashed_comparison(base)
            )
            previous = order[inner_indexes - 1]
            current = order[inner_indexes]
            lcp = self._true_extension(previous, current)
            is_equal = (lcp == self._lengths[previous]) & (
                lcp == self._lengths[current]
            )
            if np.where(
                is_equal, previous < current, self._precedes(previous, current, lcp)
            ).all():
                equals_previous = np.zeros(len(order), bool)
                equals_previous[inner_indexes] = is_equal
                return order, equals_previous
        raise RuntimeError("Every hash base gave a collision")

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        is_smaller = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp < self._lengths[right]) & (
            (lcp == self._lengths[left]) | is_smaller
        )

    def _hashed_comparison(
        self, base: int
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        hashes = PrefixHashes(self._data, [base])

        def precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            limits = np.minimum(self._lengths[left], self._lengths[right])
            return self._precedes(
                left,
                right,
                hashes.common_extension(
                    self._starts[left], self._starts[right], limits
                ),
            )

        return precedes

    def _true_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._width)
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        for start in range(0, len(left), _PAIRS_PER_CHECK):
            block = slice(start, start + _PAIRS_PER_CHECK)
            mismatches = (
                windows[self._starts[left[block]]]
                != windows[self._starts[right[block]]]
            )
            mismatches[:, -1] = True
            lcp[block] = np.minimum(lcp[block], mismatches.argmax(axis=1))
        return lcp
