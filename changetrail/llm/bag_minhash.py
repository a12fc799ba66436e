"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to the weighted Jaccard similarity.

Weights are integer numbers of levels. Each level of each element has a rate-1 Poisson process, seeded by the
element, whose points are assigned to random components. A bag uses the levels up to each element's weight, and each
signature component is the minimum point assigned to it. Two bags share that point with probability equal to the
intersection over union of their levels.

The levels form a binary tree. One process represents all levels under a node and is split only when its next point
is early enough to affect the signature, so most elements need only a few random draws regardless of their weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from changetrail.llm.arrays import GOLDEN_GAMMA, mix64, salted_hash

MAX_WEIGHT = 1 << 32

# Makes a bag's initial time horizon long enough to fill all components with 95% probability.
_HORIZON_MARGIN = 3.0
# Long-running processes, such as those of a low-weight bag, generate increasingly many points per iteration.
_STRIDE_GROWTH = 1.3
_COMPONENT_BITS = 22


def _to_uniform(draws: np.ndarray) -> np.ndarray:
    """Convert the upper bits of random 64-bit values to uniform floats in (0, 1]."""
    return ((draws >> _COMPONENT_BITS).view(np.int64) + 1) * 2.0 ** (
        _COMPONENT_BITS - 64
    )


class _PoissonProcesses(NamedTuple):
    """Poisson processes for `entries` over the levels in (`low`, `high`], each with its first arrival time `point`."""

    entries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _PoissonProcesses(*(values[indices] for values in self))
        )

    def halves(self, seeds: np.ndarray) -> tuple[_PoissonProcesses, _PoissonProcesses]:
        """Split into lower and upper children. One, sampled by rate, inherits the point; the other restarts from it.

        The tree is unbalanced: it splits off level 1, then 2, then 3 to 4 and so on, as small weights are most common.
        """
        entries, low, high, point = self
        middle = np.minimum(np.maximum(2 * low, 1), (low + high) >> 1)
        draws = salted_hash(seeds[entries], middle)
        in_lower = _to_uniform(draws) * (high - low) <= middle - low
        next_point = point - np.log(_to_uniform(mix64(draws))) / np.where(
            in_lower, high - middle, middle - low
        )
        return (
            _PoissonProcesses(
                entries, low, middle, np.where(in_lower, point, next_point)
            ),
            _PoissonProcesses(
                entries, middle, high, np.where(in_lower, next_point, point)
            ),
        )


def _concat_processes(parts: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _find_leaf_processes(
    seeds: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> _PoissonProcesses:
    """Return the single-level processes within each entry's weight that have a point before its horizon."""
    zeros = np.zeros(len(seeds), np.int64)
    first_points = -np.log(_to_uniform(seeds)) / MAX_WEIGHT
    frontier = _PoissonProcesses(
        np.arange(len(seeds)), zeros, zeros + MAX_WEIGHT, first_points
    )
    leaves = []
    while len(frontier.entries):
        children = frontier.halves(seeds)
        candidates = _concat_processes(
            [
                p.where((p.low < weights[p.entries]) & (p.point < horizons[p.entries]))
                for p in children
            ]
        )
        leaves.append(candidates.where(candidates.high - candidates.low == 1))
        frontier = candidates.where(candidates.high - candidates.low > 1)
    return _concat_processes(leaves)


def _generate_points(
    seeds: np.ndarray, leaves: _PoissonProcesses, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (entries, points, draws), one column per entry, that include every point before the horizon."""
    entries = leaves.entries
    point = leaves.point
    rng_state = salted_hash(~seeds[leaves.entries], leaves.high)
    stride = 1.0
    while len(entries):
        rng_states = rng_state + (
            np.arange(int(stride), dtype=np.uint64)[:, None] + 1
        ) * np.uint64(GOLDEN_GAMMA)
        draws = mix64(rng_states)
        points = np.vstack([point, -np.log(_to_uniform(draws))])
        for row in range(len(draws)):
            points[row + 1] += points[row]
        yield entries, points[:-1], draws
        active = np.flatnonzero(points[-1] < horizons[entries])
        entries = entries[active]
        point = points[-1][active]
        rng_state = rng_states[-1][active]
        stride = stride * _STRIDE_GROWTH


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    size: int,
) -> np.ndarray:
    """Return a signature matrix of shape (`n_bags`, `size`). Rows of empty bags are filled with infinity.

    Entry i adds the uint64 value `elements[i]` to bag `bag_ids[i]` with the integer weight `weights[i]`.
    """
    signatures = np.full((n_bags, size), np.inf)
    seeds = salted_hash(elements, 0)
    total_weights = np.bincount(bag_ids, weights, n_bags)
    horizons = size * (np.log(size) + _HORIZON_MARGIN) / np.maximum(total_weights, 1)
    while len(bag_ids):
        for entries, points, draws in _generate_points(
            seeds,
            _find_leaf_processes(seeds, weights, horizons[bag_ids]),
            horizons[bag_ids],
        ):
            components = (
                draws.view(np.int64) & (1 << _COMPONENT_BITS) - 1
            ) * size >> _COMPONENT_BITS
            np.minimum.at(
                signatures.reshape(-1),
                (bag_ids[entries] * size + components).ravel(),
                points.ravel(),
            )
        needs_retry = ((signatures.max(axis=1) >= horizons) & (total_weights > 0))[
            bag_ids
        ]
        bag_ids = bag_ids[needs_retry]
        seeds = seeds[needs_retry]
        weights = weights[needs_retry]
        horizons = 2 * horizons
    return signatures
