"""Compact windows (Peng, Wang and Deng, 2023): a compact encoding of the min-hashes of a text's long subsequences.

Every subsequence that contains the token with the minimum hash has that hash as its min-hash. Recursing on the
subsequences to its left and right yields the Cartesian tree of the hashes, in which each node is a compact window.
Only windows at least `width` tokens wide are kept, which is about two per `width` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from changetrail.llm.arrays import run_start_mask, mix64, lengths_to_offsets, hash_spans

# An odd multiplier near 2^32 / golden ratio that hashes positions, and the modular inverse that recovers them.
_HASH_MULTIPLIER = np.uint32(2654435769)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(2654435769, -1, 2**32))

ROUNDING_TOLERANCE = 1e-9
_TILE_WINDOWS = 256

# (query start, query end, reference start, reference end, Jaccard similarity). Ends are exclusive.
Match = tuple[int, int, int, int, float]


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `left`, `centre` and exclusive `right` for each Cartesian tree node at least `width` tokens wide.

    The trees of all sequences delimited by `offsets` are built together, level by level. Hashes are compared by
    their upper 32 bits. Ties are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    ranks = np.append(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    bounds = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.zeros((0, 3), np.int64)]
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= width]):
        centres = (
            np.minimum.reduceat(ranks, bounds.ravel())[::2].astype(np.uint32)
            * _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.column_stack([bounds[:, 0], centres, bounds[:, 1]]))
        bounds = np.column_stack(
            [bounds[:, 0], centres, centres + 1, bounds[:, 1]]
        ).reshape(-1, 2)
    left, centre, right = np.concatenate(levels).T
    return left, centre, right


def distinct_counts(
    tokens: np.ndarray, width: int, *masks: np.ndarray
) -> list[np.ndarray]:
    """Count the distinct tokens in each sliding window of `width` tokens, first overall and then for each mask."""
    positions = np.arange(len(tokens))
    order = np.argsort(tokens, kind="stable")
    prev_occurrence = np.empty(len(tokens), np.int64)
    prev_occurrence[order] = np.where(
        run_start_mask(tokens[order]), -1, np.roll(order, 1)
    )
    first_window = np.maximum(prev_occurrence, positions - width) + 1
    return [
        np.cumsum(np.bincount(first_window[mask], minlength=len(tokens)) - mask) + mask
        for mask in (np.ones(len(tokens), bool), *masks)
    ]


class _CodeSetOps:
    """Linear-time set operations on arrays of integer codes below `n_codes`."""

    def __init__(self, n_codes: int):
        self._marks = np.zeros(n_codes, np.int64)

    def among(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return the indices of the `codes` that occur in `other_codes`."""
        self._marks[codes] = 0
        self._marks[other_codes] = 1
        return np.flatnonzero(self._marks[codes])

    def size(self, codes: np.ndarray) -> int:
        positions = np.arange(len(codes))
        self._marks[codes] = positions
        return np.count_nonzero(self._marks[codes] == positions)

    def similarity(self, codes: np.ndarray, other_codes: np.ndarray) -> float:
        n_shared = self.size(codes[self.among(codes, other_codes)])
        return n_shared / (self.size(codes) + self.size(other_codes) - n_shared)


def _find_densest_span(positions: np.ndarray, max_length: float) -> tuple[int, int]:
    """Return the span of at most `max_length` that covers the most of the sorted `positions`, trimmed to them."""
    ends = np.searchsorted(positions, positions + int(max_length))
    best = np.argmax(ends - np.arange(len(positions)))
    return positions[best], positions[ends[best] - 1] + 1


def _has_dense_span(cum_score: np.ndarray, width: int) -> bool:
    """Return whether any span of at least `width` tokens has a non-negative score, given the cumulative scores."""
    return (
        len(cum_score) > width
        and (cum_score[width:] - np.minimum.accumulate(cum_score[:-width])).max() >= 0
    )


def _split_spans(
    query: np.ndarray,
    ref: np.ndarray,
    cum_score: np.ndarray,
    n_codes: int,
    width: int,
    threshold: float,
) -> Iterator[Match]:
    """Yield disjoint matches that start and end with shared tokens, which is sufficient for verbatim copies.

    A span that does not match is split around its longest run of unshared tokens, and each part is retried.
    """
    ref_start_by_code = np.full(n_codes, len(ref))
    ref_end_by_code = np.zeros(n_codes, np.int64)
    np.minimum.at(ref_start_by_code, ref, np.arange(len(ref)))
    np.maximum.at(ref_end_by_code, ref, np.arange(len(ref)) + 1)

    set_ops = _CodeSetOps(n_codes)
    stack = [(0, len(query))]
    while stack:
        start, end = stack.pop()
        span = query[start:end]
        ref_start = ref_start_by_code[span].min()
        ref_end = ref_end_by_code[span].max()
        if ref_end - ref_start < width:
            continue
        ref_start, ref_end = _find_densest_span(
            ref_start + set_ops.among(ref[ref_start:ref_end], span),
            len(span) / threshold,
        )
        shared = start + set_ops.among(span, ref[ref_start:ref_end])
        splits = shared[0], shared[-1] + 1
        if splits == (start, end):
            gaps = np.concatenate([shared[1:], [end]]) - shared - 1
            max_gap_index = np.argmax(gaps)
            n_shared = set_ops.size(query[shared])
            similarity = n_shared / (
                set_ops.size(span) + set_ops.size(ref[ref_start:ref_end]) - n_shared
            )
            if (
                similarity >= threshold
                and ref_end - ref_start >= width
                and gaps[max_gap_index] < width
            ):
                yield start, end, ref_start, ref_end, similarity
                continue
            if not gaps[max_gap_index]:
                continue
            splits = shared[max_gap_index] + 1, shared[max_gap_index + 1]
        stack += [
            (a, b)
            for a, b in zip((start, *splits), (*splits, end))
            if _has_dense_span(cum_score[a : b + 1], width)
        ]


def _aligned_spans(
    query: np.ndarray, ref: np.ndarray, n_codes: int, width: int, threshold: float
) -> np.ndarray:
    """Return pairs of query and reference spans, extending each shared run as far as matches outweigh edits."""
    ref_counts = np.bincount(ref, minlength=n_codes)
    position_by_code = np.zeros(n_codes, np.int64)
    position_by_code[ref] = np.arange(len(ref))
    query_pos = np.flatnonzero(ref_counts[query])
    ref_pos = position_by_code[query[query_pos]]
    anchors = np.flatnonzero(ref_counts[query[query_pos]] == 1)
    if 0 < len(anchors) < len(query_pos):
        # Align tokens that repeat in the reference using a neighbouring anchor, a token that occurs there only once.
        next_anchor = np.searchsorted(anchors, np.arange(len(query_pos)))
        for neighbour in (next_anchor, next_anchor - 1):
            aligned = np.clip(
                query_pos + (ref_pos - query_pos)[anchors.take(neighbour, mode="clip")],
                0,
                len(ref) - 1,
            )
            ref_pos = np.where(ref[aligned] == query[query_pos], aligned, ref_pos)
    query_steps = query_pos - np.concatenate([[-2], query_pos[:-1]])
    ref_steps = ref_pos - np.concatenate([[0], ref_pos[:-1]])
    step_costs = np.where(
        query_steps > width, 2 * len(query) / threshold, query_steps + np.abs(ref_steps)
    )
    cum_score = np.arange(len(query_pos)) * (1 + threshold) - threshold * np.cumsum(
        step_costs
    )
    suffix_max = np.maximum.accumulate(cum_score[::-1])[::-1]
    first = np.flatnonzero((query_steps != 1) | (ref_steps != 1))
    last = (
        np.searchsorted(
            -suffix_max,
            1 - threshold - cum_score[first] + ROUNDING_TOLERANCE * len(query),
            "right",
        )
        - 1
    )
    spans = np.column_stack(
        [query_pos[first], query_pos[last] + 1, ref_pos[first], ref_pos[last] + 1]
    )
    return spans[(spans[:, 1::2] - spans[:, ::2] >= width).all(axis=1)]


def _find_candidate_starts(
    tokens: np.ndarray, other_counts: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return the starts of the `width`-token windows that share enough tokens with the other text to allow a match."""
    n_distinct, n_shared = distinct_counts(tokens, width, other_counts[tokens] > 0)
    min_match_size = np.maximum(
        width - other_counts.sum() + np.count_nonzero(other_counts),
        threshold * n_distinct,
    )
    min_overlap = (n_distinct + min_match_size) * (threshold / (1 + threshold))
    return np.flatnonzero(
        (n_shared >= min_overlap - ROUNDING_TOLERANCE)[: len(tokens) - width + 1]
    )


def _iter_tiles(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[offset : offset + _TILE_WINDOWS]
        for offset in range(0, len(starts), _TILE_WINDOWS)
    )


def _find_similar_windows(
    query: np.ndarray,
    ref: np.ndarray,
    counts: Sequence[np.ndarray],
    covered: np.ndarray,
    width: int,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Compare each `width`-token query window that is not yet `covered` with each reference window, tile by tile.

    `counts` holds the token frequencies of both sides. Yields arrays of similar windows, with rows of
    (first shared token in the query, end of the last shared token, query window start, reference window start).
    """
    window_offsets = np.arange(width)
    cum_uncovered = np.append(0, np.cumsum(~covered))
    starts = _find_candidate_starts(query, counts[1], width, threshold)
    shared = np.flatnonzero(counts[1][query])
    first = shared[np.searchsorted(shared, starts)]
    last = shared[np.searchsorted(shared, starts + width) - 1]
    starts = starts[cum_uncovered[last + 1] > cum_uncovered[first]]
    if not len(starts):
        return
    ref_starts = _find_candidate_starts(ref, counts[0], width, threshold)
    window_hashes = hash_spans(
        mix64(ref.astype(np.uint64) + 1), ref_starts, ref_starts + width
    )
    ref_starts = ref_starts[np.sort(np.unique(window_hashes, return_index=True)[1])]
    (ref_sizes,) = distinct_counts(ref, width)
    for query_tile in _iter_tiles(starts):
        vocab, codes = np.unique(
            query[query_tile[:, None] + window_offsets], return_inverse=True
        )
        codes = codes.reshape(-1, width)
        query_sets = np.zeros((len(query_tile), len(vocab) + 1), np.float32)
        np.put_along_axis(query_sets, codes, 1, axis=1)
        in_vocab = np.isin(ref, vocab, kind="table")
        ref_codes = np.where(in_vocab, np.searchsorted(vocab, ref), len(vocab))
        cum_in_vocab = np.append(0, in_vocab.cumsum())
        for ref_tile in _iter_tiles(
            ref_starts[cum_in_vocab[ref_starts + width] > cum_in_vocab[ref_starts]]
        ):
            ref_sets = np.zeros((len(ref_tile), len(vocab) + 1), np.float32)
            np.put_along_axis(
                ref_sets, ref_codes[ref_tile[:, None] + window_offsets], 1, axis=1
            )
            intersection_sizes = (query_sets @ ref_sets.T).astype(np.int64)
            union_sizes = (
                np.count_nonzero(query_sets, axis=1)[:, None]
                + ref_sizes[ref_tile]
                - intersection_sizes
            )
            row, column = np.nonzero(intersection_sizes / union_sizes >= threshold)
            shared_mask = ref_sets[column[:, None], codes[row]]
            start = query_tile[row]
            first = start + shared_mask.argmax(axis=1)
            end = start + width - shared_mask[:, ::-1].argmax(axis=1)
            unique_indices = np.unique(first << 32 | end, return_index=True)[1]
            yield np.column_stack([first, end, start, ref_tile[column]])[unique_indices]


def _select_covering_windows(matches: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Greedily select `_find_similar_windows` rows to cover every matched position that is not yet `covered`.

    Returns the query start and reference start of each selected window.
    """
    first, end = (matches := matches[np.argsort(matches[:, 0], kind="stable")])[:, :2].T
    cum_max_end = np.maximum.accumulate(np.append(0, end))
    positions = np.flatnonzero(~covered)
    best_ends = cum_max_end[np.searchsorted(first, positions, "right")]
    positions, best_ends = (
        positions[best_ends > positions],
        best_ends[best_ends > positions],
    )
    selected, index = [], 0
    while index < len(positions):
        selected.append(np.searchsorted(cum_max_end, best_ends[index]) - 1)
        index = np.searchsorted(positions, best_ends[index])
    return matches[selected, 2:]


def find_similar_spans(
    query: np.ndarray, ref: np.ndarray, width: int, threshold: float
) -> Iterator[Match]:
    """Yield pairs of similar spans from the `query` and `ref` tokens, with their exact Jaccard similarity.

    Both spans are at least `width` long. Query spans may overlap, but none bridges `width` consecutive unshared
    tokens. Any `width`-token query window similar to a reference window is covered from its first shared token to
    its last.
    """
    if min(len(query), len(ref)) < width:
        return
    if np.array_equal(query, ref):
        yield 0, len(query), 0, len(ref), 1.0
        return
    vocab, codes = np.unique(np.concatenate([query, ref]), return_inverse=True)
    # In a matching span, the fraction of shared or repeated tokens is at least the threshold.
    if len(codes) - len(vocab) < int(threshold * width):
        return
    query, ref = codes[: len(query)], codes[len(query) :]
    counts = [np.bincount(side, minlength=len(vocab)) for side in (query, ref)]
    cum_score = lengths_to_offsets((counts[0] + counts[1])[query] > 1) - np.arange(
        len(query) + 1
    ) * (threshold - ROUNDING_TOLERANCE)
    if not _has_dense_span(cum_score, width):
        return
    set_ops = _CodeSetOps(len(vocab))
    covered = np.zeros(len(query), bool)
    for match in _split_spans(query, ref, cum_score, len(vocab), width, threshold):
        covered[match[0] : match[1]] = True
        yield match
    shared = set_ops.among(query, ref)
    if not len(shared) or covered[shared[0] : shared[-1] + 1].all():
        return

    for start, end, ref_start, ref_end in _aligned_spans(
        query, ref, len(vocab), width, threshold
    ):
        if covered[start:end].all():
            continue
        if (
            similarity := set_ops.similarity(query[start:end], ref[ref_start:ref_end])
        ) >= threshold:
            covered[start:end] = True
            yield start, end, ref_start, ref_end, similarity

    if not (
        window_matches := list(
            _find_similar_windows(query, ref, counts, covered, width, threshold)
        )
    ):
        return
    selected = _select_covering_windows(np.concatenate(window_matches), covered)
    # Merge adjacent or overlapping windows, unless the similarity of their union falls below the threshold.
    stack = (
        np.split(selected, np.flatnonzero(np.diff(selected[:, 0]) > width) + 1)
        if len(selected)
        else []
    )
    while stack:
        group = stack.pop()
        (start, ref_start), (end, ref_end) = (
            group.min(axis=0),
            group.max(axis=0) + width,
        )
        if (
            similarity := set_ops.similarity(query[start:end], ref[ref_start:ref_end])
        ) >= threshold:
            yield start, end, ref_start, ref_end, similarity
        elif len(group) > 1:
            stack += np.array_split(group, 2)
