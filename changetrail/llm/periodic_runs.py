"""Detect periodic runs: consecutively repeated word sequences, such as those from faulty generators and scrapers.

Build a suffix array and merge adjacent suffixes with union-find, as in Kruskal's algorithm, in decreasing order of
longest common prefix (LCP). Each component keeps its positions sorted. If a union at LCP h makes two positions
q <= h apart adjacent, the h + q words starting at the first have minimal period q and cannot be extended to the
right. This seeds every run exactly once, at its first word.

Runs never cross text boundaries, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changetrail.llm.arrays import (
    run_start_mask,
    span_coverage_mask,
    lengths_to_offsets,
    find_runs,
)
from changetrail.llm.batches import (
    binary_array,
    list_array,
    struct_array,
    make_text_udf,
    to_utf8_buffers,
)
from changetrail.llm.documents import text_or_empty, with_struct_fields

MIN_RUN_WORDS = 12

_WHITE_SPACE = b" \t\n\v\f\r"
_IN_WORD = bytes(byte not in _WHITE_SPACE for byte in range(256))
_CHUNK_SIZE = 512

_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long, byte_start: long, byte_end: long>>, kept_text binary"


class _WhitespaceWords:
    """A batch of texts split on whitespace. `starts` and `ends` are in bytes; `offsets` indexes each text's first word."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_utf8_buffers(texts)
        is_word_byte = np.frombuffer(self.data.tobytes().translate(_IN_WORD), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def symbols(self) -> np.ndarray:
        """Encode words as integer ids scoped to their text, with a unique sentinel after each text."""
        tokens = binary_array(
            self.data.tobytes().translate(None, _WHITE_SPACE), self.ends - self.starts
        )
        text_prefixes = np.arange(len(self.offsets) - 1) << 32
        token_ids = (
            np.repeat(text_prefixes, np.diff(self.offsets))
            + tokens.dictionary_encode().indices.to_numpy()
            + 1
        )
        return np.insert(token_ids, self.offsets[1:], text_prefixes)


class _SuffixArray:
    """A suffix array (`order`) built by prefix doubling. The symbols must end with a unique sentinel.

    Each pass sorts only the suffixes that are still tied. The ranks from each pass are kept to compute exact LCPs.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.argsort(symbols)
        self._ranks: list[np.ndarray] = []
        indices = np.arange(len(symbols))
        keys = symbols[self.order]
        rank = np.empty(len(symbols), np.int32)
        while len(indices):
            is_group_start = run_start_mask(keys)
            rank[self.order[indices]] = np.maximum.accumulate(
                np.where(is_group_start, indices, 0)
            )
            indices = indices[~(is_group_start & np.append(is_group_start[1:], True))]
            tied = self.order[indices]
            keys = (
                rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(self._ranks))]
            )
            key_order = np.argsort(keys)
            self.order[indices], keys = tied[key_order], keys[key_order]
            self._ranks.append(rank.copy())

    def edges(self, min_lcp: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in `order` whose LCP with the next suffix is at least `min_lcp`, and those LCPs."""
        coarse_ranks = self._ranks[min(min_lcp.bit_length(), len(self._ranks)) - 1][
            self.order
        ]
        indices = np.flatnonzero(coarse_ranks[:-1] == coarse_ranks[1:])
        left = self.order[indices]
        right = self.order[indices + 1]
        lcps = np.zeros(len(indices), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            lcps[rank[left + lcps] == rank[right + lcps]] += 1 << level
        return indices[lcps >= min_lcp], lcps[lcps >= min_lcp]


class _SortedPositionSet:
    """A sorted set of positions, stored in chunks to bound the number of elements moved per insertion."""

    __slots__ = ("size", "_chunks", "_dividers")

    def __init__(self, position: int):
        self.size = 1
        self._chunks = [[position]]
        self._dividers = []

    def absorb(self, other: _SortedPositionSet) -> Iterator[tuple[int, int]]:
        """Merge `other` into this set and yield the newly adjacent pairs that have one position from each set."""
        self.size += other.size
        previous, pending_successor = -inf, inf
        for position in chain.from_iterable(other._chunks):
            predecessor, successor = self._insert(position)
            if predecessor != previous:
                if pending_successor < position:
                    yield previous, pending_successor
                yield predecessor, position
            previous, pending_successor = position, successor
        if pending_successor < inf:
            yield previous, pending_successor

    def _insert(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor. Divider i is the first position of chunk i + 1."""
        chunk_index = bisect(self._dividers, position)
        chunk = self._chunks[chunk_index]
        index = bisect(chunk, position)
        predecessor = chunk[index - 1] if index else -inf
        successor = (
            chunk[index]
            if index < len(chunk)
            else (
                self._dividers[chunk_index]
                if chunk_index < len(self._dividers)
                else inf
            )
        )
        chunk.insert(index, position)
        if len(chunk) > 2 * _CHUNK_SIZE:
            self._chunks[chunk_index : chunk_index + 1] = (
                chunk[:_CHUNK_SIZE],
                chunk[_CHUNK_SIZE:],
            )
            self._dividers.insert(chunk_index, chunk[_CHUNK_SIZE])
        return predecessor, successor


def _find_run_seeds(
    positions: Sequence[int], lcps: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each run seed, given sorted suffixes and the `lcps` between adjacent ones."""
    parents, members = list(range(len(positions))), {}

    def find(suffix: int) -> int:
        while parents[suffix] != suffix:
            parents[suffix] = parents[parents[suffix]]
            suffix = parents[suffix]
        return suffix

    for edge in sorted(range(len(lcps)), key=lcps.__getitem__, reverse=True):
        root, other_root = find(edge), find(edge + 1)
        large = members.pop(root, None) or _SortedPositionSet(positions[root])
        small = members.pop(other_root, None) or _SortedPositionSet(
            positions[other_root]
        )
        if large.size < small.size:
            root, other_root, large, small = other_root, root, small, large
        parents[other_root], members[root] = root, large
        for left, right in large.absorb(small):
            if right - left <= lcps[edge]:
                yield left, lcps[edge] + right - left, right - left


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a (start, length, period) row per run, sorted by start and period. `symbols` must end in a unique sentinel.

    A run is at least twice as long as its period, so its seed has an LCP of at least half of `min_length`. Dropping
    edges with a smaller LCP splits the suffixes into independent components. A component whose suffixes are all
    preceded by the same symbol cannot contain the start of a run.
    """
    suffixes = _SuffixArray(symbols)
    indices, lcps = suffixes.edges(max(1, (min_length + 1) // 2))
    first_edges, sizes = find_runs(run_start_mask(indices - np.arange(len(indices))))
    left_mismatch_cumsum = lengths_to_offsets(
        symbols[suffixes.order[indices] - 1] != symbols[suffixes.order[indices + 1] - 1]
    )
    is_candidate = (
        left_mismatch_cumsum[first_edges + sizes] > left_mismatch_cumsum[first_edges]
    )

    runs, symbol_view = [], memoryview(symbols)
    for first_edge, index, size in zip(
        *(
            values[is_candidate].tolist()
            for values in (first_edges, indices[first_edges], sizes)
        )
    ):
        seeds = _find_run_seeds(
            suffixes.order[index : index + size + 1].tolist(),
            lcps[first_edge : first_edge + size].tolist(),
        )
        for start, length, period in seeds:
            if (
                length >= min_length
                and symbol_view[start - 1] != symbol_view[start + period - 1]
            ):
                runs.append((start, length, period))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(
        -1, 3
    )


def _remove_word_ranges(
    words: _WhitespaceWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the words in each [start, end) range from the texts, along with the whitespace before each word."""
    removed_words = np.flatnonzero(span_coverage_mask(starts, ends, len(words.starts)))
    byte_ranges = words.ends[removed_words - 1], words.ends[removed_words]
    removed_bytes = lengths_to_offsets(byte_ranges[1] - byte_ranges[0])[
        np.searchsorted(removed_words, words.offsets)
    ]
    return binary_array(
        words.data[~span_coverage_mask(*byte_ranges, len(words.data))],
        np.diff(words.text_offsets - removed_bytes),
    )


def _findings(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = _WhitespaceWords(texts)
    symbols = words.symbols()
    positions, lengths, periods = np.ascontiguousarray(
        find_maximal_runs(symbols, min_words).T
    )
    rows = symbols[positions] >> 32
    first_words = positions - rows
    text_offsets = words.text_offsets[rows]
    runs = struct_array(
        start=first_words - words.offsets[rows],
        length=lengths,
        period=periods,
        byte_start=words.starts[first_words] - text_offsets,
        byte_end=words.ends[first_words + lengths - 1] - text_offsets,
    )
    collapsed_texts = _remove_word_ranges(
        words, first_words + periods, first_words + lengths
    )
    return struct_array(
        runs=list_array(runs, rows, len(texts)), kept_text=collapsed_texts
    )


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Find all periodic runs in each full text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared byte for byte. A run has at least `min_words` words, is at least
    twice as long as its minimal period, and cannot be extended in either direction. Runs may overlap and nest.

    Adds `runs`, sorted by start and then period, with `start`, `length` and `period` in words, and `byte_start` and
    `byte_end` as UTF-8 offsets. Also adds `kept_text`, which omits every word in a run after its first period, along
    with the preceding whitespace, and is otherwise unchanged.

    A null or empty text has no runs and an empty `kept_text`. A text of n words takes O(n log^2 n) time in the worst
    case. Only the text is read, so null ids, ties and duplicate rows have no effect. Other columns and empty tables
    follow the package conventions.
    """
    result = make_text_udf(_findings, _RESULT_SCHEMA, min_words=min_words)(
        text_or_empty().cast("binary")
    )
    return with_struct_fields(
        docs, result.withField("kept_text", result["kept_text"].cast("string"))
    )
