"""Remove passages that are near-duplicates of a passage in an earlier document.

Exact duplicates of an earlier text are handled as a single passage and excluded from the search.

1. For each of several hash functions, group a text's passages by min-hash using the compact windows of its shingles
   (see `compact_windows`). Keep only windows whose min-hash occurs more than once.
2. Link each window to the earliest one with the same min-hash, so the number of links is linear in the number of
   occurrences. An interval join over the links of a document pair finds where enough hash functions agree.
3. In a large corpus, the earliest document containing a phrase is often unrelated and masks the passage's true source.
   So when two overlapping windows link to different documents, link their overlap to the earliest document with both
   min-hashes. Every passage is thus compared with the first document containing each pair of its min-hashes.
4. Verify the candidate spans from steps 2 and 3 against the texts.
5. Link the unresolved parts of spans that recur under all hash functions again, using the hash of each whole passage,
   to guarantee that every verbatim duplicate is found.
6. Compare each unresolved window with the rest of its bucket, since its source may be a later revision. Enumerating
   all pairs in a bucket would be quadratic, so two exact filters run first. A count filter drops passages with too
   many unshared shingles. A prefix filter joins the rest to all earlier documents containing their rarest shingles,
   at least one of which any match must contain. When even those are frequent, as in filled-in forms, long shingle runs
   also work as join keys (see `_required_run_lengths`), and each document uses the strategy with fewer candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetrail.llm.arrays import (
    run_start_mask,
    span_coverage_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    salted_hash,
    hash_spans,
)
from changetrail.llm.batches import (
    flatten_spans,
    list_array,
    struct_array,
    make_text_udf,
)
from changetrail.llm.compact_windows import (
    ROUNDING_TOLERANCE,
    compact_windows,
    distinct_counts,
    find_similar_spans,
)
from changetrail.llm.documents import (
    DOCUMENT_KEY,
    carried_text,
    doc_id_from_key,
    key_columns,
    select_keyed_texts,
    pack_columns,
    checkpoint_to_folder,
    staged_result,
    unpack_columns,
)
from changetrail.llm.lookups import salted_lookup
from changetrail.llm.recurring import Occurrences, find_recurring_keys
from changetrail.llm.spans import merge_spans, remove_spans
from changetrail.llm.words import Words
from changetrail.operators.joins import prefilter_by_keys
from changetrail.session import temporary_settings

_SOURCE_KEY = [f"source_{name}" for name in DOCUMENT_KEY]
_ACROSS_DOCUMENTS = "doc_key != source_doc_key OR text_key != source_text_key"
_IS_LINK = f"{_ACROSS_DOCUMENTS} OR start != source_start"
_WINDOW_COLUMNS = ["start", "last_start", "end"]
_MATCHES_SCHEMA = "array<struct<start long, end long, source_start long, source_end long, words long, similarity double>>"
_ENTRIES_SCHEMA = "array<struct<key long, start long, end long, role byte>>"
_PASSAGES_PER_STEP = 10_000
# Shingles above this frequency are treated as hot join keys. This affects only the plan, not the result.
_HOT_SHINGLE_THRESHOLD = 16
# An entry either indexes its span as a source or probes for one. Hot passages get two probe types; either suffices.
_OFFERS, _SEEKS, _BY_SHINGLES, _BY_RUNS = range(4)
# Use batches below Spark's 64 MB default to limit buffer sizes in both the JVM and the Python workers.
_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
# Staged tables contain mostly hashes and offsets, which do not benefit from dictionary encoding.
_STAGING_SETTINGS = {"parquet.enable.dictionary": "false"}
_SHINGLE_STATS_BITS = 15
_SHINGLE_STATS_MASK = 2**_SHINGLE_STATS_BITS - 1


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity criteria and MinHash settings for passage deduplication.

    A passage becomes a candidate if `min_agreeing` of its `n_hashes` min-hashes match. With the defaults, a
    minimum-length passage exactly at the similarity threshold becomes a candidate with 99.8% probability.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 6
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "shingle_words must be from 1 to min_words, and min_agreeing from 1 to n_hashes"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def _extract_minhash_windows(
    texts: pa.Array, matching: PassageDedupConfig
) -> Iterator[Occurrences]:
    """Yield compact windows keyed by min-hash.

    A window's minimum-length passages begin between bytes `start` and `last_start` and extend up to `end`.
    """
    words, width = Words(texts), matching.min_shingles
    shingles, counts = words.shingles(matching.shingle_words)
    long_enough = words.counts >= matching.min_words
    shingles = shingles[np.repeat(long_enough, counts)]
    offsets = lengths_to_offsets(counts * long_enough)
    for seed in range(matching.n_hashes):
        hashes = salted_hash(shingles, seed)
        left, centre, right = compact_windows(hashes, offsets, width)
        rows = np.searchsorted(offsets, centre, "right") - 1
        word_shift = words.offsets[rows] - offsets[rows]
        first = np.maximum(left, centre - width + 1) + word_shift
        last = np.minimum(centre, right - width) + word_shift
        spans = words.byte_spans(rows, first, last + matching.min_words - 1)
        yield rows, {
            "key": hashes[centre],
            "last_start": words.starts[last] - words.text_offsets[rows],
            **spans,
        }


def _extract_cross_source_overlaps(windows: pa.ListArray) -> Iterator[Occurrences]:
    """Yield the overlap of each pair of a text's `windows` that differ in `source`, keyed by both min-hashes.

    A window starts inside at most one window of each other hash function, so the overlap count is linear in windows.
    """
    rows, values = (
        lengths_to_segment_ids(windows.value_lengths().to_numpy()),
        windows.flatten(),
    )
    dedup_keys = np.stack(
        [values.field("key").to_numpy(), rows << 32 | values.field("start").to_numpy()]
    )
    order = np.lexsort(dedup_keys)
    distinct = order[run_start_mask(*dedup_keys[:, order])]
    rows, values = rows[distinct], values.take(distinct)

    start, last_start, end, key, source = (
        values.field(name).to_numpy() for name in (*_WINDOW_COLUMNS, "key", "source")
    )
    next_indices = np.arange(len(rows)) + 1
    counts = (
        np.searchsorted(rows << 32 | start, rows << 32 | last_start, "right")
        - next_indices
    )
    pairs = np.stack(
        [lengths_to_segment_ids(counts), concat_ranges(next_indices, counts)]
    )
    pairs = pairs[:, source[pairs[0]] != source[pairs[1]]]
    overlaps = {
        "start": start[pairs[1]],
        "last_start": last_start[pairs].min(axis=0),
        "end": end[pairs].min(axis=0),
    }
    yield rows[pairs[0]], {"key": key[pairs].sum(axis=0), **overlaps}


def _is_within_spans(
    spans: pa.ListArray, words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    """Return a mask of the word ranges fully contained in one of their text's `spans`, which must be sorted."""
    starts, ends = flatten_spans(spans, words.text_offsets)
    max_ends = np.maximum.accumulate(np.concatenate([[0], ends]))
    return (
        max_ends[np.searchsorted(starts, words.starts[first_words], "right")]
        >= words.ends[last_words]
    )


def _extract_unresolved_ngrams(
    texts: pa.Array, suspect: pa.ListArray, settled: pa.ListArray, size: int
) -> Iterator[Occurrences]:
    """Yield the hash, first `word` index and span of each `size`-word n-gram within `suspect` but not `settled`."""
    words = Words(texts)
    counts = np.maximum(words.counts - size + 1, 0)
    rows = lengths_to_segment_ids(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    is_unresolved = _is_within_spans(
        suspect, words, starts, starts + size - 1
    ) & ~_is_within_spans(settled, words, starts, starts + size - 1)
    rows = rows[is_unresolved]
    starts = starts[is_unresolved]
    keys = hash_spans(words.hashes(), starts, starts + size)
    yield rows, {
        "key": keys,
        "word": starts - words.offsets[rows],
        **words.byte_spans(rows, starts, starts + size - 1),
    }


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each position. Values must not exceed `width`."""
    return sliding_window_view(np.append(values, np.full(width, width)), len(values))[
        :width
    ].min(axis=0)


class _CandidateShingles:
    """The shingles in each text's `spans`, with their hashes (`keys`), `rows` and first word indices (`firsts`).

    `opens` marks the shingles that start a minimum-length passage contained in the same span.
    """

    def __init__(
        self, texts: pa.Array, spans: pa.ListArray, matching: PassageDedupConfig
    ):
        self.words = words = Words(texts)
        size = matching.shingle_words
        width = matching.min_shingles
        word_starts, word_ends = (
            np.searchsorted(words.starts, bounds)
            for bounds in flatten_spans(spans, words.text_offsets)
        )
        counts = np.maximum(word_ends - word_starts - size + 1, 0)
        self.firsts = concat_ranges(word_starts, counts)
        self.rows = np.repeat(
            lengths_to_segment_ids(spans.value_lengths().to_numpy()), counts
        )
        self._word_hashes = words.hashes()
        self.keys = self.phrases(self.firsts, size)
        self.opens = concat_ranges(0, counts) + width <= np.repeat(counts, counts)
        self._matching = matching

    def phrases(self, first_words: np.ndarray, n_words: int) -> np.ndarray:
        return hash_spans(
            self._word_hashes[: first_words.max(initial=0) + n_words],
            first_words,
            first_words + n_words,
        )

    def repeat_no_phrase(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Return a mask of the passages at shingle indices `starts` that have no duplicate n-gram of `n_words`."""
        n_ngrams = self._matching.min_words - n_words + 1
        first_words = self.firsts[starts]
        ngram_starts = np.flatnonzero(
            span_coverage_mask(
                first_words, first_words + n_ngrams, len(self._word_hashes)
            )
        )
        (counts,) = distinct_counts(self.phrases(ngram_starts, n_words), n_ngrams)
        return counts[np.searchsorted(ngram_starts, first_words)] == n_ngrams

    def entries(
        self, starts: np.ndarray, usable: np.ndarray, length: int, salt: int, role: int
    ) -> dict:
        """Build an index entry for each run of `length` `usable` shingles in the passages at the sorted `starts`.

        Each entry has a `key`, a `role`, its first shingle index (`place`) and the span of the passages containing it.
        """
        max_offset = self._matching.min_shingles - length
        unusable_cumsum = lengths_to_offsets(~usable)
        positions = np.flatnonzero(
            span_coverage_mask(starts, starts + max_offset + 1, len(self.keys))
        )
        positions = positions[
            unusable_cumsum[positions + length] == unusable_cumsum[positions]
        ]
        first = self.firsts[starts[np.searchsorted(starts, positions - max_offset)]]
        last = (
            self.firsts[starts[np.searchsorted(starts, positions, "right") - 1]]
            + self._matching.min_words
            - 1
        )
        keys = salted_hash(
            self.phrases(
                self.firsts[positions], length + self._matching.shingle_words - 1
            ),
            salt,
        )
        spans = self.words.byte_spans(self.rows[positions], first, last)
        return {
            "key": keys.view(np.int64),
            **spans,
            "role": np.full(len(positions), role, np.int8),
            "place": positions,
        }


def _extract_candidate_shingles(
    texts: pa.Array, spans: pa.ListArray, matching: PassageDedupConfig
) -> Iterator[Occurrences]:
    """Yield each shingle in `spans` with its first `word` index.

    `fewest` is the minimum distinct shingle count of the passages containing it.
    """
    shingles = _CandidateShingles(texts, spans, matching)
    width = matching.min_shingles
    (n_distinct,) = distinct_counts(shingles.keys, width)
    min_distinct = _sliding_min(
        np.where(shingles.opens, n_distinct, width)[::-1], width
    )[::-1]
    word_indices = shingles.firsts - shingles.words.offsets[shingles.rows]
    yield shingles.rows, {
        "key": shingles.keys,
        "word": word_indices,
        "fewest": min_distinct,
    }


def _select_prefix_filter_shingles(
    keys: np.ndarray,
    frequencies: np.ndarray,
    settled: np.ndarray,
    max_missing: np.ndarray,
) -> np.ndarray:
    """Select rare shingles for each passage (row), such that any match covering new text contains at least one.

    A match lacks at most `max_missing` shingles, so it contains one of any `max_missing + 1`. If the `settled`
    shingles are contiguous, it must also contain an unresolved shingle to cover any new text.
    """
    order = np.lexsort((keys, frequencies))
    sorted_keys = np.take_along_axis(keys, order, axis=1)
    in_prefix = np.empty(keys.shape, bool)
    ranks = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:, :1]) != 0, axis=1)
    np.put_along_axis(in_prefix, order, ranks <= max_missing[:, None], axis=1)
    is_contiguous = (np.diff(settled, prepend=False) & settled).sum(axis=1) == 1
    unresolved_is_cheaper = (frequencies * ~settled).sum(axis=1) < (
        frequencies * in_prefix
    ).sum(axis=1)
    return np.where(
        (is_contiguous & unresolved_is_cheaper)[:, None], ~settled, in_prefix
    ) & (frequencies > 0)


def _required_run_lengths(matching: PassageDedupConfig) -> dict[int, int]:
    """Map n to the number of consecutive shingles a match must share with a source that has no duplicate n-gram.

    Two shared shingles that overlap by n words have the same alignment in such a source, so the shingles between them
    are shared too. Each gap in a match thus costs several shingles, which limits the gaps in a passage without repeats.
    """
    size = matching.shingle_words
    width = matching.min_shingles
    min_overlap = ceil(
        2 * width * matching.threshold / (1 + matching.threshold) - ROUNDING_TOLERANCE
    )
    max_missing = width - min_overlap
    return {
        n: ceil(min_overlap / (1 + max_missing // (size - n)))
        for n in range(2, size - 1)
        if min_overlap > max_missing
    }


def _build_hot_shingle_entries(
    shingles: _CandidateShingles,
    probe_starts: np.ndarray,
    sources: np.ndarray,
    is_recurring: np.ndarray,
    in_prefix: np.ndarray,
    run_lengths: dict,
) -> Iterator[dict[str, np.ndarray]]:
    """Index each source by its longest valid run length, falling back to single shingles, and probe at every length."""

    def build_entries(
        source_starts: np.ndarray, probe_mask: np.ndarray, length: int, salt: int
    ) -> Iterator[dict[str, np.ndarray]]:
        for starts, usable, role in (
            (probe_starts, probe_mask, _BY_RUNS),
            (source_starts, is_recurring, _OFFERS),
        ):
            yield shingles.entries(starts, usable, length, salt, role)

    for n_words, length in run_lengths.items():
        has_unique_ngrams = shingles.repeat_no_phrase(sources, n_words)
        yield from build_entries(
            sources[has_unique_ngrams], is_recurring, length, salt=n_words
        )
        sources = sources[~has_unique_ngrams]
    yield from build_entries(sources, in_prefix, 1, salt=1)


def _entries(
    texts: pa.Array,
    spans: pa.ListArray,
    settled: pa.ListArray,
    shared: pa.ListArray,
    matching: PassageDedupConfig,
) -> pa.ListArray:
    """Build source and probe entries, with their spans, for passages that have enough `shared` shingles to match."""
    shingles = _CandidateShingles(texts, spans, matching)
    width = matching.min_shingles
    threshold = matching.threshold
    words = shingles.words
    first_words = shingles.firsts
    keys = shingles.keys
    packed_stats = shared.flatten().to_numpy()
    stats_rows = lengths_to_segment_ids(shared.value_lengths().to_numpy())
    positions = np.searchsorted(
        first_words,
        words.offsets[stats_rows] + (packed_stats >> 2 * _SHINGLE_STATS_BITS + 1),
    )
    is_recurring = np.zeros(len(keys), bool)
    frequencies = np.zeros(len(keys), np.int64)
    min_distinct = np.full(len(keys), width)
    is_recurring[positions] = True
    frequencies[positions], min_distinct[positions] = (
        packed_stats & _SHINGLE_STATS_MASK,
        packed_stats >> _SHINGLE_STATS_BITS & _SHINGLE_STATS_MASK,
    )
    hot_cumsum = lengths_to_offsets(frequencies > _HOT_SHINGLE_THRESHOLD)
    # Zero a shingle's frequency in the earliest document containing it, since no earlier source can match it.
    frequencies[positions] *= packed_stats >> 2 * _SHINGLE_STATS_BITS & 1

    n_distinct, n_recurring, n_earlier = distinct_counts(
        keys, width, is_recurring, frequencies > 0
    )
    min_match_size = np.maximum(
        _sliding_min(min_distinct, width), threshold * n_distinct
    )
    min_overlap = np.ceil(
        (n_distinct + min_match_size) * threshold / (1 + threshold) - ROUNDING_TOLERANCE
    )
    passage_unresolved = ~_is_within_spans(
        settled,
        words,
        first_words,
        np.minimum(first_words + matching.min_words, len(words.ends)) - 1,
    )
    probe_starts = np.flatnonzero(
        shingles.opens & passage_unresolved & (n_earlier >= min_overlap)
    )
    shingle_resolved = _is_within_spans(
        settled, words, first_words, first_words + matching.shingle_words - 1
    )
    run_lengths = _required_run_lengths(matching)
    is_probe, is_hot_probe, is_hot_passage = np.zeros((3, len(keys)), bool)
    for batch_start in range(0, len(probe_starts), _PASSAGES_PER_STEP):
        starts = probe_starts[batch_start : batch_start + _PASSAGES_PER_STEP]
        indices = starts[:, None] + np.arange(width)
        max_missing = n_distinct[starts] - min_overlap[starts]
        in_prefix = _select_prefix_filter_shingles(
            keys[indices], frequencies[indices], shingle_resolved[indices], max_missing
        )
        # Any match for such a passage contains a hot shingle, which ensures that its runs are indexed.
        can_use_runs = (
            (n_distinct[starts] == width)
            & (hot_cumsum[starts + width] - hot_cumsum[starts] > max_missing)
            & bool(run_lengths)
        )
        is_hot_passage[starts] = is_hot = can_use_runs & (
            (frequencies[indices] * in_prefix).max(axis=1) > _HOT_SHINGLE_THRESHOLD
        )
        is_probe[indices[in_prefix & ~is_hot[:, None]]] = is_hot_probe[
            indices[in_prefix & is_hot[:, None]]
        ] = True

    candidate_starts = np.flatnonzero(shingles.opens & (n_recurring >= min_overlap))
    masks_by_role = {
        _OFFERS: is_recurring,
        _SEEKS: is_probe,
        _BY_SHINGLES: is_hot_probe & ~is_probe,
    }
    parts = [
        shingles.entries(candidate_starts, usable, 1, 0, role)
        for role, usable in masks_by_role.items()
    ]
    hot_starts = candidate_starts[
        hot_cumsum[candidate_starts + width] > hot_cumsum[candidate_starts]
    ]
    parts += _build_hot_shingle_entries(
        shingles,
        np.flatnonzero(is_hot_passage),
        hot_starts,
        is_recurring,
        is_hot_probe,
        run_lengths,
    )
    entries = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    rows = shingles.rows[entries.pop("place")]
    return list_array(
        struct_array(**entries).take(np.argsort(rows, kind="stable")), rows, len(texts)
    )


def _extent(texts: pa.Array) -> pa.StructArray:
    """Return each text's word count and, if it has any words, the byte span from its first word to its last."""
    words = Words(texts)
    starts = np.append(words.starts, 0)[words.offsets[:-1]]
    ends = np.append(0, words.ends)[words.offsets[1:]]
    return struct_array(
        start=starts - words.text_offsets[:-1],
        end=ends - words.text_offsets[:-1],
        words=words.counts,
    )


def _verify(
    stretches: pa.Array, sources: pa.Array, matching: PassageDedupConfig
) -> pa.ListArray:
    """Find the passages in each candidate excerpt that are similar to a passage in its source excerpt."""
    sides = Words(stretches), Words(sources)
    shingled = [words.shingles(matching.shingle_words) for words in sides]
    pairs = zip(
        *(np.split(shingles, np.cumsum(counts)[:-1]) for shingles, counts in shingled)
    )
    match_rows = [
        (row, *match)
        for row, pair in enumerate(pairs)
        for match in find_similar_spans(
            *pair, matching.min_shingles, matching.threshold
        )
    ]
    *int_columns, similarity = np.array(match_rows, float).reshape(-1, 6).T
    rows, start, end, source_start, source_end = np.array(int_columns, np.int64)
    target_spans, source_spans = (
        words.byte_spans(
            rows,
            words.offsets[rows] + first,
            words.offsets[rows] + stop + matching.shingle_words - 2,
        )
        for words, first, stop in zip(sides, (start, source_start), (end, source_end))
    )
    matches = struct_array(
        **target_spans,
        source_start=source_spans["start"],
        source_end=source_spans["end"],
        words=end - start + matching.shingle_words - 1,
        similarity=similarity,
    )
    return list_array(matches, rows, len(stretches))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return documents with the same text as an earlier one, with the earliest document's id as `source_id`."""
    digests = checkpoint_to_folder(
        texts.select(
            *DOCUMENT_KEY, F.unhex(F.sha2("text", 256)).substr(1, 16).alias("digest")
        )
    )
    key_ranges = digests.groupBy("digest").agg(
        F.min("doc_key").alias("first"), F.max("doc_key").alias("last")
    )
    duplicates = salted_lookup(
        digests, key_ranges.where("first < last"), ["digest"], F.col("doc_key")
    )
    return (
        duplicates.where("doc_key > first")
        .select(*DOCUMENT_KEY, doc_id_from_key("first").alias("source_id"))
        .distinct()
    )


def _prefilter_texts(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Prefilter `texts` to the staged `documents` to reduce shuffle size. A few false positives may remain."""
    return prefilter_by_keys(texts, DOCUMENT_KEY, documents.select(DOCUMENT_KEY))


def _exact_duplicate_passages(
    duplicates: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return one full-text passage for each exact duplicate with at least `min_words` words."""
    extent = make_text_udf(_extent, "start long, end long, words long")("text").alias(
        "extent"
    )
    extents = checkpoint_to_folder(
        _prefilter_texts(texts, duplicates)
        .select(*DOCUMENT_KEY, extent)
        .select(*DOCUMENT_KEY, "extent.*")
    )
    passages = extents.where(F.col("words") >= min_words).join(duplicates, DOCUMENT_KEY)
    return passages.selectExpr(
        "*", "start AS source_start", "end AS source_end", "1d AS similarity"
    )


def _join_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the hash `key`, which is never null but may be skewed.

    Joining on the bitwise complement forces a shuffle even for a side just aggregated by key, so skewed partitions can
    be split. A null-safe join would too, but it sorts by two values, whereas a single number allows a radix sort.
    """
    join_condition = F.bitwise_not("key") == F.bitwise_not("right_key")
    return left.join(right.withColumnRenamed("key", "right_key"), join_condition).drop(
        "right_key"
    )


def _with_source(df: DataFrame) -> DataFrame:
    """Add `source_*` columns from the earliest row with the same `key`, which may be the row itself."""
    df = checkpoint_to_folder(df)
    columns = [
        *DOCUMENT_KEY,
        *(name for name in df.columns if name not in ("key", *DOCUMENT_KEY)),
    ]
    earliest = df.groupBy("key").agg(F.min(F.struct(*columns)).alias("source"))
    earliest = earliest.select(
        "key", *(F.col("source")[name].alias(f"source_{name}") for name in columns)
    )
    return _join_by_key(df, earliest)


def _link_overlaps(windows: DataFrame) -> DataFrame:
    """Link each overlap of two windows with different sources to the earliest document with both min-hashes."""
    window = F.struct(*_WINDOW_COLUMNS, "key", F.xxhash64(*_SOURCE_KEY).alias("source"))
    by_document = (
        windows.select(*DOCUMENT_KEY, window.alias("window"))
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
    )
    window_lists = by_document.agg(F.collect_list("window").alias("windows"))
    return _with_source(
        find_recurring_keys(
            window_lists, DOCUMENT_KEY, _extract_cross_source_overlaps, _WINDOW_COLUMNS
        )
    ).where(_ACROSS_DOCUMENTS)


def _compute_bounding_spans(links: DataFrame, *group_columns: str) -> DataFrame:
    """Return the bounding span on each side of the links, grouped by document pair and `group_columns`."""
    bounds = [F.min(name).alias(name) for name in ("start", "source_start")]
    bounds += [F.max(name).alias(name) for name in ("end", "source_end")]
    return (
        links.groupBy(*DOCUMENT_KEY, *_SOURCE_KEY, *group_columns)
        .agg(*bounds)
        .drop(*group_columns)
    )


def _overlap_spans(depth: int, prefix: str = "") -> Column:
    """Build an aggregate expression for the sorted spans of passages covered by at least `depth` windows.

    With starts and last starts sorted independently, `depth` intervals overlap wherever a last start is at least
    the start `depth - 1` positions later. Windows from the same hash function never overlap.
    """
    starts, last_starts, ends = (
        F.sort_array(F.collect_list(prefix + name)) for name in _WINDOW_COLUMNS
    )
    spans = F.arrays_zip(
        F.slice(starts, depth, F.size(starts)).alias("start"),
        last_starts.alias("last"),
        ends.alias("end"),
    )
    return F.filter(spans, lambda span: span["start"] <= span["last"])


def _find_minhash_candidates(links: DataFrame, min_agreeing: int) -> DataFrame:
    """Return each document pair's bounding spans over the passages with at least `min_agreeing` matching windows."""
    pairs = (
        links.where(_ACROSS_DOCUMENTS)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, *_SOURCE_KEY)
    )
    overlaps = pairs.agg(
        _overlap_spans(min_agreeing).alias("ours"),
        _overlap_spans(min_agreeing, "source_").alias("theirs"),
    )
    return overlaps.where("size(ours) > 0 AND size(theirs) > 0").select(
        *DOCUMENT_KEY,
        *_SOURCE_KEY,
        F.array_min("ours.start").alias("start"),
        F.array_max("ours.end").alias("end"),
        F.array_min("theirs.start").alias("source_start"),
        F.array_max("theirs.end").alias("source_end"),
    )


def _collect_resolved_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("settled")
    )


def _filter_unresolved_links(links: DataFrame, settled: DataFrame) -> DataFrame:
    is_resolved = F.exists(
        "settled",
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )
    return (
        links.join(settled, DOCUMENT_KEY, "left")
        .where(~is_resolved.eqNullSafe(True))
        .drop("settled")
    )


def _find_verbatim_candidates(
    unresolved_links: DataFrame, passages: DataFrame, n_hashes: int
) -> DataFrame:
    """Return each document's candidate spans for verbatim duplicates (`suspect`) and its resolved spans (`settled`).

    Under every hash function, both occurrences of such a duplicate lie in an unresolved window or its source.
    """
    endpoints = [
        F.struct(
            *(
                F.col(prefix + name).alias(name)
                for name in DOCUMENT_KEY + _WINDOW_COLUMNS
            )
        )
        for prefix in ("", "source_")
    ]
    windows = unresolved_links.select("key", F.inline(F.array(*endpoints))).distinct()
    candidates = (
        windows.groupBy(*DOCUMENT_KEY)
        .agg(_overlap_spans(n_hashes).alias("suspect"))
        .where("size(suspect) > 0")
    )
    return checkpoint_to_folder(
        candidates.join(_collect_resolved_spans(passages), DOCUMENT_KEY, "left")
    )


def _find_verbatim_spans(
    candidates: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the unresolved spans that appear verbatim in an earlier document."""
    extract_ngrams = partial(_extract_unresolved_ngrams, size=min_words)
    ngrams = find_recurring_keys(
        _prefilter_texts(texts, candidates).join(candidates, DOCUMENT_KEY),
        DOCUMENT_KEY,
        extract_ngrams,
        ["word", "start", "end"],
    )
    links = (
        _with_source(ngrams)
        .where(_ACROSS_DOCUMENTS)
        .withColumn("shift", F.col("word") - F.col("source_word"))
    )
    run_id = F.col("word") - F.dense_rank().over(
        Window.partitionBy(*DOCUMENT_KEY, *_SOURCE_KEY, "shift").orderBy("word")
    )
    return _compute_bounding_spans(links.withColumn("run", run_id), "shift", "run")


def _find_candidate_spans(
    windows: DataFrame, unresolved_links: DataFrame, min_agreeing: int
) -> DataFrame:
    """Return the `spans` of passages that share enough buckets with unresolved windows in the same or later documents.

    Resolved passages are included, since a revision may be similar only to the previous revision.
    """
    buckets = unresolved_links.groupBy("key").agg(F.max("doc_key").alias("latest"))
    bucket_windows = _join_by_key(
        windows.select(*DOCUMENT_KEY, "key", *_WINDOW_COLUMNS), buckets
    ).where("doc_key <= latest")
    overlaps = (
        bucket_windows.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(_overlap_spans(min_agreeing).alias("spans"))
    )
    return checkpoint_to_folder(
        merge_spans(overlaps.select(*DOCUMENT_KEY, F.inline("spans")))
    )


def _compute_shared_shingle_stats(
    spans: DataFrame, texts: DataFrame, matching: PassageDedupConfig
) -> DataFrame:
    """Compute statistics for the `shared` shingles in each document's `spans`, dropping documents with too few to match.

    Each shingle's statistics are packed into one integer. From high bits to low: its first word index, whether an
    earlier document contains it, the minimum distinct shingle count of any passage containing it, and its frequency.
    """
    candidate_texts = _prefilter_texts(texts, spans).join(spans, DOCUMENT_KEY)
    shingles = checkpoint_to_folder(
        find_recurring_keys(
            candidate_texts,
            DOCUMENT_KEY,
            partial(_extract_candidate_shingles, matching=matching),
            ["word", "fewest"],
        )
    )
    frequency, min_distinct = (
        F.least(value, F.lit(_SHINGLE_STATS_MASK))
        for value in (F.count("*"), F.min("fewest"))
    )
    packed_counts = (F.shiftleft(min_distinct, _SHINGLE_STATS_BITS) + frequency).alias(
        "tally"
    )
    key_stats = shingles.groupBy("key").agg(
        packed_counts, F.min(F.struct(*DOCUMENT_KEY)).alias("earliest")
    )
    is_later = (F.struct(*DOCUMENT_KEY) > F.col("earliest")).cast("long")
    packed_stats = F.shiftleft(
        2 * F.col("word") + is_later, 2 * _SHINGLE_STATS_BITS
    ) + F.col("tally")
    shingle_stats = _join_by_key(shingles.drop("fewest"), key_stats).select(
        *DOCUMENT_KEY, packed_stats.alias("fact")
    )
    min_passage_size = F.min(
        F.shiftright("fact", _SHINGLE_STATS_BITS).bitwiseAND(_SHINGLE_STATS_MASK)
    ).alias("fewest")
    shared = (
        shingle_stats.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("fact").alias("shared"), min_passage_size)
    )
    return shared.where(
        F.size("shared") >= F.col("fewest") * matching.threshold - ROUNDING_TOLERANCE
    ).drop("fewest")


def _select_cheaper_probes(probes: DataFrame, source_entries: DataFrame) -> DataFrame:
    """For each document, drop the probes of the strategy (shingles or runs) that would match more source entries."""

    def count_candidates(role: int) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col("count")).otherwise(0)).over(
            Window.partitionBy(*DOCUMENT_KEY)
        )

    costlier_role = F.when(
        count_candidates(_BY_RUNS) < count_candidates(_BY_SHINGLES), _BY_SHINGLES
    ).otherwise(_BY_RUNS)
    probes_with_cost = _join_by_key(
        probes, source_entries.groupBy("key").count()
    ).withColumn("dearer", costlier_role)
    return probes_with_cost.where("role != dearer").select(
        *DOCUMENT_KEY, "key", "start", "end"
    )


def _find_fuzzy_candidates(
    windows: DataFrame,
    links: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    matching: PassageDedupConfig,
) -> DataFrame:
    """Pair each span in `links` not resolved by `passages` with every earlier span that could match it."""
    resolved_spans = _collect_resolved_spans(passages)
    spans = _find_candidate_spans(
        windows,
        _filter_unresolved_links(links.where(_ACROSS_DOCUMENTS), resolved_spans),
        matching.min_agreeing,
    )
    shared = staged_result(
        texts.sparkSession,
        lambda: _compute_shared_shingle_stats(spans, texts, matching),
    )

    entry_array = make_text_udf(_entries, _ENTRIES_SCHEMA, matching=matching)(
        "text", "spans", "settled", "shared"
    )
    candidate_texts = (
        _prefilter_texts(texts, shared)
        .join(spans, DOCUMENT_KEY)
        .join(shared.hint("merge"), DOCUMENT_KEY)
        .join(resolved_spans, DOCUMENT_KEY, "left")
    )
    entries = checkpoint_to_folder(
        candidate_texts.select(*DOCUMENT_KEY, F.inline_outer(entry_array))
    )
    probes = entries.where(F.col("role") != _OFFERS)
    source_entries = entries.where(F.col("role") == _OFFERS).drop("role")
    source_entries = checkpoint_to_folder(
        prefilter_by_keys(source_entries, ["key"], probes.select("key"))
    )
    sources = source_entries.toDF(*_SOURCE_KEY, "key", "source_start", "source_end")
    probes = checkpoint_to_folder(_select_cheaper_probes(probes, source_entries))
    return _compute_bounding_spans(
        _join_by_key(probes, sources).where(
            F.struct(*_SOURCE_KEY) < F.struct(*DOCUMENT_KEY)
        )
    )


def _verify_candidates(
    stretches: DataFrame, texts: DataFrame, matching: PassageDedupConfig
) -> DataFrame:
    """Compare each candidate span's text with its source and return the passages that meet the similarity threshold."""

    def extract_excerpt(prefix: str) -> Column:
        start = F.col(f"{prefix}start").cast("int")
        end = F.col(f"{prefix}end").cast("int")
        return F.substring(F.col("text").cast("binary"), start + 1, end - start)

    stretches = checkpoint_to_folder(stretches)
    # Both joins reuse the same shuffle of the texts.
    texts = _prefilter_texts(
        texts, stretches.select(DOCUMENT_KEY).union(stretches.select(_SOURCE_KEY))
    )
    with_source_text = stretches.join(
        texts.toDF(*_SOURCE_KEY, "text"), _SOURCE_KEY
    ).withColumn("source", extract_excerpt("source_"))
    pairs = (
        with_source_text.drop("text")
        .repartition(*DOCUMENT_KEY)
        .dropDuplicates(stretches.columns)
        .join(texts, DOCUMENT_KEY)
    )
    matches = make_text_udf(_verify, _MATCHES_SCHEMA, matching=matching)(
        extract_excerpt(""), "source"
    )
    absolute_offsets = [
        (F.col(f"{prefix}start") + F.col("match")[prefix + bound]).alias(prefix + bound)
        for prefix in ("", "source_")
        for bound in ("start", "end")
    ]
    passages = pairs.withColumn("match", F.explode_outer(matches))
    passages = passages.select(
        *DOCUMENT_KEY,
        *absolute_offsets,
        doc_id_from_key("source_doc_key").alias("source_id"),
        "match.words",
        "match.similarity",
    )
    return checkpoint_to_folder(passages).where(F.col("similarity").isNotNull())


def _find_repeated_passages(
    texts: DataFrame, matching: PassageDedupConfig
) -> DataFrame:
    """Return the duplicate `passages` of each document, omitting documents with none."""
    run_stage = partial(staged_result, texts.sparkSession)

    def verify(stretches: Callable[[], DataFrame]) -> DataFrame:
        return run_stage(lambda: _verify_candidates(stretches(), texts, matching))

    def build_minhash_spans() -> DataFrame:
        candidates = _find_minhash_candidates(links, matching.min_agreeing)
        return _compute_bounding_spans(
            candidates.union(_link_overlaps(windows).select(candidates.columns))
        )

    def build_verbatim_spans() -> DataFrame:
        return _find_verbatim_spans(
            _find_verbatim_candidates(
                unresolved_links, minhash_matches, matching.n_hashes
            ),
            texts,
            matching.min_words,
        )

    duplicates = run_stage(lambda: _find_exact_duplicates(texts))
    originals = texts.join(duplicates, DOCUMENT_KEY, "anti")
    windows = run_stage(
        lambda: _with_source(
            find_recurring_keys(
                originals,
                DOCUMENT_KEY,
                partial(_extract_minhash_windows, matching=matching),
                _WINDOW_COLUMNS,
            )
        )
    )
    links = windows.where(_IS_LINK)
    minhash_matches = verify(build_minhash_spans)
    unresolved_links = checkpoint_to_folder(
        _filter_unresolved_links(links, _collect_resolved_spans(minhash_matches))
    )
    resolved_passages = minhash_matches.unionByName(verify(build_verbatim_spans))
    fuzzy_matches = verify(
        lambda: _find_fuzzy_candidates(
            windows, unresolved_links, resolved_passages, texts, matching
        )
    )
    passages = resolved_passages.unionByName(fuzzy_matches).unionByName(
        _exact_duplicate_passages(duplicates, texts, matching.min_words)
    )
    return passages.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(
            F.collect_set(F.struct(*minhash_matches.drop(*DOCUMENT_KEY).columns))
        ).alias("passages")
    )


def remove_repeated_passages(
    docs: DataFrame, matching: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that are near-duplicates of one in a document with a smaller id, keeping the first occurrence.

    Two passages match if both have at least `min_words` words and the Jaccard similarity of their shingle sets meets
    the threshold. Near-duplicates are found with high probability, even if each of their phrases occurs earlier in an
    unrelated text or an older revision. Verbatim duplicates are always found: no sequence of `min_words` input words
    remains intact in two documents. Duplicates within a single document are kept.

    Adds `passages`, each with its `start` and `end` UTF-8 byte offsets, the same for its source, `source_id`, `words`
    and `similarity`; passages may overlap. Also adds `kept_text`, the text with those passages removed. Texts shorter
    than `min_words` are unchanged, and a null text yields an empty string. A row delivered twice is not matched against
    itself. Null and tied ids, other columns and empty tables follow the package conventions.
    """
    with temporary_settings(docs.sparkSession, _ARROW_SETTINGS | _STAGING_SETTINGS):
        repeated_passages = staged_result(
            docs.sparkSession,
            lambda: _find_repeated_passages(select_keyed_texts(docs), matching),
        )
    return unpack_columns(
        pack_columns(docs, *key_columns()).join(
            repeated_passages, DOCUMENT_KEY, "left"
        ),
        passages=F.coalesce("passages", F.array()),
        kept_text=remove_spans(carried_text(), F.col("passages")).cast("string"),
    )
