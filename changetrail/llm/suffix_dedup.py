"""Exact substring deduplication using a distributed suffix array.

A suffix array places equal substrings next to each other. Here it is built in many small partitions:

1. Each window of `min_bytes` has an anchor (minimizer): its substring of one third the length with the smallest hash.
   Equal windows have equal anchors, so the suffix array can be partitioned by anchor. Adjacent windows usually
   share an anchor and are shuffled together as one contiguous span of text, called a piece.
2. Only pieces with a recurring anchor are fetched. For the rest of the corpus, at most a hash is shuffled.
3. The suffixes of each anchor are sorted (see `suffix_sort`). A suffix equal to its predecessor is a duplicate.

Hot anchors are salted across several groups. The first occurrences from each group are then re-keyed by their full
content and compared again, which keeps groups small without missing any duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.llm.arrays import (
    blocks,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    hash_spans,
)
from changetrail.llm.batches import binary_array, flatten_spans, to_utf8_buffers
from changetrail.llm.documents import (
    DOCUMENT_KEY,
    carried_text,
    key_columns,
    select_keyed_texts,
    pack_columns,
    checkpoint_to_folder,
    unpack_columns,
)
from changetrail.llm.recurring import Occurrences, find_recurring_keys
from changetrail.llm.spans import merge_spans, remove_spans
from changetrail.llm.suffix_sort import Suffixes
from changetrail.operators.joins import join_on

PIECES_PER_GROUP = 1_000

_SCAN_BYTES = 1 << 15
_SORT_BYTES = 1 << 21
_PIECE_SCHEMA = "doc_key long, text_key long, start long, end long, piece binary"


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits of each hash."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _extract_anchored_pieces(texts: pa.Array, min_bytes: int) -> Iterator[Occurrences]:
    """Yield the spans of consecutive windows that share an anchor, keyed by the anchor's hash."""
    data, offsets = to_utf8_buffers(texts)
    anchor_bytes = max(1, min_bytes // 3)
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    for chunk_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + min_bytes - 1]
        hashes = hash_spans(chunk, slice(0, -anchor_bytes), slice(anchor_bytes, None))
        anchors = _sliding_argmin(hashes, min_bytes - anchor_bytes + 1)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(is_run_start))
            ]
            - chunk_start
        ] = True
        run_starts, run_lengths = find_runs(is_run_start)
        rows = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        in_bounds = chunk_start + run_starts + min_bytes <= offsets[rows + 1]
        rows = rows[in_bounds]
        run_starts = run_starts[in_bounds]
        run_lengths = run_lengths[in_bounds]
        starts = chunk_start + run_starts - offsets[rows]
        yield rows, {
            "key": hashes[anchors[run_starts]],
            "start": starts,
            "end": starts + run_lengths + min_bytes - 1,
        }


def _fetch_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `wanted` spans into one row per piece, with its bytes, in text order.

    Duplicate input rows may be split at different offsets, so each piece is truncated to exclude the next one's first window.
    """
    for batch in batches:
        data, offsets = to_utf8_buffers(batch["text"])
        starts, ends = flatten_spans(batch["wanted"], offsets)
        starts, unique_indexes = np.unique(starts, return_index=True)
        ends = np.minimum(
            ends[unique_indexes], np.append(starts[1:], len(data)) + min_bytes - 1
        )
        keys, rows = (
            batch["wanted"].flatten().field("key"),
            np.searchsorted(offsets, starts, "right") - 1,
        )
        for block in blocks(ends - starts, _SORT_BYTES):
            lengths = ends[block] - starts[block]
            text_offsets = offsets[rows[block]]
            columns = {name: batch[name].take(rows[block]) for name in DOCUMENT_KEY}
            columns |= {
                "start": starts[block] - text_offsets,
                "end": ends[block] - text_offsets,
            }
            piece = binary_array(data[concat_ranges(starts[block], lengths)], lengths)
            yield pa.record_batch(
                columns | {"piece": piece, "key": keys.take(unique_indexes[block])}
            )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group is split across batches. The input must be sorted by `group`."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_offsets = lengths_to_offsets(
            find_runs(run_start_mask(rows["group"].to_numpy()))[1]
        )
        group_bytes = np.diff(to_utf8_buffers(rows["piece"])[1][group_offsets])
        output_batches = [
            rows[group_offsets[block.start] : group_offsets[block.stop]]
            for block in blocks(group_bytes, _SORT_BYTES)
        ]
        yield from output_batches[:-1]
        pending = output_batches[-1:]
    yield from pending


def _is_duplicate_suffix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return a mask of the suffixes that equal an earlier entry in the same group."""
    order, equals_previous = Suffixes(data, starts, lengths).sort(groups)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = equals_previous
    return is_duplicate


def _group_numbers(pieces: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(run_start_mask(pieces["group"].to_numpy()))


def _build_span_batch(
    pieces: pa.RecordBatch,
    rows: np.ndarray,
    relative_starts: np.ndarray | int,
    sizes: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a batch of document spans that begin `relative_starts` bytes into the pieces at `rows`."""
    starts = pieces["start"].to_numpy()[rows] + relative_starts
    columns = {name: pieces[name].take(rows) for name in DOCUMENT_KEY} | {
        "start": starts,
        "end": starts + sizes,
    }
    return pa.record_batch(
        columns
        | {"piece": pa.nulls(len(rows), pa.binary()) if content is None else content}
    )


def _sort_strings(pieces: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Sort the individual windows of the pieces and yield spans in the same format as `_sort_block`."""
    data, offsets = to_utf8_buffers(pieces["piece"])
    window_counts = np.diff(offsets) - min_bytes + 1
    rows = lengths_to_segment_ids(window_counts)
    relative_starts = concat_ranges(0, window_counts)
    starts = offsets[rows] + relative_starts
    sizes = np.full(len(rows), min_bytes)
    is_duplicate = _is_duplicate_suffix(
        data, starts, sizes, _group_numbers(pieces)[rows]
    )
    run_starts, run_lengths = find_runs(run_start_mask(rows, is_duplicate))
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    yield _build_span_batch(
        pieces,
        rows[run_starts],
        relative_starts[run_starts],
        run_lengths + min_bytes - 1,
    )

    unresolved = np.flatnonzero(
        pieces["crowded"].to_numpy(zero_copy_only=False)[rows] & ~is_duplicate
    )
    for indexes in (
        unresolved[block] for block in blocks(sizes[unresolved], _SORT_BYTES)
    ):
        content = binary_array(
            data[concat_ranges(starts[indexes], sizes[indexes])], sizes[indexes]
        )
        yield _build_span_batch(
            pieces, rows[indexes], relative_starts[indexes], sizes[indexes], content
        )


def _sort_block(pieces: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with a null `piece`, plus the unresolved first occurrences in salted (`crowded`) groups."""
    data, offsets = to_utf8_buffers(pieces["piece"])
    lengths = np.diff(offsets)
    groups = _group_numbers(pieces)

    # Sorting only the first suffix of each piece is enough to resolve all suffixes of fully duplicated pieces.
    is_duplicate = _is_duplicate_suffix(data, offsets[:-1], lengths, groups)
    yield _build_span_batch(
        pieces, np.flatnonzero(is_duplicate), 0, lengths[is_duplicate]
    )

    # Each window of a piece has the anchor at a different offset, so it can only match a window of another piece.
    has_other_pieces = np.bincount(groups[~is_duplicate])[groups] > 1
    is_salted = pieces["crowded"].to_numpy(zero_copy_only=False)
    yield from _sort_strings(
        pieces.filter(~is_duplicate & (has_other_pieces | is_salted)), min_bytes
    )


def _sort_pieces(pieces: DataFrame, min_bytes: int, pieces_per_group: int) -> DataFrame:
    """Sort the pieces' suffixes within each `key`, salting hot keys, and return duplicate and unresolved spans."""
    hot_keys = (
        pieces.groupBy("key")
        .agg(F.ceil(F.count("*") / pieces_per_group).alias("splits"))
        .where("splits > 1")
    )
    grouped = join_on(pieces, checkpoint_to_folder(hot_keys), ["key"], "left").select(
        F.xxhash64("key", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "splits")).alias(
            "group"
        ),
        F.col("splits").isNotNull().alias("crowded"),
        *DOCUMENT_KEY,
        "start",
        "piece",
    )

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches):
            yield from _sort_block(block, min_bytes)

    return (
        grouped.repartition("group")
        .sortWithinPartitions("group", *DOCUMENT_KEY, "start")
        .mapInArrow(sort_suffixes, _PIECE_SCHEMA)
    )


def _find_recurring_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return pieces with a recurring anchor, checkpointed so the text and piece shuffles are never on disk together.

    Pieces are written in text order, where adjacent ones overlap and therefore compress well.
    """
    extract_pieces = partial(_extract_anchored_pieces, min_bytes=min_bytes)
    keys = checkpoint_to_folder(
        find_recurring_keys(
            texts, DOCUMENT_KEY, extract_pieces, ["start", "end"], within_texts=True
        )
    )
    spans = (
        keys.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "end", "key")).alias("wanted"))
    )
    fetch = partial(_fetch_pieces, min_bytes=min_bytes)
    return checkpoint_to_folder(
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(spans, DOCUMENT_KEY)
        .mapInArrow(fetch, f"{_PIECE_SCHEMA}, key long")
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, pieces_per_group: int
) -> DataFrame:
    pieces = _find_recurring_pieces(texts, min_bytes)
    duplicate_spans = []
    for iteration in count():
        spans = checkpoint_to_folder(_sort_pieces(pieces, min_bytes, pieces_per_group))
        duplicate_spans.append(spans.where(F.col("piece").isNull()).drop("piece"))
        pieces = spans.where(F.col("piece").isNotNull()).withColumn(
            "key", F.xxhash64(F.lit(iteration), "piece")
        )
        if pieces.isEmpty():
            return checkpoint_to_folder(
                merge_spans(reduce(DataFrame.unionByName, duplicate_spans))
            )


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings never span
    documents, may overlap their earlier occurrence, and are always matched against the original input.
    `pieces_per_group` affects only the execution plan.

    Adds `removed_spans`, the maximal removed ranges as `start` and `end` UTF-8 byte offsets; `kept_bytes`, the exact
    remaining bytes; and `kept_text`, those bytes decoded with U+FFFD replacing any split character. Texts shorter than
    `min_bytes` are unchanged, and null texts become empty. Duplicate deliveries of a row do not match each other.
    Null and tied ids, other columns and empty tables follow the package conventions.
    """
    if min_bytes < 1 or pieces_per_group < 2:
        raise ValueError("min_bytes must be at least 1 and pieces_per_group at least 2")
    spans = _find_repeated_spans(select_keyed_texts(docs), min_bytes, pieces_per_group)
    docs_with_spans = pack_columns(docs, *key_columns()).join(
        spans, DOCUMENT_KEY, "left"
    )
    return unpack_columns(
        docs_with_spans.withColumn(
            "kept", remove_spans(carried_text(), F.col("spans"))
        ),
        removed_spans=F.coalesce("spans", F.array()),
        kept_bytes=F.col("kept"),
        kept_text=F.make_valid_utf8(F.col("kept").cast("string")),
    )
