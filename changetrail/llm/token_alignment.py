"""Alignment of two tokenizations of the same texts, for cross-tokenizer model distillation.

Tokens are byte intervals. The tokens from both tokenizers are sorted by start offset and merged into groups that end
at shared boundaries. A link is a pair of overlapping tokens, one from each tokenizer. Counting the documents in which
two ids are linked gives a translation table between the vocabularies.

Texts are tokenized once and the ids are checkpointed. Only partial counts of id pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.text import column_named
from changetrail.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from changetrail.llm.batches import (
    binary_array,
    struct_array,
    iter_text_blocks,
    to_utf8_buffers,
)
from changetrail.llm.documents import (
    pack_columns,
    checkpoint_to_folder,
    text_or_empty,
    unpack_columns,
)
from changetrail.llm.vocabularies import Tokenizer, WordwiseEncoder, token_id_dtype

# At 17 bytes each, this many id pairs with their counts take 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

_ENCODING_BLOCK_BYTES = 2 << 20
_ALIGNING_BLOCK_BYTES = 256 << 10

# Separator before an id in the `groups` string: start of text, new group, start of the B side, or continuation.
_SEPARATORS = ("", ";", "|", ",")
_OPENS_TEXT, _OPENS_GROUP, _OPENS_SIDE, _CONTINUES = range(4)

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SEQUENCE_COLUMNS = ("a_ids", "b_ids", "a_groups", "b_groups")
_SUMMARY_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} array<int>" for name in _SEQUENCE_COLUMNS),
    ]
)

_Sizes = tuple[np.ndarray, np.ndarray]


def coalesce(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two tokenizations of the same bytes, given their token sizes, which must be positive.

    Returns the group indexes of the A tokens and of the B tokens, then the A and B token indexes of each link, in order.
    """
    ends = np.concatenate(
        [np.cumsum(a_sizes, dtype=np.int32), np.cumsum(b_sizes, dtype=np.int32)]
    )
    starts = ends - np.concatenate([a_sizes, b_sizes])
    is_b = np.arange(len(ends)) >= len(a_sizes)
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    groups = np.empty(len(order), np.int32)
    groups[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    # Each token after the first in a group starts inside the other tokenizer's latest token, so it adds one link.
    inner_indexes = np.flatnonzero(~is_group_start)
    b_running_count = np.cumsum(is_b[order], dtype=np.int32)[inner_indexes]
    return (
        groups[: len(a_sizes)],
        groups[len(a_sizes) :],
        inner_indexes - b_running_count,
        b_running_count - 1,
    )


class _TokenizedBlock:
    """One tokenizer's flattened token `ids` for a block of texts, with `offsets` marking where each text starts."""

    def __init__(self, packed_ids: pa.Array, sizes: np.ndarray):
        data, offsets = to_utf8_buffers(packed_ids)
        dtype = token_id_dtype(len(sizes))
        self.ids = data.view(dtype).astype(np.int32)
        self.offsets = offsets // dtype.itemsize

    def per_text(self, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), values.astype(np.int32, copy=False)
        )


class _AlignedBlock:
    """The alignment of a block of texts. For each link, `pairs` holds its id pair as one key and `owners` its text index."""

    def __init__(self, a_packed_ids: pa.Array, b_packed_ids: pa.Array, sizes: _Sizes):
        self.a, self.b = map(_TokenizedBlock, (a_packed_ids, b_packed_ids), sizes)
        self.a_groups, self.b_groups, link_a, link_b = coalesce(
            sizes[0][self.a.ids], sizes[1][self.b.ids]
        )
        self.n_groups = int(self.a_groups.max(initial=-1)) + 1
        self.group_offsets = np.append(self.a_groups, self.n_groups)[
            self.a.offsets
        ].astype(np.int64)
        self.link_offsets = np.searchsorted(link_a, self.a.offsets)
        self.owners = lengths_to_segment_ids(np.diff(self.link_offsets))
        self.pairs = (
            self.a.ids[link_a].astype(np.int64) * len(sizes[1]) + self.b.ids[link_b]
        )
        self._n_pairs = len(sizes[0]) * len(sizes[1])

    def held_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, pair key and occurrence count of each distinct (text, pair) combination."""
        text_pair_keys = np.sort(self.owners * self._n_pairs + self.pairs)
        run_starts, occurrences = find_runs(run_start_mask(text_pair_keys))
        return *np.divmod(text_pair_keys[run_starts], self._n_pairs), occurrences

    def notation(self, id_strings: pa.Array) -> pa.Array:
        """Format each text's groups as 'a1,a2|b1;a3|b2,b3'. `id_strings` holds every id prefixed with every separator."""
        is_a_start = run_start_mask(self.a_groups)
        is_b_start = run_start_mask(self.b_groups)
        a_separators = np.where(is_a_start, _OPENS_GROUP, _CONTINUES)
        a_separators[self.a.offsets[:-1][np.diff(self.a.offsets) > 0]] = _OPENS_TEXT
        b_separators = np.where(is_b_start, _OPENS_SIDE, _CONTINUES)
        b_group_starts = np.flatnonzero(is_b_start)
        a_group_ends = np.append(np.flatnonzero(is_a_start)[1:], len(is_a_start))
        string_indexes = np.empty(len(is_a_start) + len(is_b_start), np.int64)
        string_indexes[np.arange(len(is_a_start)) + b_group_starts[self.a_groups]] = (
            self.a.ids * len(_SEPARATORS) + a_separators
        )
        string_indexes[np.arange(len(is_b_start)) + a_group_ends[self.b_groups]] = (
            self.b.ids * len(_SEPARATORS) + b_separators
        )
        data, offsets = to_utf8_buffers(id_strings.take(string_indexes))
        return binary_array(
            data, np.diff(offsets[self.a.offsets + self.b.offsets])
        ).view(pa.string())


@dataclass(frozen=True)
class _FrequentPairs:
    """A lookup table of `count` and `is_best` for pairs with a count of at least `min_count`, sorted by pair key."""

    min_count: int
    pairs: np.ndarray
    count: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, limit: int) -> _FrequentPairs:
        """Collect the frequent pairs, using the smallest power-of-two count threshold that keeps at most `limit`."""
        log2_histogram = dict(
            counts.groupBy(F.length(F.bin("count")) - 1).count().collect()
        )
        exponent = next(
            cutoff
            for cutoff in range(64)
            if sum(n for bucket, n in log2_histogram.items() if bucket >= cutoff)
            <= limit
        )
        table = (
            counts.where(F.col("count") >= 1 << exponent)
            .select("pair", "count", "is_best")
            .toArrow()
            .sort_by("pair")
        )
        return cls(1 << exponent, *(column.to_numpy() for column in table.columns))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `pairs` and return the indexes of the matches in the input and in this table."""
        positions = np.searchsorted(self.pairs, pairs)
        in_bounds = np.flatnonzero(positions < len(self.pairs))
        matches = in_bounds[self.pairs[positions[in_bounds]] == pairs[in_bounds]]
        return matches, positions[matches]

    def sums(self, aligned: _AlignedBlock) -> dict[str, np.ndarray]:
        """Compute `n_best` and `count_sum` for each text, counting only links whose pair is frequent."""
        encoded_pairs = pa.array(aligned.pairs).dictionary_encode()
        matches, positions = self.find(encoded_pairs.dictionary.to_numpy())
        values = np.zeros((2, len(encoded_pairs.dictionary)), np.int64)
        values[:, matches] = self.is_best[positions], self.count[positions]
        totals = (
            np.diff(
                lengths_to_offsets(row[encoded_pairs.indices.to_numpy()])[
                    aligned.link_offsets
                ]
            )
            for row in values
        )
        return dict(zip(("n_best", "count_sum"), totals))


def _encode_text(text: Column, a: Tokenizer, b: Tokenizer) -> Column:
    """Tokenize `text` with `a` and `b`, returning a struct of the two id sequences packed as binary."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordwiseEncoder([a, b])
        dtypes = [token_id_dtype(len(tokenizer.spellings)) for tokenizer in (a, b)]
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_text_blocks([batch], _ENCODING_BLOCK_BYTES)
        ):
            a_ids, b_ids = (
                binary_array(ids.astype(dtype), counts * dtype.itemsize)
                for dtype, (ids, counts) in zip(dtypes, encoder.encode(texts))
            )
            yield struct_array(a=a_ids, b=b_ids)

    return F.arrow_udf(encode, "a binary, b binary")(F.try_validate_utf8(text))


def _iter_aligned_blocks(
    batches: Iterator[pa.RecordBatch], sizes: _Sizes
) -> Iterator[tuple[pa.RecordBatch, _AlignedBlock]]:
    for batch in batches:
        for rows in iter_text_blocks(batch.columns, _ALIGNING_BLOCK_BYTES):
            yield batch[rows], _AlignedBlock(batch["a"][rows], batch["b"][rows], sizes)


def _count_pairs_per_block(
    batches: Iterator[pa.RecordBatch], sizes: _Sizes
) -> Iterator[pa.RecordBatch]:
    for _, aligned in _iter_aligned_blocks(batches, sizes):
        pairs, counts = np.unique(aligned.held_pairs()[1], return_counts=True)
        yield pa.record_batch({"pair": pairs, "count": counts})


def _count_pairs(encoded: DataFrame, sizes: _Sizes) -> DataFrame:
    """Compute the document frequency of each linked id pair. Rows per `a_id` are bounded by B's vocabulary size."""
    partial_counts = encoded.select("a", "b").mapInArrow(
        partial(_count_pairs_per_block, sizes=sizes), "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "*",
        f"int(pair div {len(sizes[1])}) AS a_id",
        f"int(pair % {len(sizes[1])}) AS b_id",
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def _sum_rare_pairs(
    encoded: DataFrame, counts: DataFrame, frequent_pairs: _FrequentPairs, sizes: _Sizes
) -> DataFrame:
    """Compute per-row sums over links not in `frequent_pairs`. These pairs are rare, so the join has no hot keys."""

    def extract_rare_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, aligned in _iter_aligned_blocks(batches, sizes):
            text_pairs = np.stack(aligned.held_pairs())
            text_indexes, pairs, occurrences = np.delete(
                text_pairs, frequent_pairs.find(text_pairs[1])[0], axis=1
            )
            yield pa.record_batch(
                {
                    "row": block["row"].take(text_indexes),
                    "pair": pairs,
                    "occurrences": occurrences,
                }
            )

    links = encoded.select("row", "a", "b").mapInArrow(
        extract_rare_links, "row long, pair long, occurrences long"
    )
    sums = F.expr("sum(occurrences * int(is_best)) AS rare_best"), F.expr(
        "sum(occurrences * count) AS rare_sum"
    )
    return (
        links.join(counts.where(F.col("count") < frequent_pairs.min_count), "pair")
        .groupBy("row")
        .agg(*sums)
    )


def _alignment_summary(frequent_pairs: _FrequentPairs, sizes: _Sizes) -> Column:
    """Build a struct of alignment results from the id columns `a` and `b`. Its sums cover only the frequent pairs."""

    def summarize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        id_strings = pa.array(
            [
                f"{separator}{token_id}"
                for token_id in range(max(map(len, sizes)))
                for separator in _SEPARATORS
            ]
        )
        for _, aligned in _iter_aligned_blocks(
            (pa.record_batch(list(columns), names=["a", "b"]) for columns in batches),
            sizes,
        ):
            a = aligned.a
            b = aligned.b
            first_groups = aligned.group_offsets[:-1]
            yield struct_array(
                n_a=np.diff(a.offsets),
                n_b=np.diff(b.offsets),
                n_groups=np.diff(aligned.group_offsets),
                n_links=np.diff(aligned.link_offsets),
                **frequent_pairs.sums(aligned),
                a_ids=a.per_text(a.ids),
                b_ids=b.per_text(b.ids),
                a_groups=a.per_text(
                    aligned.a_groups - np.repeat(first_groups, np.diff(a.offsets))
                ),
                b_groups=b.per_text(
                    aligned.b_groups - np.repeat(first_groups, np.diff(b.offsets))
                ),
                groups=aligned.notation(id_strings),
            )

    return F.arrow_udf(summarize, f"{_SUMMARY_SCHEMA}, groups string")("a", "b")


@dataclass(frozen=True)
class AlignmentResult:
    """The per-document alignments and corpus-wide pair counts returned by `align_tokenizers`."""

    documents: DataFrame
    pair_counts: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> AlignmentResult:
    """Encode each full text with both tokenizers, with a leading space and no special tokens, and align the results.

    `pair_counts` has one row per linked `a_id` and `b_id`, with the `count` of input rows that link them.
    `is_best` marks the pairs with the highest count for their `a_id`, including ties.

    `documents` has every input row, with `text` replaced by these columns:

    - `a_ids` and `b_ids`, the token ids; `a_groups` and `b_groups`, each token's zero-based group index.
    - `groups`, the same alignment as a string: 'a1,a2|b1;a3|b2,b3'.
    - `n_a`, `n_b`, `n_groups` and `n_links`; `n_best`, the number of links whose pair has `is_best` set; and
      `count_sum`, the sum of the pair counts over all links.

    A text gets no tokens, zero counts and empty `groups` if it is null, empty or invalid UTF-8, or if it does not
    round-trip exactly through both tokenizers. Every row is counted, including duplicates, and document ids are
    ignored. Other columns and empty tables follow the package conventions.

    `max_broadcast_pairs` affects only the execution plan: up to that many of the most frequent pairs are sent to
    every task, and the rest are joined.
    """
    sizes = a.sizes, b.sizes
    packed_docs = pack_columns(
        docs,
        F.monotonically_increasing_id().alias("row"),
        _encode_text(text_or_empty(), a, b).alias("ids"),
    )
    encoded = checkpoint_to_folder(
        packed_docs.select(
            *map(column_named, pack_columns(docs.drop("text")).columns), "row", "ids.*"
        )
    )

    counts = checkpoint_to_folder(_count_pairs(encoded, sizes))
    frequent_pairs = _FrequentPairs.of(counts, max_broadcast_pairs)
    if frequent_pairs.min_count > 1:
        encoded = encoded.join(
            checkpoint_to_folder(
                _sum_rare_pairs(encoded, counts, frequent_pairs, sizes)
            ),
            "row",
            "left",
        )
    else:
        encoded = encoded.withColumns({"rare_best": F.lit(0), "rare_sum": F.lit(0)})

    output_columns = {
        name: F.col("found")[name]
        for name in (*_SEQUENCE_COLUMNS, "groups", *_COUNT_COLUMNS)
    }
    output_columns["n_best"] += F.zeroifnull("rare_best")
    output_columns["count_sum"] += F.zeroifnull("rare_sum")
    documents = unpack_columns(
        encoded.withColumn("found", _alignment_summary(frequent_pairs, sizes)),
        **output_columns,
    )
    return AlignmentResult(documents, counts.select("a_id", "b_id", "count", "is_best"))
