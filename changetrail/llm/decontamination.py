"""Detect and remove training documents that contain benchmark text.

Each corpus partition is split into shards of a few megabytes, and a word-level suffix array is built per shard.
Every suffix of every benchmark item is looked up in it by binary search. The corpus is never shuffled, so duplicates
and frequent passages cause no skew. Each shard's suffix array is reused across benchmark blocks. A benchmark too
large to broadcast at once takes several passes, and only the match results are kept between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.llm.arrays import (
    run_start_mask,
    span_coverage_mask,
    batch_binary_search,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from changetrail.llm.batches import (
    flatten_spans,
    list_array,
    struct_array,
    iter_text_blocks,
    make_text_udf,
)
from changetrail.llm.documents import (
    carried_text,
    pack_columns,
    checkpoint_to_folder,
    text_or_empty,
    unpack_columns,
)
from changetrail.llm.prefix_hashes import PrefixHashes
from changetrail.llm.prefix_sums import PrefixSums
from changetrail.llm.words import Words

BENCHMARK_BLOCK_BYTES = 4 << 20
BENCHMARK_PASS_BYTES = 64 << 20

_SHARD_BYTES = 2 << 20
_ITEM_OVERHEAD_BYTES = 16
_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, hit_spans: array<struct<start: long, end: long>>,"
    " item_ids: array<string>, longest_match: struct<words: long, start: long>>"
)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of `tokens` by prefix doubling. The last token must be unique."""
    order = np.argsort(tokens)
    rank = np.empty(len(tokens), np.int64)
    unresolved = np.arange(len(tokens))
    keys = tokens[order]
    depth = 1
    while len(unresolved):
        is_run_start = run_start_mask(keys)
        rank[order[unresolved]] = np.maximum.accumulate(
            np.where(is_run_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = order[unresolved]
        keys = rank[tied_suffixes] * len(tokens) + rank[tied_suffixes + depth]
        key_order = np.argsort(keys)
        order[unresolved], keys, depth = (
            tied_suffixes[key_order],
            keys[key_order],
            depth * 2,
        )
    return order


class _Shard:
    """A suffix array over a batch of documents, plus benchmark items encoded with the same vocabulary.

    `tokens` holds the documents followed by the items. Each text ends with a unique sentinel token, so a match
    cannot extend past its end. `offsets` holds the start of each text.
    """

    def __init__(self, documents: Words):
        encoded = documents.values().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._counts = documents.counts
        self._lay_out(self._words, self._counts)
        self.suffixes = suffix_array(self.tokens)

    def load(self, items: Words) -> None:
        """Encode `items` and append them after the documents, replacing any previously loaded items."""
        tokens = (
            pc.index_in(items.values(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        self._lay_out(
            np.concatenate([self._words, tokens]),
            np.concatenate([self._counts, items.counts]),
        )

    def _lay_out(self, word_ids: np.ndarray, counts: np.ndarray) -> None:
        self.tokens = np.insert(
            word_ids,
            np.cumsum(counts),
            len(self._vocabulary) + 1 + np.arange(len(counts)),
        )
        self.offsets = lengths_to_offsets(counts + 1)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def find(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each span of `tokens`, return the first suffix array index and the count of suffixes starting with it."""
        first = np.zeros(len(starts), np.int64)
        n_matches = np.full(len(starts), len(self.suffixes))
        for depth in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((n_matches > 0) & (lengths > depth))
            low, target_tokens = first[active], self.tokens[starts[active] + depth]
            lower_bound, upper_bound = (
                batch_binary_search(
                    n_matches[active],
                    lambda n: self.tokens[self.suffixes[low + n - 1] + depth] < limit,
                )
                for limit in (target_tokens, target_tokens + 1)
            )
            first[active], n_matches[active] = (
                low + lower_bound,
                upper_bound - lower_bound,
            )
        return first, n_matches

    def longest_matches(
        self,
        starts: np.ndarray,
        first: np.ndarray,
        n_matches: np.ndarray,
        suffix_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix at `suffix_ranks` with any item suffix.

        Each item suffix at `starts` gets an insertion point within its range of the suffix array. The best match for
        a document suffix is the nearest item suffix on either side.
        """
        hashes = PrefixHashes(self.tokens)

        def lcp_length(ranks: np.ndarray, item_starts: np.ndarray) -> np.ndarray:
            return hashes.common_extension(
                self.suffixes[ranks], item_starts, len(self.tokens) - item_starts
            )

        def sorts_before_item(n: np.ndarray) -> np.ndarray:
            depth = lcp_length(first + n - 1, starts)
            return (
                self.tokens[self.suffixes[first + n - 1] + depth]
                < self.tokens[starts + depth]
            )

        insertion_points = first + batch_binary_search(n_matches, sorts_before_item)
        predecessors = starts[
            np.lexsort((lcp_length(insertion_points, starts), insertion_points))
        ]
        successors = starts[
            np.lexsort((-lcp_length(insertion_points - 1, starts), insertion_points))
        ]
        n_preceding = np.searchsorted(np.sort(insertion_points), suffix_ranks, "right")
        neighbours = predecessors.take(n_preceding - 1, mode="clip"), successors.take(
            n_preceding, mode="clip"
        )
        return np.maximum(
            *(lcp_length(suffix_ranks, neighbour) for neighbour in neighbours)
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _search_block(
    shard: _Shard,
    items: pa.Array,
    window: int,
    hit_mask: np.ndarray,
    best_matches: np.ndarray,
) -> np.ndarray:
    """Return matching text and item indices as a two-row array. Updates `hit_mask` and `best_matches` in place."""
    n_texts = len(best_matches)
    item_words = Words(items)
    shard.load(item_words)
    n_windows = np.maximum(item_words.counts - window + 1, item_words.counts > 0)
    starts = concat_ranges(shard.offsets[n_texts:-1], n_windows)
    lengths = np.repeat(np.minimum(item_words.counts, window), n_windows)
    first, n_matches = shard.find(starts, lengths)
    starts, lengths, first, n_matches = (
        values[n_matches > 0] for values in (starts, lengths, first, n_matches)
    )

    # Deduplicate n-grams across items so that each is expanded into its occurrences only once.
    _, unique_indices, ngram_ids = np.unique(
        first * (window + 1) + lengths, return_index=True, return_inverse=True
    )
    suffix_ranks = concat_ranges(first[unique_indices], n_matches[unique_indices])
    hit_ngram_ids = lengths_to_segment_ids(n_matches[unique_indices])
    positions = shard.suffixes[suffix_ranks]
    rows = shard.text_of(positions)
    hit_mask |= span_coverage_mask(
        positions, positions + lengths[unique_indices][hit_ngram_ids], len(hit_mask)
    )
    if len(suffix_ranks):
        match_lengths = shard.longest_matches(starts, first, n_matches, suffix_ranks)
        match_lengths = np.where(
            match_lengths >= window,
            match_lengths,
            lengths[unique_indices][hit_ngram_ids],
        )
        np.maximum.at(
            best_matches, rows, match_lengths << 32 | positions - shard.offsets[rows]
        )

    ngram_ids, ngram_items = _distinct_pairs(ngram_ids, shard.text_of(starts) - n_texts)
    item_offsets, item_counts = find_runs(run_start_mask(ngram_ids))
    matched_rows, matched_ngrams = _distinct_pairs(rows, hit_ngram_ids)
    matched_items = ngram_items[
        concat_ranges(item_offsets[matched_ngrams], item_counts[matched_ngrams])
    ]
    return np.stack(
        _distinct_pairs(
            np.repeat(matched_rows, item_counts[matched_ngrams]), matched_items
        )
    )


def _search_shard(
    texts: pa.Array,
    known_spans: pa.ListArray,
    items: pa.RecordBatch,
    window: int,
    items_bytes: int,
) -> pa.StructArray:
    """Return the match results for each text, merging `known_spans` from earlier passes into its hits."""
    words = Words(texts)
    shard = _Shard(words)
    best_matches = np.zeros(len(texts), np.int64)
    match_pairs = [np.zeros((2, 0), np.int64)]
    hit_mask = span_coverage_mask(
        *flatten_spans(known_spans, shard.offsets), len(shard.suffixes)
    )
    for block in iter_text_blocks(items.columns, items_bytes):
        match_pairs.append(
            _search_block(shard, items["text"][block], window, hit_mask, best_matches)
            + [[0], [block.start]]
        )
    item_rows, item_indices = _distinct_pairs(*np.concatenate(match_pairs, axis=1))

    span_starts, span_lengths = find_runs(run_start_mask(hit_mask))
    span_starts, span_lengths = (
        span_starts[hit_mask[span_starts]],
        span_lengths[hit_mask[span_starts]],
    )
    span_rows = shard.text_of(span_starts)
    span_starts -= shard.offsets[span_rows]
    return struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_rows, span_lengths, len(texts)).astype(np.int64),
        hit_spans=list_array(
            struct_array(start=span_starts, end=span_starts + span_lengths),
            span_rows,
            len(texts),
        ),
        item_ids=list_array(items["item_id"].take(item_indices), item_rows, len(texts)),
        longest_match=struct_array(
            words=best_matches >> 32, start=best_matches & 0xFFFFFFFF
        ),
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield at least one block of benchmark items. Each is at most `block_bytes`, excluding its last item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    size_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    items = items.distinct().select(
        "*", size_bytes.alias("cost"), F.xxhash64("item_id", "text").alias("turn")
    )
    prefix_sums = PrefixSums(items, "turn", ["cost"])
    with_offsets = checkpoint_to_folder(prefix_sums.add_to(items))
    for start in range(0, max(1, prefix_sums.totals["cost"]), block_bytes):
        block = with_offsets.where(
            F.col("cost_before").between(start, start + block_bytes - 1)
        ).toArrow()
        yield pa.record_batch(
            {name: block[name].combine_chunks() for name in ("item_id", "text")}
        )


def _search_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    pass_bytes: int,
) -> DataFrame:
    """Apply `pack_columns` and add the match results as `found`. Earlier passes are joined in on the text digest."""
    if window < 1:
        raise ValueError("window must be at least 1")
    packed_docs = pack_columns(docs, F.sha2(text_or_empty(), 256).alias("digest"))
    rows = packed_docs.withColumn("found", F.lit(None).cast(_FINDINGS_SCHEMA))
    for pass_index, items in enumerate(_iter_item_blocks(benchmark, pass_bytes)):
        if pass_index:
            previous_matches = (
                checkpoint_to_folder(rows.select("digest", "found"))
                .where(_is_contaminated())
                .dropDuplicates(["digest"])
            )
            rows = packed_docs.join(
                checkpoint_to_folder(previous_matches), "digest", "left"
            )
        search_kwargs = {"items": items, "window": window, "items_bytes": block_bytes}
        search_udf = make_text_udf(
            _search_shard, _FINDINGS_SCHEMA, _SHARD_BYTES, **search_kwargs
        )
        rows = rows.withColumn("new", search_udf(carried_text(), "found.hit_spans"))
        item_ids = F.array_union(
            "new.item_ids", F.coalesce("found.item_ids", F.array())
        )
        merged = F.col("new").withField(
            "item_ids", F.sort_array(F.array_compact(item_ids))
        )
        merged = merged.withField(
            "longest_match", F.greatest("new.longest_match", "found.longest_match")
        )
        rows = rows.withColumn("found", merged).drop("new")
    return rows


def _is_contaminated() -> Column:
    return F.col("found.n_hit") > 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    pass_bytes: int = BENCHMARK_PASS_BYTES,
) -> DataFrame:
    """Find where documents contain `window` consecutive words of a `benchmark` item (`item_id` and `text`).

    Shorter items must match in full. Items with no words or a null text match nothing. Adds these columns:

    - `n_words` and `n_hit`: the total and matched word counts; both 0 for a null or empty text.
    - `hit_spans`: the maximal runs of matched words, as 0-based `start` and `end` word offsets.
    - `item_ids`: the distinct ids of the matched items, as sorted strings. Items with a null id match but are omitted.
    - `longest_match`: the `words` and `start` of the longest verbatim match (the last on ties), or null if none.
    - `contaminated`: whether any word matched.

    Document ids are not used, so null ids, duplicate ids and duplicate rows do not affect the result. Other columns
    and empty tables follow the package conventions, and an empty benchmark leaves every document clean.
    `block_bytes` and `pass_bytes` set how much of the benchmark is searched and broadcast at once, respectively,
    and affect only the execution plan.
    """
    rows = _search_documents(docs, benchmark, window, block_bytes, pass_bytes)
    return unpack_columns(
        rows,
        **{
            name: F.col("found")[name]
            for name in ("n_words", "n_hit", "hit_spans", "item_ids")
        },
        longest_match=F.when(_is_contaminated(), F.col("found.longest_match")),
        contaminated=_is_contaminated(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    pass_bytes: int = BENCHMARK_PASS_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, returning only the input columns."""
    return unpack_columns(
        _search_documents(docs, benchmark, window, block_bytes, pass_bytes).where(
            ~_is_contaminated()
        )
    )
