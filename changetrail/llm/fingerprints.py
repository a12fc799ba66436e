"""Column functions for text fingerprinting and span comparison, based on polynomial prefix hashes.

Lengths and 0-based offsets are measured in code points. Null texts are treated as empty, and invalid UTF-8 bytes as
U+FFFD. The hashes use fixed bases so that stored fingerprints stay comparable; they protect against accidental
collisions, not adversarial ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.arrays import let
from changetrail.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from changetrail.llm.batches import binary_array, make_text_udf, to_utf8_buffers
from changetrail.llm.documents import text_or_empty, with_struct_fields
from changetrail.llm.prefix_hashes import BASES, PrefixHashes
from changetrail.llm.prefix_sums import binary_search

# The prefix lengths that a fingerprint records: 1 to 8, then four for each doubling.
PREFIX_LENGTHS = sorted({step << shift for step in range(1, 8) for shift in range(29)})

# The number of bins in a text's MinHash sketch, and the length of the spans (shingles) hashed into them.
SKETCH_BINS = 64
SPAN_LENGTH = 16

_HEX_DIGITS_PER_FIELD = 8
_FULL_TEXT_FIELDS = 1 + len(BASES)
_HEADER_FIELDS = _FULL_TEXT_FIELDS + SKETCH_BINS
_EMPTY_BIN = 2**32 - 1


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts`, and each text's start offset and length."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return (
        np.frombuffer(
            str(to_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        ),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def _compute_sketches(
    hashes: PrefixHashes, code_points: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each text's MinHash sketch: the minimum span hash in each bin.

    Spans start at local minima, where a code point is no greater than either neighbour. These boundaries are
    content-defined, so an edit changes only the spans that touch it, even if it shifts the rest of the text.
    """
    interior = code_points[1:-1]
    starts = (
        np.flatnonzero((interior <= code_points[:-2]) & (interior <= code_points[2:]))
        + 1
    )
    text_indices = np.searchsorted(ends, starts - 1, "right")
    in_bounds = starts + SPAN_LENGTH <= ends[text_indices]
    high, low = hashes.of(starts[in_bounds], SPAN_LENGTH)
    span_hashes = (mix64((high << 32 | low).view(np.uint64)) >> 1).view(np.int64)
    sketches = np.full(len(ends) * SKETCH_BINS, _EMPTY_BIN)
    np.minimum.at(
        sketches,
        text_indices[in_bounds] * SKETCH_BINS + span_hashes % SKETCH_BINS,
        span_hashes >> 32,
    )
    return sketches


def _fingerprints(texts: pa.Array) -> pa.Array:
    code_points, starts, lengths = _to_code_points(texts)
    hashes = PrefixHashes(code_points)
    n_prefixes = np.searchsorted(PREFIX_LENGTHS, lengths, "right")
    offsets = lengths_to_offsets(_HEADER_FIELDS + n_prefixes)
    fields = np.empty(offsets[-1], ">u4")
    for index, values in enumerate([lengths, *hashes.of(starts, lengths)]):
        fields[offsets[:-1] + index] = values
    bin_indices = offsets[:-1, None] + _FULL_TEXT_FIELDS + np.arange(SKETCH_BINS)
    fields[bin_indices.ravel()] = _compute_sketches(
        hashes, code_points, starts + lengths
    )
    prefix_hashes, *_ = hashes.of(
        np.repeat(starts, n_prefixes),
        np.take(PREFIX_LENGTHS, concat_ranges(0, n_prefixes)),
    )
    fields[concat_ranges(offsets[:-1] + _HEADER_FIELDS, n_prefixes)] = prefix_hashes
    return binary_array(
        fields.tobytes().hex().encode(), np.diff(offsets) * _HEX_DIGITS_PER_FIELD
    ).view(pa.string())


def fingerprint(text: Column) -> Column:
    """Return a hex string encoding the text's length, full hash, MinHash sketch and prefix hashes.

    Equal texts have equal fingerprints. Prefixes are hashed at `PREFIX_LENGTHS`, so a fingerprint grows by 32 digits
    each time the text length doubles.
    """
    return make_text_udf(_fingerprints, "string")(_sanitize_text(text))


def fingerprint_similarity(left: str, right: str) -> Column:
    """Estimate the fraction of shared text from two fingerprint columns. The result is 1 only for identical texts.

    The sketches estimate the fraction of shared spans regardless of position, to within about 0.06. Short texts have
    few spans, so the known common prefix length divided by the longer text's length is used as a lower bound.
    """

    def get_field(column: str, index: Column) -> Column:
        return F.nullif(
            F.substring(
                column, index * _HEX_DIGITS_PER_FIELD + 1, _HEX_DIGITS_PER_FIELD
            ),
            F.lit(""),
        )

    def prefixes_match(n_prefixes: Column) -> Column:
        return get_field(left, n_prefixes + _HEADER_FIELDS - 1) == get_field(
            right, n_prefixes + _HEADER_FIELDS - 1
        )

    n_matching_prefixes = binary_search(len(PREFIX_LENGTHS), prefixes_match)
    max_length = F.conv(
        F.greatest(get_field(left, F.lit(0)), get_field(right, F.lit(0))), 16, 10
    ).cast("long")
    prefix_similarity = F.try_divide(
        F.get(F.lit([0, *PREFIX_LENGTHS]), n_matching_prefixes), max_length
    )

    def extract_sketch(column: str) -> Column:
        digits = F.substring(
            column,
            _FULL_TEXT_FIELDS * _HEX_DIGITS_PER_FIELD + 1,
            SKETCH_BINS * _HEX_DIGITS_PER_FIELD,
        )
        return F.regexp_extract_all(digits, F.lit(f".{{{_HEX_DIGITS_PER_FIELD}}}"), 0)

    def dice_coefficient(matches: Column) -> Column:
        n_matches = F.array_size(F.array_remove(matches, False))
        return F.try_divide(2 * n_matches, F.array_size(matches) + n_matches)

    bin_matches = F.zip_with(
        extract_sketch(left),
        extract_sketch(right),
        lambda a, b: F.when(F.least(a, b) != f"{_EMPTY_BIN:x}", a == b),
    )
    similarity = F.least(
        F.greatest(
            prefix_similarity, let(F.array_compact(bin_matches), dice_coefficient)
        ),
        max_length / (max_length + 1),
    )
    return F.when(F.col(left) == F.col(right), 1.0).when(
        F.col(left) != F.col(right), similarity
    )


def _prepare_span_comparison(
    left: pa.Array, left_offset: pa.Array, right: pa.Array, right_offset: pa.Array
) -> tuple:
    """Return the prefix hashes, both offsets into them, and the maximum comparable length in code points.

    The length is -1 if either offset is null or out of bounds.
    """
    code_points, starts, lengths = _to_code_points(pa.concat_arrays([left, right]))
    offsets = pa.concat_arrays([left_offset, right_offset]).fill_null(-1).to_numpy()
    max_lengths = (
        np.where((offsets >= 0) & (offsets <= lengths), lengths - offsets, -1)
        .reshape(2, -1)
        .min(axis=0)
    )
    return (
        PrefixHashes(code_points),
        *(starts + np.clip(offsets, 0, lengths)).reshape(2, -1),
        max_lengths,
    )


def _common_extensions(*places: pa.Array) -> pa.Array:
    hashes, left, right, max_lengths = _prepare_span_comparison(*places)
    return pa.array(hashes.common_extension(left, right, np.maximum(max_lengths, 0)))


def _spans_equal(lengths: pa.Array, *places: pa.Array) -> pa.Array:
    hashes, left, right, max_lengths = _prepare_span_comparison(*places)
    lengths = lengths.fill_null(-1).to_numpy()
    in_bounds = (lengths >= 0) & (lengths <= max_lengths)
    return pa.array(
        in_bounds & hashes.equal(left, right, np.where(in_bounds, lengths, 0))
    )


def _places(
    left: Column, left_offset: Column | int, right: Column, right_offset: Column | int
) -> list[Column]:
    return [
        _sanitize_text(left),
        F.lit(left_offset).cast("long"),
        _sanitize_text(right),
        F.lit(right_offset).cast("long"),
    ]


def common_extension(
    left: Column, left_offset: Column | int, right: Column, right_offset: Column | int
) -> Column:
    """Return the common prefix length of two texts from the given offsets; 0 if an offset is null or out of bounds."""
    return make_text_udf(_common_extensions, "long")(
        *_places(left, left_offset, right, right_offset)
    )


def spans_equal(
    left: Column,
    left_offset: Column | int,
    right: Column,
    right_offset: Column | int,
    length: Column | int,
) -> Column:
    """Return whether the `length` code points at the given offsets are equal; false if either span is out of bounds."""
    return make_text_udf(_spans_equal, "boolean")(
        F.lit(length).cast("long"), *_places(left, left_offset, right, right_offset)
    )


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from each document's full text, without a shuffle.

    Document ids are not used, so null ids, duplicate ids and duplicate rows do not affect the result. Other columns
    and empty tables follow the package conventions.
    """
    return with_struct_fields(
        docs, F.struct(fingerprint(text_or_empty()).alias("fingerprint"))
    )
