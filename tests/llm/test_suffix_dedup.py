"""Tests for suffix sorting against Python's sort, and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changetrail.llm import queries
from changetrail.llm.suffix_dedup import remove_repeated_strings
from changetrail.llm.suffix_sort import Suffixes
from tests.llm.corpus import documents, replace_words, generate_text, records
from tests.support.compare import assert_same_rows, collect_rows


def reference_span_removal(rows, size):
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removal_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            {"start": offsets[0], "end": offsets[-1] + 1} for offsets in spans
        ], kept_bytes
    return results


def assert_matches_reference(spark, rows, min_bytes=100, **settings):
    actual = records(
        remove_repeated_strings(documents(spark, rows), min_bytes, **settings)
    )
    expected = reference_span_removal(rows, min_bytes)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[
            row["doc_id"], row["text"]
        ]
    return actual


def build_all_suffixes(data: bytes) -> Suffixes:
    return Suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), np.arange(len(data), 0, -1)
    )


@given(st.text("ab\0", max_size=60))
def test_suffix_array_is_sorted(text):
    order, is_duplicate = build_all_suffixes(text.encode()).sort(np.zeros(len(text)))
    assert (
        order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
        and not is_duplicate.any()
    )


def test_sort_detects_hash_collision_and_retries():
    # With base 1, all anagrams hash to the same value.
    data = bytes(random.Random(0).choices(b"ab", k=200))
    with pytest.raises(RuntimeError, match="collision"):
        build_all_suffixes(data).sort(np.zeros(len(data)), bases=[1])
    order, _ = build_all_suffixes(data).sort(np.zeros(len(data)), bases=[1, 48271])
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_edge_cases_match_reference(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 160_000)
    digits = "".join(f"{n:03}" for n in range(200))
    rows = [
        (-5, passage),
        (-5, passage),
        (1, f"{generate_text(3, 20)} {passage} {generate_text(4, 20)}"),
        (2, None),
        (3, ""),
        (4, "é" * 400),
        (5, digits),
        (6, f"<{digits[:99]}>{digits[200:300]}!"),
        (7, digits[400:460]),
        (8, digits[460:520]),
        (9, long_text),
        (10, replace_words(long_text, range(0, 160_000, 997), "x")),
        (11, generate_text(5, 30)),
        (11, generate_text(6, 30)),
        (12, digits[::-1] + "é"),
        (13, digits[::-1] + "è."),
        (None, passage + " and more"),
    ]
    actual = assert_matches_reference(spark, rows)
    assert [row["kept_text"] for row in actual if row["doc_id"] == 13] == ["�."]


def test_duplicate_copies_of_long_row_are_not_treated_as_repeats(spark):
    actual = assert_matches_reference(spark, [(1, generate_text(1, 20_000))] * 7)
    assert not any(row["removed_spans"] for row in actual)


def test_results_are_exact_when_skewed_anchors_are_split(spark, many_partitions):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(150)]
    rows += [
        (1000 + i, f"{generate_text(i, 2)} one very common line {generate_text(-i, 2)}")
        for i in range(100)
    ]
    assert_matches_reference(spark, rows, min_bytes=12, pieces_per_group=8)


def test_empty_table(spark):
    assert_matches_reference(spark, [])


def test_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in reference_span_removal(
            rows, 100
        ).items()
    ]
    assert_same_rows(queries.repeated_string_removal(spark, sample_dir), expected)
