"""Tests for span comparisons and fingerprints, using plain string operations as the reference."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changetrail.llm import fingerprints
from changetrail.llm.prefix_hashes import BASES, PRIME, PrefixHashes
from tests.llm.corpus import documents, generate_text, records
from tests.support.compare import collect_rows


def test_span_hashes_match_polynomial_hash_at_any_offset():
    symbols = np.random.default_rng(0).integers(0, 2**31 - 1, 100_000)
    starts = np.array([0, 5, 32_760, 65_536, 100_000])
    lengths = np.array([0, 9, 40_000, 3, 0])
    for base, hashes in zip(BASES, PrefixHashes(symbols).of(starts, lengths)):
        for start, length, actual in zip(starts, lengths, hashes):
            span = symbols[start : start + length].tolist()
            assert (
                actual
                == sum(
                    (symbol + 1) * pow(base, i, PRIME) for i, symbol in enumerate(span)
                )
                % PRIME
            )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=30))
def test_common_extension_matches_common_prefix_for_all_offset_pairs(symbols):
    left, right = np.divmod(np.arange(len(symbols) ** 2), len(symbols))
    actual = PrefixHashes(np.array(symbols)).common_extension(
        left, right, len(symbols) - np.maximum(left, right)
    )
    assert actual.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(left, right)
    ]


def test_thue_morse_sequence_does_not_cause_hash_collision():
    thue_morse = np.bitwise_count(np.arange(4096)) % 2
    assert not PrefixHashes(thue_morse).equal(
        np.array([0]), np.array([2048]), np.array([2048])
    )[0]


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    long_text = generate_text(1, 300_000)
    texts = [
        None,
        "",
        "\0",
        "\0\0",
        "a",
        "a",
        "A",
        "😀é",
        long_text,
        long_text,
        long_text[:-1] + "!",
    ]
    rows = [(None if i % 3 == 0 else i // 2, text) for i, text in enumerate(texts)]
    actual = records(fingerprints.add_fingerprints(documents(spark, rows)))
    pairs = {(row["text"] or "", row["fingerprint"]) for row in actual}
    assert len(actual) == len(texts)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns(
        {f"of_{name}": fingerprints.fingerprint(F.col(name)) for name in "ab"}
    )
    return collect_rows(
        df.select("a", "b", fingerprints.fingerprint_similarity("of_a", "of_b"))
    )


def test_similarity_tracks_common_prefix_ratio(spark):
    text = generate_text(2, 400)
    pairs = [(text, text[:n] + "#" * (len(text) - n)) for n in (0, 1, 7, 100)] + [
        ("ab", "abc"),
        ("", "x"),
    ]
    pairs += [
        (text, (text[:1999] + generate_text(3, 400))[: len(text)]),
        (text, text + "#" * 50),
        (text, text),
        (None, ""),
    ]
    for a, b, similarity in compute_similarities(spark, pairs):
        prefix_ratio = (
            1.0 if (a or "") == b else len(commonprefix([a, b])) / max(len(a), len(b))
        )
        assert 0.8 * prefix_ratio <= similarity <= prefix_ratio + 0.12 and (
            similarity == 1
        ) == (prefix_ratio == 1)


def test_similarity_accounts_for_entire_text(spark):
    text = generate_text(2, 1_500)
    other_text = generate_text(3, 1_500)
    half = len(text) // 2
    near_duplicates = [
        f"#{text[1:]}",
        f"{text[:half]}#{text[half:]}",
        text[:-1] + "#",
        text[half:] + text[:half],
    ]
    pairs = [
        (text, variant)
        for variant in [*near_duplicates, other_text[:half] + text[half:], other_text]
    ]
    *near_scores, partial_score, unrelated_score = (
        row[2] for row in compute_similarities(spark, pairs)
    )
    assert (
        all(0.9 < score < 1 for score in near_scores)
        and 0.35 < partial_score < 0.65
        and unrelated_score < 0.05
    )


def test_compares_spans_across_two_texts(spark):
    cases = [
        ("x😀abcd", 1, "😀abce", 0, 4, 4, True),
        ("x😀abcd", 1, "😀abce", 0, 5, 4, False),
        ("abc", 0, "abc", 0, 4, 3, False),
        ("abc", 3, None, 0, 0, 0, True),
        ("abc", 4, "abc", 0, 0, 0, False),
        ("abc", None, "abc", -1, None, 0, False),
    ]
    df = spark.createDataFrame(
        cases, "a string, i int, b string, j int, n int, extension long, equal boolean"
    )
    span_cols = [F.col(name) for name in "aibj"]
    result_df = df.select(
        fingerprints.common_extension(*span_cols),
        fingerprints.spans_equal(*span_cols, F.col("n")),
    )
    assert collect_rows(result_df) == [case[-2:] for case in cases]


def test_empty_table(spark):
    assert records(fingerprints.add_fingerprints(documents(spark, []))) == []
