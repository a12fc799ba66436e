"""Test periodic run detection against a brute-force search over all starts and periods. All text is synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changetrail.llm import periodic_runs
from changetrail.llm.periodic_runs import find_periodic_runs, find_maximal_runs
from changetrail.llm.queries import summarize_runs
from tests.llm.corpus import documents, generate_text, records, get_shuffled_columns


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_length=12):
    """Return (start, length, period) for each run. Periods are tried in ascending order, so the smallest is kept."""
    periods = {}
    words = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(words[period:] == words[:-period], prepend=False, append=False)
        )
        for start, end in bounds.reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if longest_run
            else [None] * 4
        ),
        sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
        sha256(
            " ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            ).encode()
        ).hexdigest(),
    )


def compute_maximal_runs(symbols, min_length):
    return list(
        map(tuple, find_maximal_runs(np.array([*symbols, -1]), min_length).tolist())
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "no " * 11,
    "no " * 12,
    "No no " * 6,
    "a b " * 12,
    generate_text(1, 200),
    f"{generate_text(2, 9)}\n"
    + "buy\tnow  and\r\nsave " * 5
    + f"buy {generate_text(3, 9)}\n",
    f"{generate_text(4, 30)} " * 2,
    f"{generate_text(4, 30)} gap {generate_text(4, 30)}",
    ("ha " * 13 + "stop ") * 3,
    "x " * 12 + "gap " + "y z " * 6,
    " ".join(fibonacci_word(400)),
]
ROWS = [*enumerate(TEXTS), (None, TEXTS[5]), (5, TEXTS[5]), (5, TEXTS[6])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 6)
        ),
        max_size=6,
    ),
    st.integers(0, 14),
)
def test_finds_each_run_exactly_once(repeats, min_length):
    symbols = [symbol for pattern, count in repeats for symbol in pattern * count]
    assert compute_maximal_runs(symbols, min_length) == reference_runs(
        symbols, min_length
    )


@pytest.mark.parametrize("seed", range(5))
def test_runs_match_reference_with_multi_chunk_position_sets(seed, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_CHUNK_SIZE", 2)
    symbols = random.Random(seed).choices([0, 1], [1 + seed, 1], k=600)
    assert compute_maximal_runs(symbols, 2) == reference_runs(symbols, 2)


def test_finds_runs_and_byte_offsets_in_edge_case_rows(spark):
    docs = documents(spark, ROWS).withColumn("runs", F.lit("replaced"))
    rows = records(find_periodic_runs(docs))
    assert len(rows) == len(ROWS)
    for row in rows:
        words = split_on_whitespace(row["text"])
        assert [
            (run["start"], run["length"], run["period"]) for run in row["runs"]
        ] == reference_runs(words)
        for run in row["runs"]:
            run_text = (
                row["text"].encode()[run["byte_start"] : run["byte_end"]].decode()
            )
            assert (
                split_on_whitespace(run_text) == words[run["start"] :][: run["length"]]
            )
        assert row["runs"] or row["kept_text"] == (row["text"] or "")
    kept_text_by_id = {row["doc_id"]: row["kept_text"] for row in rows}
    assert (
        kept_text_by_id[9]
        == f"{generate_text(2, 9)}\nbuy\tnow  and\r\nsave {generate_text(3, 9)}\n"
        and kept_text_by_id[12] == "ha stop "
    )


def test_report_matches_reference(spark):
    report = [tuple(row) for row in summarize_runs(documents(spark, ROWS)).collect()]
    expected = [
        reference_report(doc_id, split_on_whitespace(text)) for doc_id, text in ROWS
    ]
    assert sorted(report, key=repr) == sorted(expected, key=repr)


def test_searches_long_texts_without_truncation(spark):
    unique_prefix = " ".join(f"w{i}" for i in range(200_000))
    rows = records(
        find_periodic_runs(
            documents(spark, [(1, "la " * 200_000), (2, unique_prefix + " x y" * 6)])
        )
    )
    actual = {
        row["doc_id"]: (
            [tuple(run.values())[:3] for run in row["runs"]],
            row["kept_text"],
        )
        for row in rows
    }
    assert actual == {
        1: ([(0, 200_000, 1)], "la "),
        2: ([(200_000, 12, 2)], unique_prefix + " x y"),
    }


def test_invalid_utf8_is_compared_as_bytes(spark):
    docs = spark.createDataFrame([(1, b"\xff \xfe " * 6)], "doc_id long, text binary")
    result_df = find_periodic_runs(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    assert result_df.select("runs.period", F.hex("kept_text")).first() == (
        [2],
        "FF20FE20",
    )


def test_empty_table_and_no_shuffle(spark):
    assert records(find_periodic_runs(documents(spark, []))) == []
    assert not get_shuffled_columns(
        summarize_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    )
