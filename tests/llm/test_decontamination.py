"""Test suffix array benchmark matching against a reference index of all n-grams."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changetrail.llm import queries
from changetrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    suffix_array,
)
from tests.llm.corpus import documents, reference_tokenize, generate_text, records
from tests.support.compare import assert_same_rows, collect_rows


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def build_reference_search(items, window):
    """Build a function that returns a text's word count, matched positions, matched item ids and longest match."""
    ngram_index = defaultdict(list)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].append(
                (item_id, words[start:])
            )
    ngram_sizes = set(map(len, ngram_index))

    def search(text):
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        longest_match = (0, None)
        for size, start in (
            (size, start)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            for item_id, suffix in ngram_index.get(
                tuple(words[start : start + size]), []
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
                longest_match = max(
                    longest_match,
                    (
                        len(commonprefix([suffix, words[start : start + len(suffix)]])),
                        start,
                    ),
                )
        return (
            len(words),
            sorted(hit_positions),
            sorted(map(str, item_ids - {None})),
            longest_match,
        )

    return search


def assert_matches_reference(spark, rows, items, window=10, **settings):
    actual = records(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items), window, **settings
        )
    )
    search = build_reference_search(items, window)
    assert len(actual) == len(rows)
    for row in actual:
        n_words, hit_positions, item_ids, (match_length, start) = search(row["text"])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == bool(hit_positions)
        assert [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ] == hit_positions
        assert row["longest_match"] == (
            {"words": match_length, "start": start} if hit_positions else None
        )


QUESTION = generate_text("question", 30).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    *[(10, "Short, item")] * 2,
    (None, "nameless one"),
    (3, None),
    (4, "..."),
]
ROWS = [
    (1, f"{generate_text(1, 5)} {'; '.join(QUESTION[3:20])} SHORT item"),
    (1, f"{generate_text(1, 5)} {'; '.join(QUESTION[3:20])} SHORT item"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:18]) + " short"),
    (4, "item"),
    (None, "a nameless_one"),
    (5, None),
    (6, ""),
    (7, f"{generate_text(2, 320_000)} {' '.join(QUESTION)}"),
]


@given(st.lists(st.integers(0, 2), max_size=50))
def test_suffix_array_is_sorted(tokens):
    tokens = [*tokens, 9]
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_edge_cases_match_reference(spark):
    assert_matches_reference(spark, ROWS, ITEMS)


def test_drops_contaminated_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs.columns and sorted(
        row["doc_id"] for row in records(clean_df)
    ) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 60}, {"block_bytes": 100, "pass_bytes": 300}], ids=str
)
def test_repetitive_texts_match_reference_across_block_sizes(spark, sizes):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aaab", k=rng.randint(0, 40))) for _ in range(215)]
    assert_matches_reference(
        spark,
        list(enumerate(texts[15:])),
        list(enumerate(texts[:15])),
        window=8,
        **sizes,
    )


def test_multiple_blocks_use_single_pass_over_input_files(spark, tmp_path, capsys):
    documents(spark, ROWS[:5]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(
        docs,
        make_benchmark_df(spark, [(n, generate_text(n, 20)) for n in range(10)]),
        block_bytes=100,
    )
    result_df.explain()
    assert (
        set(result_df.inputFiles()) == set(docs.inputFiles())
        and capsys.readouterr().out.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("rows, items", [([], ITEMS), (ROWS[:3], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_reference(spark, rows, items)


def test_sample_data_matches_reference(spark, sample_dir):
    search = build_reference_search(
        collect_rows(queries.read_corpus_table(spark, sample_dir, "benchmark")), 10
    )
    expected = []
    for doc_id, text in collect_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        n_words, hit_positions, item_ids, longest_match = search(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
                *longest_match,
            )
        )
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
