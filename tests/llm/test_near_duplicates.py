"""Test BagMinHash against the weighted Jaccard index, and duplicate clusters against an all-pairs comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from changetrail.llm import queries
from changetrail.llm.bag_minhash import compute_signatures
from changetrail.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_tokenize,
    generate_text,
    records,
)
from tests.support.compare import collect_rows


def count_shingles(text: str) -> Counter:
    words = reference_tokenize(text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_clusters(rows) -> dict[str, int | None]:
    """Map each text to the minimum document id in its near-duplicate cluster."""
    bags = {text or "": count_shingles(text or "") for _, text in rows}
    texts_by_shingle = defaultdict(list)
    for text, shingles in bags.items():
        for shingle in shingles:
            texts_by_shingle[shingle].append(text)
    clusters = {text: {text} for text in bags}
    for a, b in {
        pair
        for texts in set(map(tuple, texts_by_shingle.values()))
        for pair in combinations(texts, 2)
    }:
        intersection_size = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if (
            intersection_size / (bags[a].total() + bags[b].total() - intersection_size)
            >= 0.8
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""] += [doc_id] * (doc_id is not None)
    return {
        text: min(
            (i for member in clusters[text] for i in ids_by_text[member]), default=None
        )
        for text in clusters
    }


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5], [3]),
        ([7, 100, 1, 0], [2, 120, 1, 30]),
        ([2**32, 3], [2**31 + 12345, 10**9]),
        ([1] * 3000 + [0] * 1000, [2] * 1000 + [1] * 3000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    num_hashes, n = 20_000, len(left)
    signatures = compute_signatures(
        np.repeat([0, 1], n),
        np.tile(np.arange(n, dtype=np.uint64), 2),
        np.array(left + right),
        2,
        num_hashes,
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        expected, abs=4 * np.sqrt(0.25 / num_hashes)
    )


def test_signature_is_independent_of_other_bags():
    elements = np.arange(40, dtype=np.uint64)
    weights = np.arange(40) % 7
    batch_signatures = compute_signatures(
        np.arange(40) // 20 * 2, elements, weights, 3, 64
    )
    single_bag_signatures = compute_signatures(
        np.zeros(20, int), elements[:19:-1], weights[:19:-1], 1, 64
    )
    assert (
        np.array_equal(batch_signatures[2], single_bag_signatures[0])
        and np.isinf(batch_signatures[1]).all()
    )


def make_edge_case_rows() -> list[tuple]:
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 160_000)
    line = generate_text(3, 10) + " "
    return [
        (5, base_text),
        (5, base_text),
        (6, base_text.upper().replace(" ", ", ")),
        (7, replace_words(base_text, [50, 100], "a")),
        (8, replace_words(base_text, range(0, 200, 10), "b")),
        (None, replace_words(base_text, [20], "c")),
        (None, generate_text(4, 30)),
        (10, None),
        (11, ""),
        (12, "?!"),
        (13, "Two words"),
        (14, "two words."),
        (15, long_text),
        (16, replace_words(long_text, range(0, 160_000, 100), "d")),
        (17, line * 3),
        (18, line * 30),
        (19, line * 32),
        (20, generate_text(5, 30)),
        (20, generate_text(6, 30)),
    ]


def test_edge_cases_match_reference(spark):
    rows = make_edge_case_rows()
    actual = records(find_near_duplicates(documents(spark, rows)))
    expected = reference_clusters(rows)
    assert len(actual) == len(rows) and all(
        row["class_id"] == expected[row["text"] or ""] for row in actual
    )
    actual_by_id = {
        row["doc_id"]: (row["class_id"], row["class_size"], row["is_first"])
        for row in actual
    }
    expected_by_id = {
        5: (5, 5, True),
        7: (5, 5, False),
        11: (10, 2, False),
        17: (17, 1, True),
        19: (18, 2, False),
    }
    assert expected_by_id.items() <= actual_by_id.items()


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(deduped_df)) == Counter(
        [5, 8, None, 10, 12, 13, 15, 17, 18, 20, 20]
    )


def test_finds_all_duplicates_in_skewed_buckets(spark, many_partitions):
    boilerplate = generate_text(1, 100)
    template = generate_text(2, 200)
    chain_words = generate_text(3, 1000).split()
    texts = [f"{boilerplate} {generate_text(('own', i), 40)}" for i in range(80)]
    texts += [replace_words(text, [110, 125], i) for i, text in enumerate(texts[:20])]
    texts += [replace_words(template, [i, 199 - i], i) for i in range(60)]
    texts += [
        replace_words(texts[100 + i], range(70, 110, 10), f"far{i}")
        for i in range(10, 20)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    rows = list(enumerate(texts + [template] * 150))
    # Narrow LSH bands fill the buckets with false positives, and a small tile size splits them into many tiles.
    config = NearDuplicateConfig(bands=8, band_size=1, tile_shingles=4_000)
    actual = records(find_near_duplicates(documents(spark, rows), config))
    expected = reference_clusters(rows)
    assert len(actual) == len(rows) and all(
        row["class_id"] == expected[row["text"]] for row in actual
    )


def test_empty_table(spark):
    assert records(find_near_duplicates(documents(spark, []))) == []


def test_sample_data_matches_reference(spark, sample_dir):
    rows = collect_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = reference_clusters(rows)
    actual = dict(
        collect_rows(
            queries.near_duplicate_classes(spark, sample_dir), "doc_id", "class_id"
        )
    )
    assert actual == {doc_id: expected[text] for doc_id, text in rows}
