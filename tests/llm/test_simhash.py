"""Tests for SimHash components and pigeonring search against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from changetrail.llm.pigeonring import PigeonringConfig, find_hamming_links
from changetrail.llm.simhash import (
    drop_simhash_duplicates,
    find_simhash_duplicates,
    simhash,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    records,
    get_shuffled_columns,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_components(fingerprints):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if hamming_distance(left, right) <= 2:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(seed):
    """Generate signed fingerprints: random values, a cluster around one, and all variants of another over 7 bits."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(200)]
    cluster = [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(400)
    ]
    hypercube = [
        values[1] ^ (vertex & 15) ^ (vertex >> 4 << 61) for vertex in range(128)
    ]
    return sorted(
        {value - (value >> 63 << 64) for value in values + cluster + hypercube}
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(2, segments=3),
        PigeonringConfig(2, segments=16),
        PigeonringConfig(3),
    ],
    ids=repr,
)
@pytest.mark.parametrize("agreed", [0, -(1 << 40) + 0xFF])
def test_at_least_one_chain_is_within_budget_at_max_distance(ring, agreed):
    chains = list(ring.chains(agreed))
    for bits in combinations(
        [bit for bit in range(64) if not agreed >> bit & 1], ring.max_distance
    ):
        diff_mask = sum(1 << bit for bit in bits)
        chain_distances = (
            [(diff_mask & mask).bit_count() for mask in masks] for masks in chains
        )
        assert any(
            all(map(int.__le__, distances, ring.budgets))
            for distances in chain_distances
        )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(1, max_bucket=1),
        PigeonringConfig(3, segments=4),
        PigeonringConfig(0),
    ],
    ids=repr,
)
def test_hamming_links_are_exact_with_skewed_buckets(spark, ring):
    values = generate_clustered_fingerprints(1)
    links = find_hamming_links(
        spark.createDataFrame([(value,) for value in values], "value long"), ring
    )
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= ring.max_distance
    ]
    assert sorted(map(tuple, links.collect())) == expected


@pytest.fixture(scope="module")
def rows():
    edit_chain = [
        replace_words(generate_text(1, 600), range(0, 7 * n_edits, 7), "x")
        for n_edits in range(25)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "One\tTWO",
        "one two",
        "a b c d",
        "É",
        "é",
        "a b",
        generate_text(2, 70_000),
    ]
    texts = [
        *edit_chain,
        *edge_cases,
        *[generate_text(3, 50)] * 40,
        *(generate_text(seed, 40) for seed in range(4, 20)),
    ]
    doc_rows = [(100 - i, text) for i, text in enumerate(texts)]
    return [
        *doc_rows,
        doc_rows[0],
        (100, generate_text(20, 40)),
        (None, generate_text(3, 50)),
        (None, generate_text(21, 40)),
    ]


def test_components_match_all_pairs_reference(spark, rows):
    fingerprints = {
        text: reference_simhash(text) for text in {text for _, text in rows}
    }
    components = reference_components(fingerprints.values())
    assert any(
        hamming_distance(left, right) > 2
        for left in components
        for right in components[left]
    ), "no chain is exercised"

    actual = records(
        find_simhash_duplicates(
            documents(spark, rows).withColumn("Fingerprint", F.lit("replaced"))
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        ids = [
            doc_id
            for doc_id, text in rows
            if fingerprints[text] in components[fingerprints[row["text"]]]
        ]
        assert row["fingerprint"] == f"{fingerprints[row['text']]:016x}"
        assert row["component_id"] == min(set(ids) - {None}, default=None)
        assert row["component_size"] == len(ids)
        assert row["is_first"] == (row["doc_id"] == row["component_id"])


def test_deduplication_keeps_one_document_per_component(spark):
    docs = documents(
        spark,
        [
            (3, "a b c"),
            (2, "A  b c"),
            (2, "A  b c"),
            (1, None),
            (4, ""),
            (5, generate_text(1, 9)),
        ],
    )
    assert sorted(row["doc_id"] for row in records(drop_simhash_duplicates(docs))) == [
        1,
        2,
        5,
    ]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    hashes_match = simhash(F.lit("Größe\nDES Hauses")) == F.xxhash64(
        F.lit("größe des hauses")
    )
    assert spark.range(1).select(hashes_match).first()[0]


def test_handles_empty_table_and_does_not_shuffle_text(spark, many_partitions):
    result_df = find_simhash_duplicates(
        spark.createDataFrame([], "doc_id long, text string")
    ).drop("text")
    assert not {"text", "carried_text"} & get_shuffled_columns(result_df)
    assert result_df.collect() == []


def test_rejects_invalid_pigeonring_config():
    with pytest.raises(ValueError):
        PigeonringConfig(max_distance=3, segments=3)
