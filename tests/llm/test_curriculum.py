"""Test source targets against an iterative redistribution reference, and training positions against the schedules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from changetrail.llm import queries
from changetrail.llm.curriculum import (
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
)
from tests.llm.corpus import documents, generate_text, records
from tests.support.compare import collect_rows


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return shares | capped
        weights, capped = {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }, capped | newly_capped


def assert_targets_met(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += count_words(row["text"])
        sampled_words[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in rows:
        assert (row["size"], row["source_size"]) == (
            count_words(row["text"]),
            sizes[row["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def make_schedules_df(spark, rows):
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def test_meets_targets_with_edge_cases_and_skewed_source(spark, many_partitions):
    rows = [(i, generate_text(i, 500 + i), None, "hot") for i in range(300)]
    rows += [
        (i, generate_text(i, 900), None, source)
        for i, source in enumerate(["", "Z", "é", "￿", "😀", None] * 4)
    ]
    rows += [
        rows[0],
        (None, "a\tb c\x0bd", None, "Z"),
        (1, None, None, "mute"),
        (2, " ", None, "mute"),
    ]
    rows += [(3, generate_text(3, 160_000), None, "long")]
    docs = documents(spark, rows)
    actual = records(
        plan_mix(docs, assign_schedules_round_robin(docs, queries.SOURCE_SCHEDULES)),
        replaced=["Size"],
    )
    assert len(actual) == len(rows)
    assert_targets_met(actual)


def test_positions_follow_schedules_regardless_of_partitioning(spark):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "paused": [3.0, None, -1.0, 3.0],
        "steady": [1.0],
    }
    docs = documents(
        spark,
        [
            (i, generate_text(i, 10), None, source)
            for i, source in enumerate([*schedules, "unlisted"] * 200)
        ],
    )
    schedules_df = make_schedules_df(spark, list(schedules.items()))
    plan_rows = records(plan_mix(docs, schedules_df, budget=0.8), replaced=["Size"])
    positions = np.linspace(0, 1, 601)
    for source, schedule in schedules.items():
        weights = np.interp(
            positions,
            np.linspace(0, 1, len(schedule)),
            [max(weight or 0, 0) for weight in schedule],
        )
        expected_words = (
            np.append(0, np.cumsum(weights[1:] + weights[:-1]) / 1200) * 1600
        )
        readings = [
            reading
            for row in plan_rows
            if row["source"] == source
            for reading in row["readings"]
        ]
        actual_words = [
            sum(reading["words"] for reading in readings if reading["position"] <= pos)
            for pos in positions
        ]
        assert np.abs(actual_words - expected_words).max() <= 5.01
    assert not any(row["taken"] for row in plan_rows if row["source"] == "unlisted")

    mixed_df = mix_documents(docs.repartition(5), schedules_df, budget=0.8)
    expected_order = sorted(
        (reading["position"], row["source"], row["doc_id"])
        for row in plan_rows
        for reading in row["readings"]
    )
    assert mixed_df.columns == docs.columns and collect_rows(mixed_df, "doc_id") == [
        (doc_id,) for *_, doc_id in expected_order
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert plan_mix(
        docs, assign_schedules_round_robin(docs, queries.SOURCE_SCHEDULES)
    ).isEmpty()


def test_meets_targets_on_sample_data(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    assert_targets_met(
        queries.source_mix(spark, sample_dir)
        .join(docs, "doc_id", "right")
        .toArrow()
        .to_pylist()
    )
