"""Tests that approximate queries stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from changetrail.plans import edits, parts, snapshots, statuses
from changetrail.schemas import CLOSED_STATUSES, LINE_HEADERS
from tests.support.builders import read_rows
from tests.support.compare import collect_rows, fetch_sql_rows


def test_edit_size_quantiles_are_within_rank_error(spark, data_dir):
    changes_by_attribute = defaultdict(list)
    for _, _, attribute, _, _, change in fetch_sql_rows(data_dir, "numeric_edits"):
        changes_by_attribute[attribute].append(change)

    rows = collect_rows(edits.approx_edit_size_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (attribute, len(sizes)) for attribute, sizes in changes_by_attribute.items()
    )
    for attribute, count, *quantiles in rows:
        sizes, tolerance = sorted(changes_by_attribute[attribute]), 0.01 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip([0.05, 0.5, 0.95], quantiles):
            assert quantile in sizes
            assert (
                bisect_left(sizes, quantile) + 1 - tolerance
                <= probability * count
                <= bisect_right(sizes, quantile) + tolerance
            )


def test_approx_quotes_per_part_are_close_to_exact_counts(spark, data_dir):
    month_by_snapshot = {
        row[0]: row[1].date().replace(day=1)
        for row in read_rows(data_dir, "snapshot_files")
    }
    quote_keys = defaultdict(set)
    for snapshot_id, *key, part_set in fetch_sql_rows(data_dir, "collect_part_sets"):
        for part in part_set:
            quote_keys[part, month_by_snapshot[snapshot_id]].add(tuple(key))
            quote_keys[part, None].add(tuple(key))

    rows = collect_rows(parts.approx_quotes_per_part(spark, data_dir))
    assert len(rows) == len(quote_keys) and {row[:2] for row in rows} == set(quote_keys)
    for part, month, estimate in rows:
        assert (
            1
            <= estimate
            == pytest.approx(len(quote_keys[part, month]), abs=2, rel=0.05)
        )


def test_column_profile_has_exact_counts_and_approximate_cardinality(spark, data_dir):
    column_values = defaultdict(dict)
    for snapshot_id, row_seq, *values in read_rows(data_dir, "snapshot_lines"):
        for name, value in zip(LINE_HEADERS, values):
            column_values[snapshot_id, name][row_seq] = (
                None if isinstance(value, float) and math.isnan(value) else value
            )

    rows = collect_rows(snapshots.snapshot_column_profile(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(column_values)
    for snapshot_id, name, row_count, null_count, estimate in rows:
        values = list(column_values[snapshot_id, name].values())
        distinct_count = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate == (
            pytest.approx(distinct_count, abs=3, rel=0.1) if distinct_count else 0
        )


def test_finds_approximate_nearest_neighbor_for_quotes_meeting_threshold(
    spark, data_dir
):
    similarities = set(fetch_sql_rows(data_dir, "quote_similarities"))
    max_similarity = defaultdict(float)
    for quote, _, _, similarity in similarities:
        max_similarity[quote] = max(max_similarity[quote], similarity)

    rows = collect_rows(parts.similar_quotes(spark, data_dir))
    assert rows and sorted(row[0] for row in rows) == sorted(
        quote for quote in max_similarity if max_similarity[quote] >= 0.7
    )
    assert similarities.issuperset(rows)
    assert all(
        similarity >= max(0.7, max_similarity[quote] - 0.1)
        for quote, _, _, similarity in rows
    )


def test_outcome_odds_match_markov_chain_absorption_probabilities(spark, data_dir):
    transitions = [
        (old, new, probability)
        for old, new, _, _, probability in fetch_sql_rows(
            data_dir, "status_transitions"
        )
    ]
    all_statuses = {status for old, new, _ in transitions for status in (old, new)}

    def compute_absorption_probs(target: str) -> dict[str, float]:
        initial_probs = probs = {
            status: float(status == target) for status in all_statuses
        }
        for _ in range(5_000):
            previous_probs, probs = probs, dict(initial_probs)
            for old, new, probability in transitions:
                if old not in CLOSED_STATUSES:
                    probs[old] += probability * previous_probs[new]
        return probs

    rows = collect_rows(statuses.status_outcome_odds(spark, data_dir))
    assert {status: won for status, won, _ in rows} == pytest.approx(
        compute_absorption_probs("Won"), rel=1e-9, abs=0
    )
    assert {status: lost for status, _, lost in rows} == pytest.approx(
        compute_absorption_probs("Lost"), rel=1e-9, abs=0
    )
    assert len(rows) == len(all_statuses) and all(
        won + lost <= 1 for _, won, lost in rows
    )
