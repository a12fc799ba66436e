"""Tests for diffing a history under two cleaning configs. All audit rows and pages are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from changetrail.jobs import restating
from changetrail.settings import Cleaning
from tests.support.builders import NOON, make_feed_row, make_df, make_page
from tests.support.compare import assert_same_rows, collect_rows

NEW_CLEANING = Cleaning(classifications=["Sales", "Service"], placeholders=["-"])


@pytest.fixture
def reclean(spark, store, many_partitions):
    """Return a function that recleans a feed and pages. Transactions 1 and 2 share a quote with all-null columns."""

    def run(feed_rows, pages=()):
        key_rows = [("report", 1, "Sales", "1"), ("report", 2, "Service", "2")]
        report_dfs = make_df(spark, "key_reports", [("report", NOON)]), make_df(
            spark, "key_report_rows", key_rows
        )
        restating.reclean(
            make_df(spark, "history_pages", pages),
            make_df(spark, "raw_changes", feed_rows),
            *report_dfs,
            store,
            NEW_CLEANING,
        )
        return store.read("differences").select(
            "source", "attribute", "original_text", "old_count", "new_count"
        )

    return run


def test_edit_kept_by_both_configs_is_compared_as_one_row(reclean, monkeypatch):
    compared_rows = []
    original_count_copies = restating.count_copies

    def spy_count_copies(histories_df, *args, **kwargs):
        compared_rows.extend(collect_rows(histories_df, "source", "attribute"))
        return original_count_copies(histories_df, *args, **kwargs)

    monkeypatch.setattr(restating, "count_copies", spy_count_copies)
    assert reclean(
        [make_feed_row(1, "Price", "a", "b")],
        [("1.htm", NOON, make_page(["Tax", "a", "b"]))],
    ).isEmpty()
    assert sorted(compared_rows) == [("feed", "Price"), ("pages", "Tax")]


def test_old_and_new_counts_handle_duplicates_nulls_and_date_formats(reclean, store):
    feed_rows = [
        make_feed_row(1, "Price", "a", "b", date="2024-01-05 00:00"),
        make_feed_row(1, "Price", "a", "b", date="2024-01-05 00:00", transaction="2"),
        make_feed_row(2, "Price", "a", "b", date="2024-01-05", transaction="2"),
        make_feed_row(2, None, "-", "b", date=None),
        make_feed_row(3, None, "-", "b", date="some day"),
        make_feed_row(4, None, None, "b", date=None),
        make_feed_row(5, None, None, None),
        make_feed_row(6, "Terms", "a", "b", transaction=None),
    ]
    expected = [
        ("feed", "Price", "a", 1, 2),
        ("feed", None, "-", 2, 0),
        ("feed", None, None, 1, 2),
    ]
    assert_same_rows(reclean(feed_rows * 2), expected)
    history_df = store.read("feed_history").select("action_ts", "attribute")
    assert_same_rows(history_df, [(datetime(2024, 1, 5), "Price"), (None, None)] * 2)
    assert store.read("pages_history").isEmpty()


def test_counts_only_rows_with_one_sided_edits_including_duplicates(
    reclean, monkeypatch
):
    counted_rows = []
    original_count_copies = restating.count_copies

    def spy_count_copies(*args, **kwargs):
        counts_df = original_count_copies(*args, **kwargs)
        counted_rows.extend(collect_rows(counts_df, "source", "attribute"))
        return counts_df

    monkeypatch.setattr(restating, "count_copies", spy_count_copies)
    feed_rows = [
        *(make_feed_row(seq, f"Field {seq}", "a", "b") for seq in range(1, 20)),
        make_feed_row(20, None, None, "0", date="2024-01-05"),
        make_feed_row(21, None, None, "-0.0", date="2024-01-05 00:00", transaction="2"),
    ]
    differences_df = reclean(
        feed_rows * 2, [("1.htm", NOON, make_page(["Tax", "a", "b"]))]
    )
    assert_same_rows(differences_df, [("feed", None, None, 1, 2)])
    assert counted_rows == [("feed", None)]
