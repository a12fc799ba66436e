"""Example-based tests for the cleaning rules and the key lookup."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from changetrail.operators import cleaning, keys
from tests.support.builders import NOON, make_feed_row, make_df, key_tables
from tests.support.compare import collect_rows

TRUNCATED_TEXT = "x" * 38 + "…[TRUNCATED]"

# (original value, new value, expected number and text columns in the edit log or None if the row is dropped)
EDITS = [
    (None, "revertToDefault", None),
    ("-nothing-", "—", None),
    ("-nothing-", "0.00", None),
    ("Nothing special", "0", None),
    ("- nothing -", "0", (None, None, 0.0, None)),
    ("leaveValueUnchanged", "0", (None, "leaveValueUnchanged", 0.0, None)),
    ("-nothing-", "5", (None, "-nothing-", 5.0, None)),
    ("5", "5", (5.0, None, 5.0, None)),
    ("\u2003007", "1e3", (7.0, None, None, "1e3")),
    (None, "x" * 40 + "revertToDefault", (None, None, None, TRUNCATED_TEXT)),
]


@pytest.fixture(scope="module")
def logged(spark):
    feed_rows = [
        make_feed_row(1, "Price", old, new, transaction=repr((old, new)))
        for old, new, _ in EDITS
    ]
    return {
        row[0]: row[-4:]
        for row in collect_rows(
            cleaning.build_edit_log(make_df(spark, "raw_changes", feed_rows))
        )
    }


@pytest.mark.parametrize(("old", "new", "expected"), EDITS)
def test_edit_log_applies_cleaning_rules(old, new, expected, logged):
    assert logged.get(repr((old, new))) == expected


def test_history_deduplicates_equivalent_edits(spark):
    feed_rows = [
        make_feed_row(1, "number", "007", "x"),
        make_feed_row(2, "number", "7.0", "x", transaction="2"),
        make_feed_row(3, "date form", "a", "b"),
        make_feed_row(4, "date form", "a", "b", date="1/5/2024 9:03"),
        make_feed_row(5, "long", "a", "x" * 51),
        make_feed_row(6, "long", "a", "x" * 52),
        make_feed_row(7, "fallback form", "a", "b", date="2024-01-04"),
        make_feed_row(8, "fallback form", "a", "b", date="Jan 4, 2024"),
        make_feed_row(9, "unread", "a", "b", date="pending 1"),
        make_feed_row(10, "unread", "a", "b", date="pending 2"),
        make_feed_row(11, "not a Sales quote", "a", "b", transaction="3"),
    ]
    lookup_df = keys.build_lookup(
        make_df(spark, "key_report_rows", key_tables("1", "2")["key_report_rows"])
    )
    history_df = cleaning.build_history(
        cleaning.clean_feed(make_df(spark, "raw_changes", feed_rows)), lookup_df
    )

    action_ts = datetime(2024, 1, 5, 9, 3)
    assert collect_rows(
        cleaning.sort_history(history_df), "action_ts", "attribute"
    ) == [
        *[(datetime(2024, 1, 4), "fallback form")] * 2,
        *[(action_ts, "date form"), (action_ts, "long"), (action_ts, "number")],
        *[(None, "unread")] * 2,
    ]


def test_lookup_uses_entire_last_sales_row_of_latest_report(spark):
    reports = [("z", NOON), ("a", NOON + timedelta(1))]
    rows = [
        ("a", 1, "Sales", "100", "Q1", "ann", "O1", 1),
        ("a", 2, "Sales", " 100 ", "Q2", None, "O2", 2),
        ("a", 3, "Service", "100", "Q3", "bo", "O3", 3),
        ("a", 4, "sales", "200", "Q4", "bo", "O4", 4),
        ("a", 5, "Sales", " ", "Q5", "bo", "O5", 5),
        ("z", 6, "Sales", "300", "Q6", "bo", "O6", 6),
    ]
    rows = make_df(spark, "key_report_rows", rows)
    assert collect_rows(
        keys.build_latest_lookup(rows, make_df(spark, "key_reports", reports))
    ) == [("100", "Q2", None, "O2", 2)]
    assert keys.build_latest_lookup(
        rows, make_df(spark, "key_reports", [*reports, ("empty", NOON + timedelta(2))])
    ).isEmpty()


def test_skips_unkeyed_pages_only_when_ids_fit_broadcast_limit(spark):
    pages_df = make_df(
        spark, "history_pages", [("1.htm", NOON, b""), ("2.htm", NOON, b"")]
    )
    lookup_df = make_df(spark, "transaction_id string", [("1",)])
    assert collect_rows(keys.skip_unkeyed_pages(pages_df, lookup_df), "file_name") == [
        ("1.htm",)
    ]
    assert keys.skip_unkeyed_pages(pages_df, lookup_df, max_bytes=0) is pages_df
