"""Tests for jobs whose results can be derived from other queries, including edge cases. All pages are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from changetrail.jobs import page_refresh, restating, stored_history
from changetrail.operators.pages import parse_pages
from changetrail.plans import incremental, pages, snapshots
from changetrail.schemas import CLOSED_STATUSES
from changetrail.storage.store import Store
from tests.support.builders import (
    GRID_HEADER,
    NOON,
    make_export_row,
    make_df,
    html_row,
    make_page,
    read_rows,
    snapshot_lines,
    wrap_in_table,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.expected import get_expected_rows


def test_publishes_history_csv_in_classic_layout(spark, messy_dir, tmp_path):
    def coalesce_to_str(*values):
        return next((str(value) for value in values if value not in (None, "")), None)

    expected = [
        (
            coalesce_to_str(row[0]),
            row[1],
            coalesce_to_str(*row[2:4]),
            coalesce_to_str(*row[4:6]),
            *map(coalesce_to_str, row[6:]),
        )
        for row in get_expected_rows(messy_dir, "change_history")
    ]
    assert_same_rows(
        pages.publish_history_csv(spark, messy_dir, str(tmp_path)), expected
    )
    first_csv_text = min(
        Path(Store(spark, str(tmp_path)).folders("history")[0]).glob("*.csv")
    ).read_text()
    header = "Timestamp,Attribute,Original Value,New Value,quote_number,owner,opportunity_number,version"
    assert first_csv_text.partition("\n")[0] == header


def test_quote_lifecycle_matches_python_reference(spark, messy_dir):
    captured_at = {row[0]: row[1] for row in read_rows(messy_dir, "snapshot_files")}
    quote_totals = defaultdict(float)
    states_by_quote = defaultdict(list)
    edit_times = defaultdict(list)
    for line in {
        line[:2]: line for line in read_rows(messy_dir, "snapshot_lines")
    }.values():
        if None not in line[9:11] and math.isfinite(line[10]):
            quote_totals[line[0], line[2:5]] += line[9] * line[10]
    for snapshot_id, _, quote, _, status, owner, *_ in sorted(
        fetch_sql_rows(messy_dir, "quote_states"), key=lambda row: row[0]
    ):
        states_by_quote[tuple(quote.values())].append((snapshot_id, status, owner))
    for row in get_expected_rows(messy_dir, "change_history") + get_expected_rows(
        messy_dir, "clean_changes"
    ):
        edit_times[row[6], *row[8:]].append(row[0])
    changes = get_expected_rows(messy_dir, "continuing_quote_changelog")

    expected = []
    for key, states in states_by_quote.items():
        start, (end, status, owner) = states[0][0], next(
            (s for s in states if s[1] in CLOSED_STATUSES), states[-1]
        )
        close_fields = (
            (captured_at[end], status) if status in CLOSED_STATUSES else (None, None)
        )
        change_counts = Counter(
            row[5] for row in changes if row[2:5] == key and row[1] <= end
        )
        metrics = (
            quote_totals[start, key],
            quote_totals[end, key],
            change_counts["Added"],
            change_counts["Removed"],
            len(edit_times[key]),
        )
        expected.append(
            (
                *key,
                owner,
                captured_at[start],
                *close_fields,
                *metrics,
                max(filter(None, edit_times[key]), default=None),
            )
        )
    assert_same_rows(snapshots.quote_lifecycle(spark, messy_dir), expected)


def test_restatements_reconcile_with_history(spark, messy_dir, tmp_path):
    restatements_df = incremental.restate_history(spark, messy_dir, str(tmp_path))
    expected_history = get_expected_rows(messy_dir, "change_history")
    assert restatements_df.selectExpr("sum(inserted_rows - withdrawn_rows)").first()[
        0
    ] == len(expected_history)
    assert_same_rows(
        stored_history.read_history(Store(spark, str(tmp_path))), expected_history
    )


def test_handles_late_and_duplicate_reports_in_separate_runs(
    spark, store, stop_at_commit
):
    def apply_report(day, owner):
        reports_df = make_df(
            spark, "key_reports", [(f"day{day}", NOON + timedelta(day))]
        )
        report_rows_df = make_df(
            spark, "key_report_rows", [(f"day{day}", 1, "Sales", "1", "Q1", owner)]
        )
        restating.apply_key_reports(reports_df, report_rows_df, store)

    page_refresh.load_pages(
        make_df(
            spark, "history_pages", [("1.htm", NOON, make_page(["Price", "1", "2"]))]
        ),
        store,
    )
    apply_report(1, "ann")
    with stop_at_commit():
        apply_report(3, "bo")
    assert collect_rows(store.read("history"), "owner") == [("ann",)]
    for day in (3, 2, 2):
        apply_report(day, "bo")
    assert collect_rows(store.read("history"), "owner") == [("bo",)]
    assert_same_rows(
        store.read("restatements").drop(
            "quote_number", "opportunity_number", "version"
        ),
        [("day1", "ann", 1, 0, 1), ("day2", "ann", 0, 1, 0), ("day2", "bo", 1, 0, 1)],
    )


def test_detects_status_change_across_export_missing_status_column(spark, tmp_path):
    lines = snapshot_lines(
        (1, "Q1", "A", "Draft"), (2, "Q1", "A", None), (3, "Q1", "A", "Won")
    )
    tables = {
        "snapshot_lines": lines,
        "snapshot_files": [
            make_export_row(1),
            make_export_row(2, without="Status"),
            make_export_row(3),
        ],
    }
    changelog_df = snapshots.continuing_quote_changelog(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_rows(changelog_df, "ts1", "ts2", "old_status", "new_status") == [
        ("s1", "s3", "Draft", "Won")
    ]


def test_parses_long_pages_without_end_tags(spark):
    def make_grid_page(row_html, count):
        return wrap_in_table(
            f"<table>{html_row(GRID_HEADER, 'th')}{row_html * count}</table>"
        ).encode()

    files = [
        ("1.htm", NOON, make_grid_page("<tr><td>a</td><td>b</td><td>c</td>", 5_000))
    ]
    files += [("2.htm", NOON, make_grid_page("<tr><td>a<td>b<td>c", 1_000))]
    assert_same_rows(
        parse_pages(make_df(spark, "history_pages", files)).select(
            "file_name", "attribute"
        ),
        [("1.htm", "a")] * 5_000
        + [("2.htm", "abc" * count) for count in range(1, 1_001)],
    )
