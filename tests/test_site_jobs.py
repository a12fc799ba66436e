"""Tests for publishing sheets and quarantining broken exports. All workbooks, including broken ones, are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from changetrail.errors import NoValidSnapshotError
from changetrail.jobs import collapsed_sheets, site_archive
from changetrail.sources.workbooks import decode_workbooks
from tests.support.builders import FULL_HEADER, NOON, make_df, make_workbook
from tests.support.compare import assert_same_rows, collect_rows

REQUIRED_COLUMNS = FULL_HEADER[:4]


def decode_test_workbooks(spark, files):
    rows = [(*path.rsplit("/", 1), NOON, content) for path, content in files.items()]
    return decode_workbooks(make_df(spark, "archive_files", rows))


class TestSheets:
    NOTE = ' say "hi",\nor 📦 '
    FILES = {
        "north/1.xlsx": make_workbook(
            ["Note", *REQUIRED_COLUMNS],
            [None, None, "O", 1, "A"],
            [NOTE, "Q", "O", 10, "B"],
        ),
        "north/2.xlsx": make_workbook([*REQUIRED_COLUMNS, "note", "Note"]),
        "north/3.xlsx": make_workbook(
            REQUIRED_COLUMNS, ["Q", "O", 10], ["Q", "O", 9, "C"], ["Q", "O", 9, "A"]
        ),
        "north/cut.xlsx": b"PK",
        "007 a/b%20/1.xlsx": make_workbook(REQUIRED_COLUMNS),
    }
    NORTH = [
        [*REQUIRED_COLUMNS, "Note", "note"],
        ["Q", "O", "10", "{B}", NOTE, ""],
        ["", "O", "1", "{A}", "", ""],
        ["Q", "O", "9", "{A, C}", "", ""],
        ["Q", "O", "10", "{}", "", ""],
    ]

    def test_each_file_is_a_standalone_csv_with_site_header(self, spark, store):
        collapsed_sheets.write_collapsed_sheets(
            decode_test_workbooks(spark, self.FILES), store, rows_per_sheet=3
        )

        def read_sheet(first_row):
            path = Path(
                store.folders("sheets")[0],
                f"site=north/first_row={first_row}/sheet.csv",
            )
            with path.open(newline="", encoding="utf-8-sig") as file:
                return list(csv.reader(file))

        assert read_sheet(1) == self.NORTH[:4] and read_sheet(4) == self.NORTH[::4]
        expected = [
            ("007 a/b%20", 0, REQUIRED_COLUMNS),
            *(("north", *row) for row in enumerate(self.NORTH)),
        ]
        assert_same_rows(collapsed_sheets.read_collapsed_sheets(store), expected)
        assert collect_rows(store.read("skipped"), "file_name") == [("cut.xlsx",)]

        with pytest.raises(NoValidSnapshotError):
            collapsed_sheets.write_collapsed_sheets(
                decode_test_workbooks(spark, {"north/cut.xlsx": b"PK"}), store
            )
        assert_same_rows(collapsed_sheets.read_collapsed_sheets(store), expected)


class TestWithdrawal:
    # One letter per quote; uppercase means a different part. Export 2 is missing 3 of 4 quotes, export 5 only half.
    EXPORTS = ["abcd", "a", "", "abcd", "Ab", "Abcd", ""]

    def files(self):
        return {
            f"north/{number}.xlsx": make_workbook(
                REQUIRED_COLUMNS, *([quote.lower(), None, 1, quote] for quote in quotes)
            )
            for number, quotes in enumerate(self.EXPORTS, start=1)
        }

    def test_quarantine_is_atomic_idempotent_and_supports_stricter_threshold(
        self, spark, store, stop_at_commit
    ):
        def read_quarantine_reasons():
            return {
                name[0]: reason
                for name, reason in collect_rows(
                    store.read("quarantine"), "snapshot_id", "reason"
                )
            }

        def read_events(table, *columns):
            snapshot_pair_expr = "left(ts1, 1) || left(ts2, 1)"
            return sorted(
                collect_rows(
                    store.read(table).selectExpr(
                        snapshot_pair_expr, "part_number", *columns
                    )
                )
            )

        site_archive.store_site_archives(
            decode_test_workbooks(spark, self.files()), store
        )
        events_before = read_events("changelog")
        with stop_at_commit():
            site_archive.withdraw_broken_exports(store)
        assert read_events("changelog") == events_before and "quarantine" not in store

        site_archive.withdraw_broken_exports(store)
        missing_keys_reason = "lacks 3 of the 4 quote keys that both neighbours hold"
        assert read_quarantine_reasons() == {
            "2": missing_keys_reason,
            "3": "no data rows",
            "7": "no data rows",
        }
        assert read_events("changelog") == [
            event for event in events_before if event[0] in ("45", "56")
        ]
        withdrawn_events = [
            (*event, "withdrawn")
            for event in events_before
            if event[0] not in ("45", "56")
        ]
        assert read_events("corrections", "correction") == withdrawn_events
        assert {
            name[0]
            for (name,) in collect_rows(site_archive.read_lines(store), "snapshot_id")
        } == set("1456")

        version = store.version
        site_archive.withdraw_broken_exports(store)
        assert store.version == version

        site_archive.withdraw_broken_exports(store, max_missing_share=0.4)
        assert set(read_quarantine_reasons()) == set("2357")
        assert read_events("changelog", "change_type") == [
            ("46", "A", "Added"),
            ("46", "a", "Removed"),
        ]
