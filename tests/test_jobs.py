"""Tests for batch job outputs, error reporting, input validation, reruns and interrupted commits.

The corrupt pages, workbooks and zip files are synthetic test data.
"""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changetrail.errors import MissingInputError, NoValidSnapshotError
from changetrail.jobs import (
    archive,
    comparison,
    current_state,
    history,
    landing,
    page_export,
    page_refresh,
    stored_history,
)
from changetrail.operators.keys import build_lookup
from changetrail.operators.sheets import flatten_site_cells
from changetrail.schemas import HISTORY_COLUMNS, KEY_HEADERS
from changetrail.sources.workbooks import decode_workbooks
from changetrail.storage import store as store_module
from changetrail.storage.store import Store
from tests.support.builders import (
    FULL_HEADER,
    NOON,
    make_export_row,
    make_feed_row,
    make_df,
    key_tables,
    make_page,
    make_workbook,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.worked_archive import CHANGELOG, EXPORTS, LINES

KEY_HEADER = list(KEY_HEADERS.values())
KEY_WORKBOOK = make_workbook(KEY_HEADER, ["Sales", "1", "Q1", "ann", "O1", 1])
NEXT_DAY = NOON + timedelta(days=1)


def read_csv_records(folder: str | Path) -> list[dict]:
    """Read a folder's CSV files in file name order with the standard library CSV reader."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture
def lookup(spark):
    return build_lookup(
        make_df(spark, "key_report_rows", key_tables("1", "2", "3")["key_report_rows"])
    )


@pytest.fixture
def lines(spark):
    return make_df(spark, "snapshot_lines", LINES)


class TestHistory:
    def test_csv_output_is_sorted_by_timestamp_and_preserves_values(
        self, spark, lookup, store, many_partitions
    ):
        value = 'say "hi", C:\\new'
        dates = [f"2024-01-{day:02d} 09:00:00" for day in range(1, 29)]
        content = b"".join(
            make_page(["Note", "007", value], date=date)
            for date in ["pending", *reversed(dates)]
        )
        history.write_page_history(
            make_df(spark, "history_pages", [("1.htm", NOON, content)]), lookup, store
        )

        (folder,) = store.folders("history")
        records = read_csv_records(folder)
        assert len(list(Path(folder).glob("*.csv"))) > 1
        assert tuple(records[0]) == HISTORY_COLUMNS
        assert [record["action_ts"] for record in records] == [*dates, ""]
        assert {(record["original_num"], record["new_text"]) for record in records} == {
            ("7.0", value)
        }

    def test_rerun_overwrites_history_unless_interrupted(
        self, spark, lookup, store, stop_at_commit
    ):
        def run_job(attribute):
            feed_df = make_df(
                spark, "raw_changes", [make_feed_row(1, attribute, "a", "b")]
            )
            history.write_feed_history(feed_df, lookup, Store(spark, store.root))

        run_job("first")
        with stop_at_commit():
            run_job("stopped")
        assert collect_rows(Store(spark, store.root).read("history"), "attribute") == [
            ("first",)
        ]
        run_job("second")
        assert collect_rows(Store(spark, store.root).read("history"), "attribute") == [
            ("second",)
        ]

    def test_invalid_latest_workbook_does_not_fall_back_to_older_one(
        self, spark, store
    ):
        downloads = [
            (site, "old.xlsx", NOON, KEY_WORKBOOK) for site in ("good", "cut", "short")
        ]
        downloads += [
            ("cut", "new.xlsx", NEXT_DAY, KEY_WORKBOOK[:99]),
            ("short", "new.xlsx", NEXT_DAY, make_workbook(["Owner"])),
        ]
        pages_df = make_df(
            spark, "history_pages", [("1.htm", NOON, make_page(["Price", "1", "2"]))]
        )
        history.write_site_histories(
            make_df(spark, "download_files", downloads), pages_df, store
        )

        reasons = {
            row.site: row.reason.split(":")[0]
            for row in store.read("unusable_sites").collect()
        }
        assert reasons == {"cut": "unreadable", "short": "missing columns"}
        assert collect_rows(store.read("history"), "site") == [("good",)]
        assert [
            record["attribute"]
            for record in read_csv_records(f"{store.folders('history')[0]}/site=good")
        ] == ["Price"]

    def test_quarantines_rejected_rows_unchanged(self, spark, store):
        valid_row = make_feed_row(1, " Price ", "1", "2")
        rejected_rows = [
            (*valid_row, "redelivered"),
            (*valid_row, "redelivered"),
            (*make_feed_row(2, "—", " ", None), "empty"),
            (*make_feed_row(3, "Price", None, " revertToDefault"), "noise"),
            (*make_feed_row(4, "Price", "-nothing-", "0"), "nothing_to_zero"),
            (*make_feed_row(5, "Price", "01", "2.0"), "duplicate"),
        ]
        history.write_quarantine(
            make_df(spark, "raw_changes", [valid_row, *rejected_rows]), store
        )
        assert_same_rows(store.read("quarantine"), rejected_rows)


class TestPageExport:
    def test_exported_pages_are_isolated_per_run(self, spark, store):
        def run_job(value):
            files = [
                ("1.htm", NOON, make_page(["Note", "a", value])),
                ("1.html", NOON, make_page(["Other", "a", "b"])),
            ]
            files += [("empty.htm", NOON, b""), ("notes.txt", NOON, b"")]
            return page_export.export_pages(
                make_df(spark, "history_pages", files), store
            )

        first_run = run_job("x" * 80)
        second_run = run_job("y")
        assert collect_rows(
            page_export.read_page(store, first_run, "1.htm"), "new_value"
        ) == [("x" * 80,)]
        assert collect_rows(
            page_export.read_page(store, second_run, "1.htm"), "new_value"
        ) == [("y",)]
        assert page_export.read_page(store, first_run, "empty.htm").isEmpty()
        assert_same_rows(
            page_export.list_pages(store, first_run),
            [("1.htm", 1), ("1.html", 1), ("empty.htm", 0)],
        )
        assert (store.notes[first_run]["pages"], store.notes[first_run]["rows"]) == (
            3,
            2,
        )
        with pytest.raises(MissingInputError):
            page_export.read_page(store, first_run, "notes.txt")


class TestComparison:
    def test_changelog_is_globally_sorted_across_files(
        self, spark, lines, store, many_partitions, caplog
    ):
        lines = lines.withColumn("Ship.To", F.lit("dock"))
        comparison.write_changelog(
            lines, make_df(spark, "snapshot_files", EXPORTS), store
        )

        files = sorted(Path(store.folders("changelog")[0]).glob("*.parquet"))
        assert len(files) > 1
        assert [
            tuple(row.values())
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ] == CHANGELOG
        assert collect_rows(store.read("collapsed"), "`Ship.To`") == [("dock",)] * 7
        assert collect_rows(store.read("skipped")) == [("s3", ["Part Number"])]
        assert "Part Number" in caplog.text

    def test_drops_stale_changelog_when_there_are_no_changes(self, spark, lines, store):
        comparison.write_changelog(
            lines, make_df(spark, "snapshot_files", EXPORTS[:2]), store
        )
        assert "changelog" in store
        assert comparison.write_changelog(
            lines, make_df(spark, "snapshot_files", EXPORTS[:1]), store
        ).isEmpty()
        assert list(store) == ["skipped", "collapsed"]

    def test_supports_different_schema_per_site(self, spark, store):
        files = [
            (
                f"site{n}",
                f"{part}.xlsx",
                NOON,
                make_workbook(
                    [*FULL_HEADER[:4], f"Own {n}"], ["Q", "O", 1, part, part * 2]
                ),
            )
            for n in range(2_500)
            for part in "ab"
        ]
        changelog_df = comparison.write_site_changelogs(
            decode_workbooks(make_df(spark, "archive_files", files)), store
        )
        assert_same_rows(
            changelog_df.groupBy("site").count().groupBy("count").agg(F.count("*")),
            [(2, 2_500)],
        )
        assert (
            store.read("collapsed").select(F.explode("other_cells")).distinct().count()
            == 5_000
        )
        assert_same_rows(
            flatten_site_cells(store.read("collapsed"), "site7").select("Own 7"),
            [("aa",), ("bb",)],
        )

    def test_raises_and_writes_nothing_without_valid_snapshot(
        self, spark, lines, store
    ):
        invalid_df = make_df(
            spark, "snapshot_files", [make_export_row(1, without="Quote Number")]
        )
        for job in (comparison.write_collapsed, comparison.write_changelog):
            with pytest.raises(NoValidSnapshotError, match="Quote Number"):
                job(lines, invalid_df, store)
        unreadable_df = decode_workbooks(
            make_df(spark, "archive_files", [("north", "a.xlsx", NOON, b"")])
        )
        with pytest.raises(NoValidSnapshotError, match="unreadable"):
            comparison.write_site_changelogs(unreadable_df, store)
        assert not Path(store.root).exists()


class TestLanding:
    def test_skipped_snapshot_workbooks_are_reported(self, spark, store):
        files = [
            ("north", "a.xlsx", NOON, make_workbook(FULL_HEADER[1:], ["O1"])),
            ("north", "a.bak", NOON, b""),
        ]
        landing.land_snapshot_workbooks(make_df(spark, "archive_files", files), store)
        assert collect_rows(store.read("skipped"), "file_name", "reason") == [
            ("a.xlsx", "missing columns: Quote Number")
        ]
        assert store.read("lines").isEmpty()

    def test_ingests_key_workbook_with_missing_column(self, spark, store):
        files = [
            ("north", "a.xlsx", NOON, make_workbook(KEY_HEADER[:5], ["Sales", "1"])),
            ("north", "b.xlsx", NEXT_DAY, b""),
        ]
        landing.land_key_workbooks(make_df(spark, "download_files", files), store)
        problems_df = store.read("problems").select("file_name", "missing_columns")
        assert_same_rows(
            problems_df, [("a.xlsx", ["Version Number"]), ("b.xlsx", None)]
        )
        assert collect_rows(
            store.read("key_rows"), "transaction_id", "version", "is_latest"
        ) == [("1", None, False)]

    def test_zipped_exports_are_partitioned_by_load_date(self, spark, store):
        content = make_zip({"a.csv": "Owner\nann\n"})
        files = [
            ("north", "a.zip", NOON, content),
            ("north", "cut.zip", NOON, content[:-9]),
        ]
        landing.land_zipped_exports(make_df(spark, "download_files", files), store)
        assert Path(store.folders("key_rows")[0], "label=KEY_20240105.csv").is_dir()
        assert collect_rows(store.read("unreadable"), "file_name") == [("cut.zip",)]


class TestArchive:
    def test_export_archiving_is_idempotent_and_atomic(
        self, spark, lines, store, stop_at_commit
    ):
        def run_job(*exports):
            return archive.archive_exports(
                make_df(spark, "snapshot_files", exports), lines.union(lines), store
            )

        first = make_export_row(1)
        late = make_export_row(2, days_late=10)
        third = make_export_row(3)
        header_only = make_export_row(6)
        assert run_job(first) == ["s1"]
        with stop_at_commit():
            run_job(third)
        assert collect_rows(store.read("lines").select("snapshot_id").distinct()) == [
            ("s1",)
        ]

        assert run_job(first, third, late, header_only) == ["s2", "s3", "s6"]
        version = store.version
        assert run_job(first, late) == [] and store.version == version
        expected_log = [
            ("s1", 4, None, 0),
            ("s3", 1, "s1", 4),
            ("s2", 3, "s3", 1),
            ("s6", 0, "s3", 1),
        ]
        assert_same_rows(archive.read_archive_log(store), expected_log)
        assert_same_rows(
            archive.read_previous_snapshot(store, "s3"),
            lines.where("snapshot_id = 's1'"),
        )
        assert archive.read_previous_snapshot(store, "s1").isEmpty()

    def test_download_archiving_is_idempotent_and_preserves_cells(
        self, spark, store, stop_at_commit
    ):
        def run_job(*files):
            archive.archive_downloads(make_df(spark, "download_files", files), store)

        first = (
            "north",
            "keys.xlsx",
            NOON,
            make_workbook(["B", "A"], ["b2", None], [], [None, "a4"]),
        )
        same_name_later = ("north", "keys.xlsx", NEXT_DAY, make_workbook(["B"]))
        corrupt = ("north", "cut.xlsx", NEXT_DAY, b"PK")
        run_job(first)
        with stop_at_commit():
            run_job(first, same_name_later)
        run_job(first, same_name_later, corrupt)
        version = store.version
        run_job(first, corrupt)

        assert store.version == version
        assert_same_rows(
            archive.read_download_log(store).drop("site", "file_name"),
            [
                ("20240105_120000.xlsx", 2, None, 0),
                ("20240106_120000.xlsx", 0, "20240105_120000.xlsx", 2),
            ],
        )
        cells_df = archive.read_download(store, "north", "20240105_120000.xlsx")
        assert_same_rows(
            cells_df, [(1, ["B", "A"], ["b2"]), (2, ["B", "A"], [None, "a4"])]
        )
        assert archive.read_download(store, "north", None).isEmpty()
        assert collect_rows(store.read("unreadable"), "file_name") == [("cut.xlsx",)]


class TestKeyMerge:
    REPORTS = [
        (name, datetime(2024, month, 1)) for month, name in enumerate("cba", start=1)
    ]
    ROWS = [
        ("c", 1, "Sales", "kept", "Q1", "ann"),
        ("b", 1, "Sales", "kept", "Q1", None),
        ("a", 1, "Sales", "kept", "Q1", "ann"),
        ("b", 2, "Sales", "gone", "Q2", "bo"),
    ]
    MERGED = [("kept", "ann", "c", "a", 2, True), ("gone", "bo", "b", "b", 0, False)]

    def merge(self, store, *report_indices):
        reports_df = make_df(
            store.spark,
            "key_reports",
            [self.REPORTS[index] for index in report_indices],
        )
        report_rows = [
            row
            for row in self.ROWS
            for index in report_indices
            if row[0] == self.REPORTS[index][0]
        ]
        current_state.merge_key_reports(
            reports_df, make_df(store.spark, "key_report_rows", report_rows), store
        )
        return store.read("quote_keys").drop(
            "quote_number", "opportunity_number", "version"
        )

    def test_merge_is_atomic_and_idempotent(self, store, stop_at_commit):
        initial_rows = collect_rows(self.merge(store, 0))
        with stop_at_commit():
            self.merge(store, 1)
        assert_same_rows(self.merge(store, 0), initial_rows)
        assert_same_rows(self.merge(store, 1, 2), self.MERGED)
        assert_same_rows(self.merge(store, 0, 1), self.MERGED)

    def test_merges_late_arriving_report_in_time_order(self, store):
        self.merge(store, 0, 2)
        assert_same_rows(self.merge(store, 1), self.MERGED)


class TestPageRefresh:
    @pytest.mark.parametrize("max_appends", [store_module.MAX_APPENDS, 1])
    def test_upsert_keeps_latest_page_version(
        self, spark, lookup, store, monkeypatch, max_appends
    ):
        def make_page_with_edits(*attributes):
            return make_page(*[[attribute, "a", "b"] for attribute in attributes])

        def refresh(*fetches):
            page_refresh.upsert_refetched_pages(
                make_df(spark, "page_refetches", fetches), store
            )
            stored_history.publish_history(lookup, store)
            return sorted(
                attribute
                for (attribute,) in collect_rows(store.read("history"), "attribute")
            )

        monkeypatch.setattr(store_module, "MAX_APPENDS", max_appends)
        initial_pages = [
            ("1.htm", NOON, make_page_with_edits("shared", "own")),
            ("2.htm", NOON, make_page_with_edits("shared")),
        ]
        page_refresh.load_pages(make_df(spark, "history_pages", initial_pages), store)

        emptied_page = (1, "1.htm", NOON, b"")
        new_page = (2, "3.htm", NEXT_DAY, make_page_with_edits("new"))
        assert refresh(emptied_page, new_page, new_page) == ["new", "shared"]
        edit_folders = store.folders("edits")
        assert refresh(
            emptied_page, new_page, (3, "3.htm", NOON, make_page_with_edits("older"))
        ) == ["new", "shared"]
        assert store.folders("edits") == edit_folders
        assert refresh((4, "2.htm", NEXT_DAY, b"")) == ["new"]
