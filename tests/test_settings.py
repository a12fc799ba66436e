"""Other headers and cleaning settings reach every job. The pages and workbooks are made up for the tests."""

from __future__ import annotations

from changetrail.plans import feed, incremental, pages, workbooks
from changetrail.settings import Cleaning, Headers
from changetrail.storage.store import Store
from tests.support.builders import (
    FULL_HEADER,
    NOON,
    make_feed_row,
    make_page,
    make_workbook,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import side_by_side

EDITS = [
    ["Price", "a", "b"],
    ["Total", "Recalc 1", "recalc 2"],
    ["Tax", "NULL", "c"],
    ["Note", "d", "e" * 30],
]
CLEANING = Cleaning(
    ("Sales", "Service"), placeholders=("NULL",), noise_words=("recalc",), cut_length=14
)
OUTPUT_COLUMNS = ("attribute", "original_text", "new_text")


def tables(classification: str) -> dict[str, list[tuple]]:
    return {
        "key_reports": [("report", NOON)],
        "key_report_rows": [("report", 1, classification, "1", "Q1")],
        "history_pages": [("1.htm", NOON, make_page(*EDITS))],
        "page_refetches": [(1, "1.htm", NOON, make_page(*EDITS))],
        "raw_changes": [make_feed_row(seq, *edit) for seq, edit in enumerate(EDITS)],
    }


def test_batch_refresh_and_stream_agree_under_other_settings(spark, tmp_path):
    data_dir = write_tables(tmp_path, tables("Service"))
    jobs = [pages.change_history, feed.clean_changes]
    jobs += [incremental.refresh_change_history, incremental.stream_change_history]
    expected = [
        ("Price", "a", "b"),
        ("Tax", None, "c"),
        ("Note", "d", "ee…[TRUNCATED]"),
    ]

    def run(job):
        return collect_rows(job(spark, data_dir, cleaning=CLEANING), *OUTPUT_COLUMNS)

    with side_by_side(run, {(job,): (job,) for job in jobs}) as result_of:
        for job in jobs:
            assert_same_rows(result_of(job), expected)


def test_stored_results_adopt_other_settings_and_return_to_the_usual_ones(
    spark, tmp_path
):
    both = tables("Service")
    both["key_report_rows"].insert(0, ("report", 0, "Sales", "1", "Q0"))
    data_dir = write_tables(tmp_path / "in", both)
    jobs = [
        incremental.refresh_change_history,
        incremental.stream_change_history,
        incremental.restate_history,
    ]
    usual = [(*edit, "Q0") for edit in EDITS]
    other = [
        ("Price", "a", "b", "Q1"),
        ("Tax", None, "c", "Q1"),
        ("Note", "d", "ee…[TRUNCATED]", "Q1"),
    ]

    def run(job):
        output = f"{tmp_path}/{job.__name__}"
        histories = []
        for cleaning in (Cleaning(), CLEANING, Cleaning()):
            job(spark, data_dir, output, cleaning=cleaning)
            histories.append(
                collect_rows(
                    Store(spark, output).read("history"),
                    *OUTPUT_COLUMNS,
                    "quote_number",
                )
            )
        return histories

    with side_by_side(run, {(job,): (job,) for job in jobs}) as result_of:
        for job in jobs:
            for history, expected in zip(
                result_of(job), (usual, other, usual), strict=True
            ):
                assert_same_rows(history, expected)


def test_a_stopped_replay_leaves_a_stream_as_it_was_and_later_batches_follow_the_new_rules(
    spark, tmp_path, stop_at_commit
):
    given = tables("Sales")
    output = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", given)
    before = collect_rows(incremental.stream_change_history(spark, data_dir, output))
    with stop_at_commit():
        incremental.stream_change_history(spark, data_dir, output, cleaning=CLEANING)
    assert_same_rows(Store(spark, output).read("history"), before)

    given["raw_changes"] += [
        make_feed_row(8, "Note", "d", "ee" + "f" * 30),
        make_feed_row(9, "Terms", "NULL", "net"),
    ]
    given["key_report_rows"] = [("report", 1, "Sales", "1", "Q2")]
    later_dir = write_tables(tmp_path / "later", given)
    streamed = incremental.stream_change_history(
        spark, later_dir, output, cleaning=CLEANING
    )
    assert_same_rows(streamed, feed.clean_changes(spark, later_dir, cleaning=CLEANING))


def test_current_values_adopt_other_settings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", tables("Sales"))
    output = str(tmp_path / "out")
    incremental.stream_current_values(spark, data_dir, output)
    values = incremental.stream_current_values(
        spark, data_dir, output, cleaning=CLEANING
    )
    assert dict(collect_rows(values, "attribute", "value_text")) == {
        "Price": "b",
        "Tax": "c",
        "Note": "ee…[TRUNCATED]",
    }


def test_recleaning_lists_the_rows_that_come_and_go(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", tables("Sales"))
    output = str(tmp_path / "out")
    gone = [
        ("Total", "Recalc 1", "recalc 2"),
        ("Tax", "NULL", "c"),
        ("Note", "d", "e" * 30),
    ]
    new = [("Tax", None, "c"), ("Note", "d", "ee…[TRUNCATED]")]
    changes = [(*row, 1, 0) for row in gone] + [(*row, 0, 1) for row in new]
    assert_same_rows(
        feed.reclean_history(spark, data_dir, output, CLEANING).select(
            "source", *OUTPUT_COLUMNS, "old_count", "new_count"
        ),
        [(source, *change) for source in ("pages", "feed") for change in changes],
    )
    assert_same_rows(
        Store(spark, output).read("feed_history").select(*OUTPUT_COLUMNS),
        [*new, ("Price", "a", "b")],
    )

    back = feed.reclean_history(spark, data_dir, output, Cleaning()).where(
        "source = 'feed'"
    )
    assert_same_rows(back.select(*OUTPUT_COLUMNS, "new_count", "old_count"), changes)


def test_a_status_under_another_header_gives_events_and_its_absence_a_warning(
    spark, tmp_path, caplog
):
    books = {
        "1.xlsx": ("Quote Status", "Draft"),
        "2.xlsx": ("Quote Status", "Won"),
        "3.xlsx": ("Status", "Lost"),
    }
    files = [
        (
            "north",
            name,
            NOON,
            make_workbook([*FULL_HEADER[:4], header], ["Q1", "O1", 1, "A", status]),
        )
        for name, (header, status) in books.items()
    ]
    data_dir = write_tables(tmp_path, {"archive_files": files})
    changelog = workbooks.snapshot_changelog_from_files(
        spark, data_dir, headers=Headers(status_header="Quote Status")
    )
    assert collect_rows(changelog, "ts2", "old_status", "new_status") == [
        ("2.xlsx", "Draft", "Won")
    ]
    assert "without_status" in caplog.text and "3.xlsx" in caplog.text


def test_key_headers_get_column_names_that_clash_with_none():
    headers = Headers(key_headers=("Version Number", "Ship.To", "ship to", "Site"))
    assert list(headers.key) == ["version", "ship_to", "ship_to_", "site_"]
