"""End-to-end CLI tests, from directories of synthetic input files to published tables."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import pytest

from changetrail.cli import main
from changetrail.plans.catalog import get_named_queries
from changetrail.schemas import KEY_HEADERS
from changetrail.storage.store import Store
from tests.support.builders import (
    FULL_HEADER,
    make_feed_row,
    key_tables,
    make_page,
    make_workbook,
    write_files,
    write_tables,
    make_zip,
)
from tests.support.compare import assert_same_rows

FILES = {
    "pages/1.htm": make_page(["Price", "1", "2"], ["Tax", "-nothing-", "0"]),
    "pages.manifest": b"pages/1.htm\n",
    "downloads/north/keys.xlsx": make_workbook(
        list(KEY_HEADERS.values()), ["Sales", 1, "Q7", "ann", "O1", 1]
    ),
    "downloads/north/keys.zip": make_zip({"keys.csv": "Quote Number\nQ8\n"}),
    "archive/1.xlsx": make_workbook(
        [*FULL_HEADER[:4], "Colour"], ["Q1", "O1", 1, "A", "red"]
    ),
    "archive/2.xlsx": make_workbook(FULL_HEADER[:4], ["Q1", "O1", 1, "B"]),
}

# (CLI arguments, published table, column, expected values)
COMMANDS = [
    (
        "history --pages {}/pages --key-tables {}/tables",
        "history",
        "attribute",
        ["Price"],
    ),
    (
        "site-histories --pages {}/pages --downloads {}/downloads",
        "history",
        "quote_number",
        ["Q7"],
    ),
    (
        "history --pages {}/pages.manifest --key-tables {}/tables",
        "history",
        "attribute",
        ["Price"],
    ),
    ("collapsed-sheets --workbooks {}/archive", "skipped", "file_name", []),
    ("parse-pages --pages {}/pages", "changes", "attribute", ["Price", "Tax"]),
    ("export-pages --pages {}/pages", "run000001_pages", "row_count", [2]),
    (
        "compare-workbooks --workbooks {}/archive",
        "collapsed",
        "other_cells",
        ['{"Colour":"red"}', None],
    ),
    (
        "compare-workbooks --workbooks {}/archive --status-header Colour",
        "collapsed",
        "status",
        ["red", None],
    ),
    (
        "history --pages {}/pages --key-tables {}/tables --layout classic",
        "history",
        "Attribute",
        ["Price"],
    ),
    ("check-workbooks --workbooks {}/archive", "manifest", "is_valid", [True, True]),
    (
        "land-workbooks --workbooks {}/archive",
        "lines",
        "other_cells",
        [["Colour=red"], []],
    ),
    ("land-key-reports --downloads {}/downloads", "key_rows", "quote_number", ["Q7"]),
    (
        "land-zip-files --zip-files {}/downloads/north/keys.zip",
        "key_rows",
        "quote_number",
        ["Q8"],
    ),
    (
        "archive-downloads --downloads {}/downloads",
        "downloads",
        "file_name",
        ["keys.xlsx"],
    ),
    (
        "run quote_key_lookup --data-dir {}/tables",
        "quote_key_lookup",
        "quote_number",
        ["Q1"],
    ),
    (
        "run clean_changes --data-dir {}/tables --noise-words n/a tbd",
        "history",
        "attribute",
        ["Price"],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    feed_rows = [
        make_feed_row(1, "Price", "1", "2"),
        make_feed_row(2, "Note", "N/A", "TBD"),
    ]
    write_tables(root / "tables", {**key_tables("1"), "raw_changes": feed_rows})
    return write_files(root, FILES)


@pytest.mark.parametrize(("arguments", "table", "column", "values"), COMMANDS)
def test_command_publishes_expected_table(
    spark, folder, tmp_path, capsys, arguments, table, column, values
):
    assert (
        main([*arguments.replace("{}", folder).split(), "--output", str(tmp_path)]) == 0
    )
    store = Store(spark, str(tmp_path))
    assert json.loads(capsys.readouterr().out)["tables"][table] == store.folders(table)
    assert_same_rows(store.read(table).select(column), [(value,) for value in values])


def test_builds_changelog_from_download_overwritten_weekly(spark, tmp_path):
    for week, part in enumerate("AB"):
        content = make_workbook(FULL_HEADER[:4], ["Q1", "O1", 1, part])
        downloads_dir = write_files(tmp_path / "downloads", {"parts.xlsx": content})
        os.utime(f"{downloads_dir}/parts.xlsx", (0, 1_700_000_000 + week * 604_800))
        assert (
            main(
                [
                    "archive-downloads",
                    "--downloads",
                    downloads_dir,
                    "--output",
                    f"{tmp_path}/archive",
                ]
            )
            == 0
        )

    assert (
        main(
            [
                "compare-archived",
                "--archived",
                f"{tmp_path}/archive",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    changelog_df = Store(spark, f"{tmp_path}/out").read("changelog")
    assert_same_rows(
        changelog_df.select("change_type", "part_number"),
        [("Added", "B"), ("Removed", "A")],
    )


def test_audit_accepts_pages_and_reports_in_separate_runs(spark, folder, tmp_path):
    for arguments in (
        ["--pages", f"{folder}/pages"],
        ["--key-tables", f"{folder}/tables"],
    ):
        assert main(["audit", *arguments, "--output", str(tmp_path)]) == 0
    assert [run["gained"] for run in Store(spark, str(tmp_path)).notes["runs"]] == [
        0,
        1,
    ]


def test_withdraw_exports_makes_no_corrections_to_valid_archive(
    spark, folder, tmp_path
):
    assert (
        main(
            [
                "store-workbooks",
                "--workbooks",
                f"{folder}/archive",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "withdraw-exports",
                "--max-missing-share",
                "0.25",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert [
        Store(spark, str(tmp_path)).read(table).count()
        for table in ("corrections", "changelog")
    ] == [0, 2]


def test_query_without_output_path_prints_rows(spark, folder, capsys):
    assert (
        main(
            [
                "run",
                "most_edited_quotes",
                "--data-dir",
                f"{folder}/tables",
                "--per-owner",
                "1",
            ]
        )
        == 0
    )
    assert "|ann  |1   |Q1 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "export-pages --pages",
        "run snapshot_changelog --data-dir",
        "run stream_current_values --data-dir . --landing",
    ],
)
def test_missing_input_exits_with_error_and_writes_nothing(
    spark, tmp_path, capsys, command
):
    assert (
        main(
            [*command.split(), f"{tmp_path}/missing", "--output", f"{tmp_path}/output"]
        )
        == 1
    )
    assert re.search("changetrail: No .*/missing", capsys.readouterr().err)
    assert not list(tmp_path.iterdir())


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == set(
        get_named_queries()
    )
