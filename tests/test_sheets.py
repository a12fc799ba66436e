"""Tests for decoding workbooks and zipped CSV files. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

from random import Random

from changetrail.operators import sheets
from changetrail.sources.workbooks import decode_workbooks
from changetrail.sources.zipped_csv import decode_zipped_csv
from tests.support.builders import (
    FULL_HEADER,
    NOON,
    make_df,
    make_raw_workbook,
    make_workbook,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows

REQUIRED_COLUMNS = FULL_HEADER[:4]


def make_archive_files_df(spark, contents):
    return make_df(
        spark,
        "archive_files",
        [("north", name, NOON, content) for name, content in contents.items()],
    )


def corrupt_bytes(content: bytes, rng: Random) -> bytes:
    corrupted = bytearray(content)
    for _ in range(3):
        corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
    return bytes(corrupted)


def test_cell_text_is_preserved_across_cell_types(spark):
    shared_strings = "<si><t>00123</t></si><si><r><t>N</t></r><r><t>A </t></r><rPh><t>hint</t></rPh></si>"
    cells = {
        '<c t="s"><v>0</v></c>': "00123",
        '<c t="s"><v>1</v></c>': "NA ",
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': "a\rb",
        '<c t="str"><f>A2</f><v>1.0</v></c>': "1.0",
        "<c><v>123.0</v></c>": "123",
        '<c s="3"/>': None,
        "<c><v>4.1E+9</v></c>": "4100000000",
        "<c><v>12345678901234567890</v></c>": "12345678901234567890",
        "<c><v>-2.50</v></c>": "-2.50",
    }
    workbook = make_raw_workbook(f"<row/><row>{''.join(cells)}</row>", shared_strings)
    decoded_df = decode_workbooks(make_archive_files_df(spark, {"a.xlsx": workbook}))
    assert collect_rows(decoded_df.where("row_seq = 1"), "cells") == [
        (list(cells.values()),)
    ]


def test_sparse_cells_align_with_headers(spark):
    header = '<row r="1"><c r="AB1" t="inlineStr"><is><t>Owner</t></is></c></row>'
    workbook = make_raw_workbook(
        f'{header}<row r="5"><c r="A5"/></row><row r="9"><c r="AB9"><v>7</v></c></row>'
    )
    key_rows_df = sheets.key_rows(
        decode_workbooks(make_archive_files_df(spark, {"a.xlsx": workbook}))
    )
    assert collect_rows(key_rows_df, "row_seq", "owner", "quote_number") == [
        (1, "7", None)
    ]


def test_large_sheet_is_read_completely(spark):
    parts = [f"P{number}" for number in range(20_000)]
    workbook = make_workbook(
        REQUIRED_COLUMNS, *[["Q1", None, 1, part] for part in parts]
    )
    lines_df = sheets.extract_quote_lines(
        decode_workbooks(make_archive_files_df(spark, {"a.xlsx": workbook}))
    )
    assert_same_rows(
        lines_df.select("row_seq", "part_number"), enumerate(parts, start=1)
    )


def test_truncated_sheet_yields_only_an_error_row(spark):
    workbook = make_raw_workbook(
        '<row r="1"><c><v>1</v></c></row><row r="2"><c><v>2</v></c></row><row r="3"><c>'
    )
    decoded_df = decode_workbooks(make_archive_files_df(spark, {"a.xlsx": workbook}))
    assert collect_rows(decoded_df.selectExpr("row_seq", "error IS NOT NULL")) == [
        (0, True)
    ]


def test_corrupt_files_do_not_fail_the_job(spark):
    rng, file_count = Random(3), 400
    workbook = make_workbook(REQUIRED_COLUMNS, ["Q1", "O1", 1, "A"])
    export = make_zip({"a.csv": "Owner\nann\n"})
    workbooks_df = make_archive_files_df(
        spark,
        {
            f"{number}.xlsx": corrupt_bytes(workbook, rng)
            for number in range(file_count)
        },
    )
    exports_df = make_archive_files_df(
        spark,
        {f"{number}.zip": corrupt_bytes(export, rng) for number in range(file_count)},
    )

    assert (
        sheets.build_workbook_manifest(decode_workbooks(workbooks_df)).count()
        == file_count
    )
    assert set(
        collect_rows(
            decode_zipped_csv(exports_df).selectExpr("cells[0]", "error IS NULL")
        )
    ) == {
        ("ann", True),
        (None, False),
    }


def test_csv_fields_can_contain_commas_quotes_and_newlines(spark):
    csv_text = '\ufeffOwner,Quote Number\r\n" a,""b""\nc",Q1,surplus\r\n,\r\nshort\r\n'
    decoded_df = decode_zipped_csv(
        make_archive_files_df(
            spark, {"a.zip": make_zip({"in/a.csv": csv_text, "notes.txt": "x\ny"})}
        )
    )
    key_rows_df = sheets.key_rows(decoded_df, "member").select(
        "member", "row_seq", "owner", "quote_number"
    )
    assert_same_rows(
        key_rows_df,
        [("in/a.csv", 1, ' a,"b"\nc', "Q1"), ("in/a.csv", 2, "short", None)],
    )


def test_unknown_columns_are_unioned_by_name(spark):
    workbooks = {
        "a.xlsx": make_workbook(
            [*REQUIRED_COLUMNS, "Colour", "STATUS"], ["Q1", "O1", 1, "A", "red", "odd"]
        ),
        "b.xlsx": make_workbook(
            ["Size", *REQUIRED_COLUMNS, "Colour"], ["big", "Q1", "O1", "1", "B", "blue"]
        ),
    }
    decoded_df = decode_workbooks(make_archive_files_df(spark, workbooks))
    lines_df = sheets.flatten_other_cells(
        sheets.extract_quote_lines(decoded_df), ["Colour", "STATUS", "Size"]
    )
    assert_same_rows(
        lines_df.select(
            "part_number", "version", "status", "Colour", "Size", "STATUS_"
        ),
        [("A", 1, None, "red", None, "odd"), ("B", 1, None, "blue", "big", None)],
    )
