"""Tests for parsing edits from irregular HTML layouts. All pages, including corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from changetrail.operators.pages import EXPORT_RULES, HISTORY_RULES, parse_pages
from changetrail.settings import Cleaning
from changetrail.sources.html_tables import decode_pages
from tests.support.builders import (
    GRID_HEADER,
    NOON,
    make_action_table,
    make_df,
    make_grid,
    html_row,
    make_page,
    wrap_in_table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_pages import find_descendants, document, page_rows

DATE = "2024-01-05 09:03:07"
EDIT = ("Discount", "5", "7.5")
OTHER_EDIT = ("Owner", "ann", "bo")
ACTION = make_action_table(DATE)
CHANGES = wrap_in_table(make_grid(EDIT))
DATED_EDIT = (DATE, *EDIT)
DATELESS_ACTION = f"<table>{html_row(['User:', 'ann', 'Action Date:'])}</table>"

PAGE_LAYOUT_CASES = {
    "two grids after one action": (
        ACTION + CHANGES + wrap_in_table(make_grid(OTHER_EDIT)),
        [DATED_EDIT, (DATE, *OTHER_EDIT)],
    ),
    "grid before any action": (CHANGES + ACTION, [(None, *EDIT)]),
    "grid without wrapper": (ACTION + make_grid(EDIT), []),
    "grid in two wrappers": (ACTION + wrap_in_table(CHANGES), [DATED_EDIT, DATED_EDIT]),
    "two grids in one wrapper": (
        ACTION + wrap_in_table(make_grid(EDIT) + make_grid(OTHER_EDIT)),
        [DATED_EDIT],
    ),
    "layout table around all": (wrap_in_table(ACTION + CHANGES), [DATED_EDIT]),
    "headers in another order": (
        ACTION + wrap_in_table(make_grid(EDIT, header=GRID_HEADER[::-1])),
        [DATED_EDIT],
    ),
    "header missing": (
        ACTION + wrap_in_table(make_grid(EDIT, header=GRID_HEADER[:2])),
        [],
    ),
    "headers as data cells": (ACTION + CHANGES.replace("th>", "td>"), []),
    "short and long rows": (
        ACTION + wrap_in_table(make_grid(["Note"], [*EDIT, "more"])),
        [(DATE, "Note", None, None), DATED_EDIT],
    ),
    "row of placeholders": (
        ACTION + wrap_in_table(make_grid(["—", "- nothing -", " "], EDIT)),
        [DATED_EDIT],
    ),
    "blank date cell": (
        make_action_table("").replace("</tr>", "<td>Action:</td></tr>") + CHANGES,
        [("Action:", *EDIT)],
    ),
    "action without row": (ACTION.replace("<tr>", "") + CHANGES, [(None, *EDIT)]),
    "action without date": (ACTION + DATELESS_ACTION + CHANGES, [DATED_EDIT]),
    "value that quotes both labels": (
        ACTION + wrap_in_table(make_grid(EDIT, ["Note", "User:", "Action Date:"])),
        [],
    ),
    "no changes recorded": (
        ACTION + wrap_in_table(wrap_in_table("No changes recorded for this action")),
        [],
    ),
    "indented markup": ((ACTION + CHANGES).replace("><", ">\n  <"), [DATED_EDIT]),
    "upper-case tags": (
        (ACTION + CHANGES).replace("<t", "<T").replace("</t", "</T"),
        [DATED_EDIT],
    ),
    "markup inside a cell": (
        ACTION + CHANGES.replace("Discount", "<i title='>'>Dis</i><br>co&#117;nt"),
        [DATED_EDIT],
    ),
    "comments and scripts": (
        f"{ACTION}<!-- {CHANGES} --><script>'{CHANGES}'</script>{CHANGES}",
        [DATED_EDIT],
    ),
    "cut off in a cell": (
        ACTION + CHANGES[: CHANGES.index(".5")],
        [(DATE, "Discount", "5", "7")],
    ),
    "invalid byte": (
        (ACTION + CHANGES).encode().replace(b"Dis", b"D\xffis"),
        [DATED_EDIT],
    ),
    "empty file": ("", []),
}


def make_pages_df(spark, html_by_name):
    rows = [
        (f"{name}.htm", NOON, html.encode() if isinstance(html, str) else html)
        for name, html in html_by_name.items()
    ]
    return make_df(spark, "history_pages", rows)


@pytest.fixture(scope="module")
def parsed_shapes(spark):
    edits_df = parse_pages(
        make_pages_df(
            spark, {name: html for name, (html, _) in PAGE_LAYOUT_CASES.items()}
        )
    )
    return sorted(collect_rows(edits_df.drop("file_name", "action_ts")))


@pytest.mark.parametrize("shape", PAGE_LAYOUT_CASES)
def test_parses_page_layout(shape, parsed_shapes):
    expected = [
        (shape, row_seq, *row)
        for row_seq, row in enumerate(PAGE_LAYOUT_CASES[shape][1], start=1)
    ]
    assert [row for row in parsed_shapes if row[0] == shape] == expected


def test_history_and_export_rules_differ(spark):
    long_value, date = "x" * 51, "1/5/2024 9:03"
    html = (
        make_action_table(date)
        + wrap_in_table(make_grid([r"\<a\&gt;", long_value, "b"]))
        + DATELESS_ACTION
        + CHANGES
    )
    pages_df = make_pages_df(spark, {"1": html})
    timestamp = datetime(2024, 1, 5, 9, 3)

    expected_history = [
        (1, date, timestamp, r"\<a&gt;", "x" * 38 + "…[TRUNCATED]", "b"),
        (2, date, timestamp, *EDIT),
    ]
    assert_same_rows(
        parse_pages(pages_df, HISTORY_RULES).drop("file_name", "transaction_id"),
        expected_history,
    )
    expected_export = [
        (1, date, None, r"<a\&gt;", long_value, "b"),
        (2, None, None, *EDIT),
    ]
    assert_same_rows(
        parse_pages(pages_df, EXPORT_RULES).drop("file_name", "transaction_id"),
        expected_export,
    )


def test_parses_all_edits_from_large_page(spark):
    num_edits = 5_000
    html = b"".join(
        make_page(["Quantity", str(i - 1), str(i)]) for i in range(1, num_edits + 1)
    )
    edits_df = parse_pages(make_pages_df(spark, {"1": html})).select(
        "row_seq", "new_value"
    )
    assert_same_rows(edits_df, [(i, str(i)) for i in range(1, num_edits + 1)])


def generate_tag_soup(fragments, seed):
    tags = [
        f"<{slash}{tag}>"
        for tag in ("table", "tr", "td", "th", "b", "div")
        for slash in ("", "/")
    ]
    rng = Random(seed)
    return {str(i): "".join(rng.choices([*tags, *fragments], k=25)) for i in range(500)}


def test_decoded_tag_soup_matches_reference_parser(spark):
    fragments = [
        "<table>",
        "<br>",
        "<td/>",
        "x",
        " ",
        "&amp;",
        "<!-- <td> -->",
        html_row(["a<", ""]),
        CHANGES,
    ]
    html_by_name = generate_tag_soup(
        [*fragments, "é\u2003\n", "&nbsp;", "<tr> <td> a  b </td>\n<th></th> </tr>"],
        seed=7,
    )

    expected, actual = [], []
    for name, html in html_by_name.items():
        for table_index, table in enumerate(
            find_descendants(document(html.encode()), "table"), start=1
        ):
            texts = [
                " ".join("".join(cell.itertext()).split())
                for cell in find_descendants(table, "td", "th")
            ]
            expected.append(
                (f"{name}.htm", table_index, len(find_descendants(table, "tr")), texts)
            )
    for outline in decode_pages(make_pages_df(spark, html_by_name)).collect():
        cells = [
            outline.text[start:end].decode().strip(" ")
            for start, end in zip(outline.cell_starts, outline.cell_ends)
        ]
        for table_index, (first_cell, end_cell, first_row, end_row, _) in enumerate(
            outline.tables[1:], start=1
        ):
            actual.append(
                (
                    outline.file_name,
                    table_index,
                    end_row - first_row,
                    cells[first_cell:end_cell],
                )
            )
    assert_same_rows(actual, expected)


def test_edits_match_reference_parser_with_labels_in_long_and_nested_cells(spark):
    labels = [
        "User:",
        "<td>Action Date:</td>",
        "Action",
        "<td>Date:",
        "Action Date:",
        html_row(GRID_HEADER, "th"),
    ]
    texts = ["é" * 25, "- nothing -", r"\&amp;lt;", " "]
    html_by_name = generate_tag_soup(
        [*labels, *texts, "<table><tr><td>", "<tr><td>", ACTION, CHANGES], seed=8
    )
    for rules in (HISTORY_RULES, EXPORT_RULES):
        expected_by_page = [
            page_rows(f"{name}.htm", html.encode(), rules is EXPORT_RULES)
            for name, html in html_by_name.items()
        ]
        assert_same_rows(
            parse_pages(make_pages_df(spark, html_by_name), rules),
            [row for rows in expected_by_page for row in rows],
        )


def make_unclosed_grid(num_rows):
    body = "".join(f"<tr><td>Field {i:04d}<td>old<td>new" for i in range(num_rows))
    return ACTION + wrap_in_table(f"<table>{html_row(GRID_HEADER, 'th')}{body}</table>")


def test_decoded_size_is_linear_in_page_size(spark):
    html_by_name = {
        "cells": make_unclosed_grid(8_000),
        "tables": "<table><tr><td>text" * 8_000,
        "heads": "<tr><th></p>" * 8_000,
    }
    for name, html in html_by_name.items():
        assert decode_pages(
            make_pages_df(spark, {name: html})
        ).toArrow().nbytes < 3 * len(html)


def test_parses_all_edits_from_nested_unclosed_cells(spark):
    num_rows = 8_000
    row_length = len("Field 0000oldnew")
    edits_df = parse_pages(make_pages_df(spark, {"1": make_unclosed_grid(num_rows)}))
    result_df = edits_df.selectExpr(
        "row_seq", "action_date_raw", "left(attribute, 10)", "octet_length(attribute)"
    )
    assert_same_rows(
        result_df,
        [
            (n + 1, DATE, f"Field {n:04d}", (num_rows - n) * row_length)
            for n in range(num_rows)
        ],
    )


def test_recognizes_placeholder_longer_than_any_label(spark):
    placeholder = "nothing was entered in this field " * 3 + "at all"
    pages_df = make_pages_df(
        spark, {"1": make_page([placeholder] * 3, [placeholder + "!", placeholder])}
    )
    edits_df = parse_pages(pages_df, cleaning=Cleaning(placeholders=[placeholder]))
    assert collect_rows(edits_df, "row_seq", "attribute", "original_value") == [
        (1, placeholder + "!", None)
    ]
