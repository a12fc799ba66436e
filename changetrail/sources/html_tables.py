"""Parse HTML pages into outlines: a single copy of the page text plus the position of each table, row and cell.

Python only finds element boundaries. The cells are interpreted in Spark, by
`changetrail.operators.pages`. Cells are stored as offsets to avoid duplicating nested text: on a page without end tags,
every cell contains the rest of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.sources.decoding import decode_column

OUTLINE_COLUMNS = {
    "text": "binary",
    "cell_starts": "array<int>",
    "cell_ends": "array<int>",
    "cell_parents": "array<int>",
    "header_of": "array<int>",
    "row_cells": "array<int>",
    "tables": "array<struct<first_cell: int, end_cell: int, first_row: int, end_row: int, last_nested_no: int>>",
    "dropped_bytes": "bigint",
}
CELLS_PER_ROW = 3

_NO_CELL = -1
_NO_CELLS = [_NO_CELL] * CELLS_PER_ROW
_CELL_TAGS = ("td", "th")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def _build_element_pattern(tags: Sequence[str], content: str) -> str:
    return "|".join(
        rf'<{tag}(?: [\w-]++="[^"<>]*+")*+>(?:{content})</{tag}>' for tag in tags
    )


# Fast path: most rows are well formed with one text node per cell, so match them as one token instead of a dozen.
_PLAIN_TEXT = _build_element_pattern(("a", "b", "span"), "[^<]*+") + "|[^<]*+"
_PLAIN_ROW = _build_element_pattern(
    ["tr"], rf"(?:{_build_element_pattern(_CELL_TAGS, _PLAIN_TEXT)}|\s++)*+"
)
_NORMALIZED_CELL = re.compile(r"<t([dh])[^>]*+>(?:<[a-z][^>]*+>|)([^<]*+)")
_PLAIN_CELL = re.compile(rf"(\s*+){_NORMALIZED_CELL.pattern}")
_WHITE_SPACE = re.compile(r"\s+")

_ATTRIBUTES = r"""(?:[^>=/]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)|/(?!>))*+"""
_TAG = rf"<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+){_ATTRIBUTES}(?P<ending>/?>|\Z)"
_SCRIPT = rf"(?i:<(?P<code>script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=code)(?=[\s/>])[^>]*+>?|\Z))"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?!\Z))[^>]*+>?"
_TOKEN = re.compile(
    rf"(?P<row>{_PLAIN_ROW})|{_SCRIPT}|{_TAG}|{_COMMENT}|(?P<text>.[^<]*+)",
    re.ASCII | re.DOTALL,
)


def _is_normalized(text: str) -> bool:
    """Return whether the text has no HTML entities to decode and no whitespace to collapse."""
    return "&" not in text and "  " not in text and text.isprintable()


class _Outline:
    """A page's tables, rows and cells in document order, so an element's descendants form a contiguous range.

    An element is closed only by its own end tag, an ancestor's end tag or the end of the page.
    """

    def __init__(self, html: str):
        self.text = bytearray()
        self.cell_starts: list[int] = []
        self.cell_ends: list[int] = []
        self.cell_parents: list[int] = []
        self.header_of: list[int] = []
        self.row_cells: list[int] = []
        self.tables = [(0, 0, 0, 0, 0)]
        self._data_cells: list[int] = []
        self._open_elements: list[str] = []
        self._open_tags: dict[str, int] = {}
        self._open_rows: list[tuple[int, int]] = []
        self._open_cells = [_NO_CELL]
        self._open_tables = [0]

        for row, _, slash, name, ending, text in _TOKEN.findall(html):
            if ending:
                name = name.lower()
                if not slash and name not in _VOID_TAGS:
                    self._open(name)
                if (slash or ending == "/>") and self._open_tags.get(name):
                    while self._close_innermost() != name:
                        pass
            elif text:
                self._add_text(text)
            elif row and "> " not in row and _is_normalized(row):
                self._add_tidy_row(row)
            elif row:
                self._add_plain_row(row)
        while self._open_elements:
            self._close_innermost()

    def _add_text(self, text: str) -> None:
        if text.isspace():
            text = " "
        elif not _is_normalized(text):
            text = _WHITE_SPACE.sub(" ", unescape(text))
        self.text += (
            text.removeprefix(" ") if self.text.endswith(b" ") else text
        ).encode()

    def _start_cell(self, is_header: bool) -> None:
        if not is_header:
            self._data_cells.append(len(self.cell_starts))
        self.cell_starts.append(len(self.text))
        self.cell_parents.append(self._open_cells[-1])
        self.header_of.append(self._open_tables[-1] if is_header else 0)

    def _first_data_cells(self, data_cell_offset: int) -> list[int]:
        cells = self._data_cells[data_cell_offset : data_cell_offset + CELLS_PER_ROW]
        return cells if len(cells) == CELLS_PER_ROW else cells + _NO_CELLS[len(cells) :]

    def _add_plain_row(self, row: str) -> None:
        data_cell_offset = len(self._data_cells)
        for leading_whitespace, cell_type, text in _PLAIN_CELL.findall(row):
            if leading_whitespace:
                self._add_text(" ")
            self._start_cell(cell_type == "h")
            self._add_text(text)
            self.cell_ends.append(len(self.text))
        if not row.endswith("></tr>"):
            self._add_text(" ")
        self.row_cells += self._first_data_cells(data_cell_offset)

    def _add_tidy_row(self, row: str) -> None:
        """Add a plain row that has no whitespace between cells and needs no text normalization."""
        data_cell_offset = len(self._data_cells)
        start = len(self.text)
        text = self.text
        starts = self.cell_starts
        ends = self.cell_ends
        header_of = self.header_of
        cells = _NORMALIZED_CELL.findall(row)
        for cell_type, content in cells:
            if cell_type == "h":
                header_of.append(self._open_tables[-1])
            else:
                header_of.append(0)
                self._data_cells.append(len(starts))
            text += content.encode()
            starts.append(start)
            ends.append(start := len(text))
        self.cell_parents += self._open_cells[-1:] * len(cells)
        self.row_cells += self._first_data_cells(data_cell_offset)

    def _open(self, tag: str) -> None:
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        self._open_elements.append(tag)
        if tag == "table":
            self._open_tables.append(len(self.tables))
            self.tables.append(
                (len(self.cell_starts), 0, len(self.row_cells) // CELLS_PER_ROW, 0, 0)
            )
        elif tag == "tr":
            self._open_rows.append((len(self.row_cells), len(self._data_cells)))
            self.row_cells += _NO_CELLS
        elif tag in _CELL_TAGS:
            self._start_cell(tag == "th")
            self._open_cells.append(len(self.cell_ends))
            self.cell_ends.append(0)

    def _close_innermost(self) -> str:
        tag = self._open_elements.pop()
        self._open_tags[tag] -= 1
        if tag == "table":
            table_index = self._open_tables.pop()
            first_cell, _, first_row, _, _ = self.tables[table_index]
            end_row = len(self.row_cells) // CELLS_PER_ROW
            self.tables[table_index] = (
                first_cell,
                len(self.cell_starts),
                first_row,
                end_row,
                len(self.tables) - 1,
            )
        elif tag == "tr":
            row_offset, data_cell_offset = self._open_rows.pop()
            self.row_cells[row_offset : row_offset + CELLS_PER_ROW] = (
                self._first_data_cells(data_cell_offset)
            )
        elif tag in _CELL_TAGS:
            self.cell_ends[self._open_cells.pop()] = len(self.text)
        return tag


def _parse_outline_record(content: bytes) -> Iterator[tuple]:
    html = content.decode("utf-8", errors="ignore")
    outline = _Outline(html)
    int_arrays = (
        outline.cell_starts,
        outline.cell_ends,
        outline.cell_parents,
        outline.header_of,
        outline.row_cells,
    )
    dropped_bytes = len(content) - len(html.encode())
    yield bytes(outline.text), *(
        np.array(values, np.int32) for values in int_arrays
    ), outline.tables, dropped_bytes


def only_pages(files: DataFrame) -> DataFrame:
    """Keep only files with an .htm or .html extension."""
    file_name = F.col("file_name")
    return files.where(file_name.endswith(".htm") | file_name.endswith(".html"))


def decode_pages(files: DataFrame) -> DataFrame:
    """Parse the HTML pages in `files`, replacing `content` with `OUTLINE_COLUMNS`, each bounded by the page size.

    - `text` is the full page text in UTF-8, with entities decoded and each run of whitespace collapsed to one space.
    - Cells are indexed from 0 in document order. `cell_starts` and `cell_ends` hold byte offsets, `cell_parents` the
      innermost enclosing cell or -1, and `header_of` the innermost enclosing table for a `th`, or 0 for a `td`.
    - `row_cells` has three entries per row: its first descendant `td` cells, padded with -1.
    - `tables` holds each table's cell and row ranges and the index of its last nested table. Tables are indexed
      from 1; entry 0 is an empty sentinel so that pages without tables are not dropped downstream.
    - `dropped_bytes` counts the bytes that were not valid UTF-8.

    The contents of comments, scripts and styles are ignored. The outline does not depend on any configuration.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in OUTLINE_COLUMNS.items()
    )
    return decode_column(only_pages(files), "content", _parse_outline_record, schema)
