"""Decode Excel workbooks into rows of string cells.

Cells are deliberately kept as strings: type inference would convert part number '00123' to 123 and 'NA'
to null, and both would be reported as changes. Headers are matched in Spark by
`changetrail.operators.sheets`.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.sources.decoding import decode_column

WORKBOOK_SUFFIX = ".xlsx"

# Standard library errors for zip files that are truncated, corrupt, encrypted or use unsupported compression.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_WORKBOOK_ERRORS = (*ZIP_ERRORS, ElementTree.ParseError, LookupError, ArithmeticError)
_RECORD_SCHEMA = "row_seq bigint, header array<string>, cells array<string>, row_count bigint, error string"
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384
_MAX_EXPONENT = 308
_MAX_IN_MEMORY_PART_BYTES = 1 << 20


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a package part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _stream_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the part's elements with the given tag. For large parts, clear each one after use to free memory."""
    with archive.open(part) as stream:
        if archive.getinfo(part).file_size <= _MAX_IN_MEMORY_PART_BYTES:
            root = ElementTree.parse(stream).getroot()
            yield from root.iter(_get_namespace(root) + tag)
            return
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Extract a plain or rich text string, excluding phonetic hints."""
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(
            [
                _parse_string_item(item, namespace)
                for item in cell.findall(f"{namespace}is")
            ]
        )
    raw_value = cell.findtext(f"{namespace}v")
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n":
        number = Decimal(raw_value)
        if (
            number.is_finite()
            and number.adjusted() <= _MAX_EXPONENT
            and number == int(number)
        ):
            return str(int(number))
    return raw_value


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for 'A7', 28 for 'AB7', or 0 if the reference is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    if number > _MAX_COLUMNS:
        raise ValueError(f"cell {cell_ref} lies outside the sheet")
    return number


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    """Return a row's values by column position, up to its last non-empty cell."""
    namespace, values, column = _get_namespace(row), {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if text := _parse_cell_text(cell, namespace, shared_strings):
            values[column] = text
    return [values.get(column) for column in range(1, max(values, default=0) + 1)]


def _read_first_sheet(content: bytes) -> tuple[list, list[list]]:
    """Return the header (row 1) and non-empty data rows of the first sheet listed in the workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        main_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, main_part)
        sheet = ElementTree.fromstring(archive.read(main_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        items = (
            _stream_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [
            _parse_string_item(item, _get_namespace(item)) for item in items
        ]

        rows, row_number = {}, 0
        for row in _stream_elements(archive, parts[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            if cells := _parse_row_cells(row, shared_strings):
                rows[row_number] = cells
    return rows.pop(1, []), [rows[row_number] for row_number in sorted(rows)]


def _parse_workbook_records(content: bytes) -> Iterator[tuple]:
    try:
        header, rows = _read_first_sheet(content)
    except _WORKBOOK_ERRORS as error:
        yield 0, None, None, None, ascii(error)
        return
    yield 0, header, None, len(rows), None
    for row_seq, cells in enumerate(rows, start=1):
        yield row_seq, header, cells, None, None


def _parse_workbook_summary(content: bytes) -> Iterator[tuple]:
    yield next(_parse_workbook_records(content))


def filter_workbooks(files_df: DataFrame) -> DataFrame:
    """Keep only .xlsx files, excluding backups, partial downloads and other unrelated files."""
    return files_df.where(F.col("file_name").endswith(WORKBOOK_SUFFIX))


def decode_workbooks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode the first sheet of each workbook in `files_df`, preserving the file's other columns.

    Each workbook produces a summary row (`row_seq` 0) with its `header` and `row_count`, or an `error` if it
    is unreadable. Data rows follow with `header` and `cells`, both ordered by column position. The limit of
    1,048,576 rows per sheet bounds the work per task. A corrupt sheet produces no data rows.
    """
    decoder = _parse_workbook_records if with_rows else _parse_workbook_summary
    return decode_column(filter_workbooks(files_df), "content", decoder, _RECORD_SCHEMA)
