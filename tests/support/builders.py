"""Builders for synthetic HTML pages, workbooks, zip files and tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from changetrail.schemas import LINE_HEADERS, TABLE_SCHEMAS

FULL_HEADER = list(LINE_HEADERS.values())
GRID_HEADER = ("Attribute", "Original Value", "New Value")
NOON = datetime(2024, 1, 5, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. `schema` is a DDL string or an input table name."""
    fields = [
        field.split(" ") for field in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from the output of `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table's rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_files(base_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under `base_dir`."""
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content)
    return str(base_dir)


def make_export_row(
    snapshot_number: int, without: str | None = None, days_late: int = 0
) -> tuple:
    """Build the `snapshot_files` row for the weekly snapshot 's<snapshot_number>'."""
    captured_at = NOON + timedelta(weeks=snapshot_number)
    return (
        f"s{snapshot_number}",
        captured_at,
        captured_at + timedelta(days_late),
        [name for name in FULL_HEADER if name != without],
    )


def snapshot_lines(*listings: tuple[int, str | None, str, str | None]) -> list[tuple]:
    """Build `snapshot_lines` rows from (snapshot number, quote, parts, status) tuples, with one letter per part."""
    lines = []
    for snapshot_number, quote, parts, status in listings:
        for part in parts or [None]:
            lines.append(
                (f"s{snapshot_number}", len(lines), quote, None, 1, part, status)
            )
    return lines


def make_feed_row(
    row_seq: int,
    *edit: str | None,
    transaction: str = "1",
    date: str | None = "2024-01-05 09:03",
) -> tuple:
    """Build the `raw_changes` row for an (attribute, original value, new value) edit."""
    return transaction, row_seq, row_seq, "ann", date, *edit, NOON


def key_tables(*transactions: str) -> dict[str, list[tuple]]:
    """Build the tables for a single key report that maps every transaction to the same quote."""
    rows = [
        ("report", seq, "Sales", transaction, "Q1", "ann", None, 1)
        for seq, transaction in enumerate(transactions)
    ]
    return {"key_reports": [("report", NOON)], "key_report_rows": rows}


def html_row(cells: Sequence[str], tag: str = "td") -> str:
    return (
        "<tr>" + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells) + "</tr>"
    )


def make_action_table(date: str, user: str = "ann") -> str:
    return f"<table>{html_row(['User:', user, 'Action Date:', date])}</table>"


def make_grid(*rows: Sequence[str], header: Sequence[str] = GRID_HEADER) -> str:
    return f"<table>{html_row(header, 'th')}{''.join(map(html_row, rows))}</table>"


def wrap_in_table(inner_html: str) -> str:
    return f"<table><tr><td>{inner_html}</td></tr></table>"


def make_page(*edits: Sequence[str], date: str = "2024-01-05 09:03:07") -> bytes:
    """Build a well-formed HTML page with a single save action."""
    return (make_action_table(date) + wrap_in_table(make_grid(*edits))).encode()


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = [
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    ]
    return f"<Relationships>{''.join(entries)}</Relationships>"


def make_raw_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook from raw XML. Its first sheet is stored second in the archive, after one that must be ignored."""
    ignored_row_xml = (
        '<row r="1"><c t="inlineStr"><is><t>wrong sheet</t></is></c></row>'
    )
    sheets_xml = '<sheets><sheet name="Report" r:id="r1"/><sheet name="Filters" r:id="r0"/></sheets>'
    return make_zip(
        {
            "_rels/.rels": _make_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>',
            "xl/_rels/workbook.xml.rels": _make_relationships_xml(
                ("worksheet", "worksheets/a.xml"),
                ("worksheet", "/xl/worksheets/b.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/a.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{ignored_row_xml}</sheetData></worksheet>',
            "xl/worksheets/b.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
            "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
        }
    )


def make_workbook(*rows: Sequence[str | float | None]) -> bytes:
    """Build a workbook from rows, alternating between shared, inline and rich text strings."""
    shared_strings, rows_xml = [], ""
    for row_number, row in enumerate(rows, start=1):
        cells = ""
        for col_index, value in enumerate(row):
            cell_prefix = f'<c r="{chr(ord("A") + col_index)}{row_number}"'
            if isinstance(value, (int, float)):
                cells += f"{cell_prefix}><v>{value}</v></c>"
            elif value is not None and (row_number + col_index) % 3 == 0:
                cells += (
                    f'{cell_prefix} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                cells += f'{cell_prefix} t="s"><v>{len(shared_strings)}</v></c>'
                runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
                shared_strings.append(
                    f"<si>{runs if col_index % 2 else f'<t>{escape(value)}</t>'}</si>"
                )
        rows_xml += f'<row r="{row_number}">{cells}</row>'
    return make_raw_workbook(rows_xml, "".join(shared_strings))
