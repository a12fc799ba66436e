"""Pure-Python reference implementations of the workbook and ZIP queries."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby, pairwise
from xml.dom import minidom

from changetrail.schemas import KEY_HEADERS
from tests.support.builders import FULL_HEADER, read_rows
from tests.support.plain_pages import (
    PageResults,
    build_expected_history,
    extract_change_rows,
)

REQUIRED = FULL_HEADER[:4]
CORE = FULL_HEADER[:5]
KEYS = list(KEY_HEADERS.values())


def _concat_tag_text(node: minidom.Element, tag: str) -> str:
    return "".join(
        text.data
        for child in node.getElementsByTagName(tag)
        for text in child.childNodes
    )


def _read_sheet(content: bytes) -> list[list]:
    """Read the header and data rows from a workbook's first sheet. Only columns A to Z are supported."""
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(path: str, tag: str) -> list[minidom.Element]:
        return (
            minidom.parseString(workbook.read(path)).getElementsByTagName(tag)
            if path in workbook.namelist()
            else []
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (sheet_rel,) = [
        rel for rel in relationships if rel.getAttribute("Id") == sheet_rel_id
    ]
    shared_strings = [
        _concat_tag_text(item, "t")
        for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = defaultdict(list, {1: []})
    for cell in find_elements(
        "xl/" + sheet_rel.getAttribute("Target").removeprefix("/xl/"), "c"
    ):
        raw_value = _concat_tag_text(cell, "v")
        cell_ref = cell.getAttribute("r")
        is_shared = cell.getAttribute("t") == "s"
        text = (
            shared_strings[int(raw_value)]
            if is_shared
            else re.sub(r"\.0+$", "", raw_value) or _concat_tag_text(cell, "t")
        )
        if text:
            row = rows[int(cell_ref[1:])]
            row += [None] * (ord(cell_ref[0]) - ord("A") - len(row)) + [text]
    return list(rows.values())


@dataclass
class Sheet:
    site: str
    name: str
    created_at: datetime
    header: list | None
    rows: list[list]
    member: str | None = None

    def missing(self, required: list[str]) -> list[str] | None:
        return (
            None
            if self.header is None
            else [name for name in required if name not in self.header]
        )

    def names(self) -> list[str] | None:
        return None if self.header is None else list(filter(None, self.header))

    def records(self) -> Iterator[tuple[int, dict]]:
        for seq, row in enumerate(self.rows, start=1):
            record = dict(
                reversed(list(zip(self.header, row + [None] * len(self.header))))
            )
            version = record.get("Version Number") or ""
            yield seq, {
                **record,
                "Version Number": (
                    int(version) if re.fullmatch("[0-9]{1,18}", version) else None
                ),
            }

    def quotes(self, headers: list[str]) -> dict[tuple, tuple[set, str | None]]:
        """Return the set of parts and the first non-null status for each quote key."""
        quotes = defaultdict(lambda: (set(), None))
        for _, record in self.records():
            *key, part, status = map(record.get, headers)
            parts, first_status = quotes[tuple(key)]
            quotes[tuple(key)] = (
                parts | {(part or "").strip()} - {"", "nan"},
                first_status or status,
            )
        return quotes


def _read_workbooks(files: Iterable[tuple]) -> list[Sheet]:
    sheets = []
    for site, name, created_at, content in sorted(files):
        if name.endswith(".xlsx"):
            header, *rows = (
                _read_sheet(content)
                if zipfile.is_zipfile(io.BytesIO(content))
                else [None]
            )
            sheets.append(Sheet(site, name, created_at, header, rows))
    return sheets


def _read_zipped_csvs(files: Iterable[tuple]) -> Iterator[Sheet]:
    for site, name, created_at, content in files:
        if name.endswith(".zip") and zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for member in archive.namelist():
                text = (
                    archive.read(member).decode(errors="ignore").removeprefix("\ufeff")
                )
                if member.endswith(".csv") and text:
                    header, *records = csv.reader(io.StringIO(text, newline=""))
                    rows = [
                        [field or None for field in record]
                        for record in records
                        if "".join(record)
                    ]
                    yield Sheet(site, name, created_at, header, rows, member)


def _pair_consecutive_sheets(sheets: Iterable[Sheet]) -> list[tuple[Sheet, Sheet]]:
    return [
        (older, newer) for older, newer in pairwise(sheets) if older.site == newer.site
    ]


def _build_changelog(sheets: Iterable[Sheet], headers: list[str]) -> list[tuple]:
    rows = []
    for older, newer in _pair_consecutive_sheets(sheets):
        old_quotes = older.quotes(headers)
        new_quotes = newer.quotes(headers)
        for key in {*old_quotes, *new_quotes}:
            (old_parts, old_status), (new_parts, new_status) = (
                old_quotes[key],
                new_quotes[key],
            )
            events = [
                ("Added" if part in new_parts else "Removed", part, None)
                for part in old_parts ^ new_parts
            ]
            if (
                old_status != new_status
                and headers[-1] in older.header
                and headers[-1] in newer.header
            ):
                events.append(("Status Changed", None, "Status Changed"))
            rows += [
                (
                    older.site,
                    older.name,
                    newer.name,
                    *key,
                    *event,
                    old_status,
                    new_status,
                )
                for event in events
            ]
    return rows


class FileResults:
    """Expected results for the file queries. Each method returns the rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.archived = _read_workbooks(read_rows(data_dir, "archive_files"))
        self.valid = [sheet for sheet in self.archived if sheet.missing(REQUIRED) == []]
        self.members = list(_read_zipped_csvs(read_rows(data_dir, "download_files")))
        self.reports = sorted(
            _read_workbooks(read_rows(data_dir, "download_files")),
            key=lambda s: (s.created_at, s.name),
        )
        self.latest = {sheet.site: sheet for sheet in self.reports}

    def validate_workbooks(self) -> list[tuple]:
        def validate_sheet(s: Sheet) -> tuple:
            if s.header is None:
                return False, None, None, False, False, None
            return (
                True,
                s.names(),
                s.missing(REQUIRED),
                s in self.valid,
                "Status" in s.header,
                len(s.rows),
            )

        return [
            (sheet.site, sheet.name, *validate_sheet(sheet)) for sheet in self.archived
        ]

    def scan_snapshot_archive(self) -> list[tuple]:
        def format_extra_columns(record: dict) -> list[str]:
            return sorted(
                f"{name}={cell}"
                for name, cell in record.items()
                if name and cell and name not in CORE
            )

        return [
            (s.site, s.name, seq, *map(row.get, CORE), format_extra_columns(row))
            for s in self.valid
            for seq, row in s.records()
        ]

    def union_snapshots(self) -> list[tuple]:
        optional_columns = [
            "Customer",
            "Discount %",
            "Line Note",
            "Owner",
            "Quantity",
            "Unit Price",
        ]

        def get_extra_columns(row: dict) -> list[tuple]:
            return [
                entry
                for entry in row.items()
                if None not in entry and entry[0] not in CORE + optional_columns
            ]

        return [
            (
                s.site,
                s.name,
                seq,
                *map(row.get, CORE),
                get_extra_columns({n: row[n] for n in s.names()}),
                *map(row.get, optional_columns),
            )
            for s in self.valid
            for seq, row in s.records()
        ]

    def configured_changelog(self) -> list[tuple]:
        valid_sheets = [
            sheet
            for sheet in self.archived
            if sheet.missing(["Opportunity Number", "Quote Number"]) == []
        ]
        return _build_changelog(
            valid_sheets, ["Opportunity Number", "Quote Number", "Discount %"]
        )

    def snapshot_changelog_from_files(self) -> list[tuple]:
        return _build_changelog(self.valid, CORE)

    def publish_collapsed_sheets(self) -> list[tuple]:
        rows = []
        for site, sheets in groupby(self.valid, lambda sheet: sheet.site):
            sheets = list(sheets)
            header = list(
                dict.fromkeys(
                    REQUIRED + [name for sheet in sheets for name in sheet.names()]
                )
            )
            lines = [header]
            for sheet in sheets:
                quotes = sheet.quotes(CORE)
                extra_columns = [
                    sheet.quotes([*REQUIRED, name]) for name in header[len(REQUIRED) :]
                ]
                for key in sorted(
                    quotes, key=lambda key: [(value is None, value) for value in key]
                ):
                    cells = (
                        *key,
                        "{%s}" % ", ".join(sorted(quotes[key][0])),
                        *(column[key][1] for column in extra_columns),
                    )
                    lines.append(["" if cell is None else str(cell) for cell in cells])
            rows += [(site, seq, cells) for seq, cells in enumerate(lines)]
        return rows

    def withdraw_broken_exports(self) -> list[tuple]:
        non_empty = [sheet for sheet in self.valid if sheet.rows]
        broken = []
        for prev_sheet, sheet, next_sheet in zip(
            non_empty, non_empty[1:], non_empty[2:]
        ):
            common_keys = (
                prev_sheet.quotes(CORE).keys() & next_sheet.quotes(CORE).keys()
            )
            if prev_sheet.site == next_sheet.site and 2 * len(
                common_keys - sheet.quotes(CORE).keys()
            ) > len(common_keys):
                broken.append(sheet)
        original, corrected = (
            set(_build_changelog(sheets, CORE))
            for sheets in (self.valid, [s for s in non_empty if s not in broken])
        )
        return [
            (*row, "withdrawn" if row in original else "inserted")
            for row in original ^ corrected
        ]

    def stream_workbook_headers(self) -> list[tuple]:
        rows = []
        for older, newer in _pair_consecutive_sheets(
            sheet for sheet in self.archived if sheet.header is not None
        ):
            old_cols = set(older.names())
            new_cols = set(newer.names())
            if new_cols != old_cols:
                rows.append(
                    (
                        newer.site,
                        newer.name,
                        older.name,
                        sorted(new_cols - old_cols),
                        sorted(old_cols - new_cols),
                    )
                )
        return rows

    def scan_xlsx_reports(self) -> list[tuple]:
        return [
            (s.site, s.name, seq, s.header, row)
            for s in self.reports
            for seq, row in enumerate(s.rows, start=1)
        ]

    def scan_key_workbooks(self) -> list[tuple]:
        return [
            (s.site, s.name, seq, *map(row.get, KEYS), s is self.latest[s.site])
            for s in self.reports
            for seq, row in s.records()
        ]

    def scan_zipped_csv(self) -> list[tuple]:
        return [
            (s.site, s.name, s.member, i, s.header, row)
            for s in self.members
            for i, row in enumerate(s.rows, 1)
        ]

    def load_zipped_key_exports(self) -> list[tuple]:
        return [
            (
                s.site,
                s.name,
                s.member,
                f"KEY_{s.created_at:%Y%m%d}.csv",
                seq,
                *map(row.get, KEYS),
            )
            for s in self.members
            for seq, row in s.records()
        ]

    def archive_downloads(self) -> list[tuple]:
        entries = {
            (s.site, f"{s.created_at:%Y%m%d_%H%M%S}.xlsx"): s
            for s in self.reports
            if s.header is not None
        }
        rows, previous_by_site = [], {}
        for site, archive_name in sorted(entries):
            sheet = entries[site, archive_name]
            rows.append(
                (
                    site,
                    archive_name,
                    sheet.name,
                    len(sheet.rows),
                    *previous_by_site.get(site, (None, 0)),
                )
            )
            previous_by_site[site] = (archive_name, len(sheet.rows))
        return rows

    def change_history_from_files(self) -> list[tuple]:
        changes = extract_change_rows(PageResults(self.data_dir).pages)
        rows = []
        for site, sheet in self.latest.items():
            records = [
                tuple(map(row.get, KEYS))
                for _, row in sheet.records()
                if sheet.missing(KEYS) == []
            ]
            lookup = {
                (record[1] or "").strip(): record[2:]
                for record in records
                if record[0] == "Sales"
            }
            lookup.pop("", None)
            rows += [(site, *row) for row in build_expected_history(changes, lookup)]
        return rows
