"""Pure-Python reference implementations of the page queries, using a parsed HTML tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import groupby
from xml.etree.ElementTree import Element, SubElement

from tests.support.builders import GRID_HEADER, read_rows
from tests.support.compare import fetch_sql_rows

STRICT_DATE_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M",
    "%m/%d/%Y %H:%M:%S",
    "%m/%d/%Y %H:%M",
]
OTHER_DATE_FORMATS = [
    "%m/%d/%Y %I:%M:%S %p",
    "%m/%d/%Y %I:%M %p",
    "%Y-%m-%dT%H:%M:%S",
    "%m/%d/%Y",
    "%Y-%m-%d",
    "%b %d, %Y",
]
ALL_DATE_FORMATS = STRICT_DATE_FORMATS + OTHER_DATE_FORMATS


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in ("br", "meta", "input"):
            self.path.append(SubElement(self.path[-1], tag))

    def handle_endtag(self, tag: str) -> None:
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


@cache
def document(content: bytes) -> Element:
    builder = _TreeBuilder()
    builder.feed(content.decode(errors="ignore"))
    builder.close()
    return builder.path[0]


def find_descendants(element: Element, *tags: str) -> list[Element]:
    return [node for node in element.iter() if node is not element and node.tag in tags]


def parse_datetime(text: str | None, formats: list[str]) -> datetime | None:
    for fmt in formats:
        with suppress(TypeError, ValueError):
            return datetime.strptime(text, fmt)
    return None


@dataclass
class Table:
    element: Element
    seq: int
    kind: str
    data_texts: list[str]
    edits: list[tuple]

    def after(self, label: str) -> str | None:
        values_by_label = dict(
            reversed(list(zip(self.data_texts, [*self.data_texts[1:], None])))
        )
        return values_by_label.get(label) if self.kind == "action" else None


def _extract_cell_texts(
    cells: Iterable[Element], for_export: bool = False, wider: bool = False
) -> list[str | None]:
    escape_pattern = r"\\(?=[<>])" if for_export else r"\\(?=&[lg]t;)"
    texts = [
        re.sub(
            escape_pattern, "", re.sub(r"\s+", " ", "".join(cell.itertext())).strip()
        )
        for cell in cells
    ]
    null_pattern = "|_-nothing-_|- nothing -|—|–" + "|NULL|-" * wider
    return [None if re.fullmatch(null_pattern, text) else text for text in texts]


def iter_tables(
    root: Element, for_export: bool = False, wider: bool = False
) -> Iterator[Table]:
    for seq, element in enumerate(
        (
            table
            for table in find_descendants(root, "table")
            if find_descendants(table, "tr")
        ),
        start=1,
    ):
        table_text = " ".join(
            text or ""
            for text in _extract_cell_texts(
                find_descendants(element, "td", "th"), for_export, wider
            )
        )
        inner_table = (*find_descendants(element, "table"), Element(""))[0]
        kind_matches = {
            "action": all(label in table_text for label in ("User:", "Action Date:")),
            "changes": set(
                _extract_cell_texts(find_descendants(inner_table, "th"))
            ).issuperset(GRID_HEADER),
            "other": True,
        }
        kind = next(name for name, is_match in kind_matches.items() if is_match)
        rows = [
            (
                *_extract_cell_texts(find_descendants(row, "td"), for_export, wider),
                None,
                None,
                None,
            )[:3]
            for row in find_descendants(inner_table, "tr")
        ]
        edits = list(filter(any, rows[1:])) if kind == "changes" else []
        yield Table(
            element,
            seq,
            kind,
            list(
                filter(
                    None,
                    _extract_cell_texts(
                        find_descendants(element, "td"), for_export, wider
                    ),
                )
            ),
            edits,
        )


def iter_dated_tables(
    content: bytes, for_export: bool = False, wider: bool = False
) -> Iterator[tuple[Table, str | None]]:
    dates = [None]
    for table in iter_tables(document(content), for_export, wider):
        resets_date = (
            for_export and table.kind == "action" and "Action Date:" in table.data_texts
        )
        if resets_date or table.after("Action Date:"):
            dates.append(table.after("Action Date:"))
        yield table, dates[-1]


@cache
def page_rows(
    name: str, content: bytes, for_export: bool = False, wider: bool = False
) -> list[tuple]:
    def truncate(value: str | None) -> str | None:
        max_length, prefix_length = (80, 68) if wider else (50, 38)
        return (
            value
            if for_export or len(value or "") <= max_length
            else f"{value[:prefix_length]}…[TRUNCATED]"
        )

    formats = STRICT_DATE_FORMATS[:3] if for_export else STRICT_DATE_FORMATS
    edits = [
        (date, *edit)
        for table, date in iter_dated_tables(content, for_export, wider)
        for edit in table.edits
    ]
    return [
        (
            name,
            name.rpartition(".")[0],
            seq,
            date,
            parse_datetime(date, formats),
            attribute,
            truncate(old),
            truncate(new),
        )
        for seq, (date, attribute, old, new) in enumerate(edits, start=1)
    ]


def build_expected_history(
    changes: Iterable[tuple], lookup: dict[str, tuple], wider: bool = False
) -> list[tuple]:
    """Build the change history from (transaction ID, date text, attribute, original value, new value) rows."""

    def matches(pattern: str, value: str | None) -> bool:
        return bool(re.search(pattern, value or "", re.ASCII | re.IGNORECASE))

    def split_by_type(value: str | None) -> tuple:
        return (
            (float(value) + 0.0, None)
            if matches(r"^-?\d+(\.\d+)?$", value)
            else (None, value)
        )

    edits = set()
    noise_pattern = (
        "^$|-nothing-|leaveValueUnchanged|revertToDefault" + "|recalc" * wider
    )
    for transaction_id, date, attribute, old, new in changes:
        is_noise = all(matches(noise_pattern, value) for value in (old, new))
        is_default = (
            matches("nothing", old)
            and matches(r"^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$", new)
            and not float(new)
        )
        if transaction_id in lookup and not is_noise and not is_default:
            date_key = parse_datetime(date, STRICT_DATE_FORMATS) or date
            edits.add(
                (
                    date_key,
                    attribute,
                    *split_by_type(old),
                    *split_by_type(new),
                    *lookup[transaction_id],
                )
            )
    return [
        (
            (
                date
                if isinstance(date, datetime)
                else parse_datetime(date, OTHER_DATE_FORMATS)
            ),
            *rest,
        )
        for date, *rest in edits
    ]


def extract_change_rows(pages: dict[str, bytes], wider: bool = False) -> list[tuple]:
    rows = (
        row
        for name, content in pages.items()
        for row in page_rows(name, content, False, wider)
    )
    return [(row[1], row[3], *row[5:]) for row in rows]


def _is_page(name: str) -> bool:
    return name.endswith((".htm", ".html"))


class PageResults:
    """Expected results for the page queries. Each public method returns the rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.saved = [
            row for row in read_rows(data_dir, "history_pages") if _is_page(row[0])
        ]
        self.fetches = sorted(
            row for row in read_rows(data_dir, "page_refetches") if _is_page(row[1])
        )
        self.pages = {name: content for name, _, content in self.saved}
        self.lookup = {
            row[0]: row[1:] for row in fetch_sql_rows(data_dir, "quote_key_lookup")
        }

    @cached_property
    def _all_tables(self) -> list[tuple[str, Table, str | None]]:
        return [
            (name, *dated_table)
            for name, content in self.pages.items()
            for dated_table in iter_dated_tables(content)
        ]

    def _tables(self, *kinds: str) -> list[tuple[str, Table, str | None]]:
        return [
            entry for entry in self._all_tables if not kinds or entry[1].kind in kinds
        ]

    def scan_html_pages(self) -> list[tuple]:
        return [
            (
                name,
                len(find_descendants(document(content), "table")),
                len(content) - len(content.decode(errors="ignore").encode()),
            )
            for name, content in self.pages.items()
        ]

    def extract_html_tables(self) -> list[tuple]:
        return [
            (
                name,
                table.seq,
                len(find_descendants(table.element, "tr")),
                table.kind,
                table.after("Action Date:"),
            )
            for name, table, _ in self._tables()
        ]

    def extract_action_dates(self) -> list[tuple]:
        return [
            (name, table.seq, table.after("Action Date:"))
            for name, table, _ in self._tables("action")
        ]

    def detect_change_tables(self) -> list[tuple]:
        return [
            (name, table.seq, len(table.edits))
            for name, table, _ in self._tables("changes")
        ]

    def carry_action_date(self) -> list[tuple]:
        return [
            (name, table.seq, date) for name, table, date in self._tables("changes")
        ]

    def explode_change_rows(self) -> list[tuple]:
        return [
            (name, table.seq, *edit)
            for name, table, _ in self._tables()
            for edit in table.edits
        ]

    def parse_change_history(self) -> list[tuple]:
        return [
            row
            for name, content in self.pages.items()
            for row in page_rows(name, content)
        ]

    def export_page_changes(self) -> list[tuple]:
        return [
            row
            for name, content in self.pages.items()
            for row in page_rows(name, content, True)
        ]

    def write_per_source(self) -> list[tuple]:
        return [
            (name, len(page_rows(name, content, True)))
            for name, content in self.pages.items()
        ]

    def extraction_summary(self) -> list[tuple]:
        total = (None, len(self.pages), len(self.export_page_changes()))
        return [total, *((name, 1, count) for name, count in self.write_per_source())]

    def extract_page_actions(self) -> list[tuple]:
        tables = self._tables()
        action_elements = {
            table.element for _, table, _ in tables if table.kind == "action"
        }
        edit_counts, action = Counter(), (None,)
        for name, table, _ in tables:
            if table.element in action_elements and action_elements.isdisjoint(
                find_descendants(table.element, "table")
            ):
                user = table.after("User:")
                date = table.after("Action Date:")
                action = (
                    name,
                    table.seq,
                    None if user == "Action Date:" else user,
                    date,
                    parse_datetime(date, ALL_DATE_FORMATS),
                )
            if action[0] == name:
                edit_counts[action] += len(table.edits)
        return [(*action, count) for action, count in edit_counts.items()]

    def page_extraction_audit(self) -> list[tuple]:
        rows = []
        for name, _, dropped_bytes in self.scan_html_pages():
            root = document(self.pages[name])
            tables = list(iter_tables(root))
            parsed_grids = {
                find_descendants(table.element, "table")[0]
                for table in tables
                if table.kind == "changes"
            }
            unparsed_count = 0
            for element in set(find_descendants(root, "table")) - parsed_grids:
                header_cells = set(find_descendants(element, "th")) - set(
                    element.iterfind(".//table//th")
                )
                unparsed_count += set(_extract_cell_texts(header_cells)).issuperset(
                    GRID_HEADER
                )
            undated_count = sum(
                parse_datetime(row[3], ALL_DATE_FORMATS) is None
                for row in page_rows(name, self.pages[name])
            )
            rows.append(
                (
                    name,
                    dropped_bytes,
                    unparsed_count,
                    undated_count,
                    any(table.kind == "action" for table in tables),
                )
            )
        return [row for row in rows if row[1:] != (0, 0, 0, True)]

    def change_history(self) -> list[tuple]:
        return build_expected_history(extract_change_rows(self.pages), self.lookup)

    def union_histories(self) -> list[tuple]:
        feed_changes = [
            (row[0], *row[4:])
            for row in fetch_sql_rows(self.data_dir, "clean_cell_text")
        ]
        return build_expected_history(
            extract_change_rows(self.pages) + feed_changes, self.lookup
        )

    def refresh_change_history(self) -> list[tuple]:
        versions = sorted(
            self.saved + [fetch[1:] for fetch in self.fetches], key=lambda page: page[1]
        )
        return build_expected_history(
            extract_change_rows({name: content for name, _, content in versions}),
            self.lookup,
        )

    def _history_known_before(self, cutoff: datetime, wider: bool) -> list[tuple]:
        reports = sorted(
            (ts, name)
            for name, ts in read_rows(self.data_dir, "key_reports")
            if ts < cutoff
        )
        rows = [
            row
            for row in read_rows(self.data_dir, "key_report_rows")
            if reports and row[0] == reports[-1][1]
        ]
        tracked_rows = [
            row
            for row in rows
            if row[2] in (("Sales", "Service") if wider else ("Sales",))
        ]
        lookup = {
            (row[3] or "").strip(): row[4:]
            for row in sorted(tracked_rows, key=lambda row: row[1])
        }
        lookup.pop("", None)
        versions = sorted(
            self.saved + [fetch[1:] for fetch in self.fetches], key=lambda page: page[1]
        )
        pages = {
            name: content for name, saved_at, content in versions if saved_at < cutoff
        }
        return build_expected_history(extract_change_rows(pages, wider), lookup, wider)

    def recurring_audit(
        self, earlier_runs: tuple = (datetime(2024, 6, 4), datetime(2024, 6, 18))
    ) -> list[tuple]:
        cutoffs = [*earlier_runs, datetime.max]
        histories = {
            run: Counter(self._history_known_before(ts, run > 1))
            for run, ts in enumerate(cutoffs, start=1)
        }
        rows = []
        for row in set().union(*histories.values()):
            for row_count, runs in groupby(histories, lambda run: histories[run][row]):
                runs = list(runs)
                if row_count:
                    rows.append(
                        (
                            *row,
                            row_count,
                            runs[0],
                            runs[-1] + 1 if runs[-1] < len(cutoffs) else None,
                        )
                    )
        return rows

    def stream_new_page_changes(self) -> list[tuple]:
        first_seen = {
            (row[0], row[3], *row[5:]): None for row in self.parse_change_history()
        }
        for fetch_id, name, saved_at, content in self.fetches:
            for row in page_rows(name, content):
                first_seen.setdefault((name, row[3], *row[5:]), (fetch_id, saved_at))
        return [(*edit, *fetch) for edit, fetch in first_seen.items() if fetch]

    def lost_page_edits(self) -> list[tuple]:
        versions = sorted(
            self.saved + [fetch[1:] for fetch in self.fetches], key=lambda page: page[1]
        )
        last_seen, latest_by_page = {}, {}
        for name, saved_at, content in versions:
            edits = {(name, row[3], *row[5:]) for row in page_rows(name, content)}
            last_seen |= dict.fromkeys(edits, saved_at)
            latest_by_page[name] = (saved_at, edits)
        return [
            (*edit, ts, latest_by_page[edit[0]][0])
            for edit, ts in last_seen.items()
            if edit not in latest_by_page[edit[0]][1]
        ]

    def pages_to_refetch(self) -> list[tuple]:
        feed_transaction_ids = {
            row[0] for row in read_rows(self.data_dir, "raw_changes")
        }
        page_versions = sorted(
            [*self.saved, *(fetch[1:] for fetch in self.fetches)],
            key=lambda page: page[1],
        )
        latest_pages = {page[0]: page for page in page_versions}.values()
        pages_with_actions = {
            name
            for name, _, html in latest_pages
            for table, _ in iter_dated_tables(html)
            if table.kind == "action"
        }
        capture_times = {
            row[0]: row[1] for row in read_rows(self.data_dir, "snapshot_files")
        }
        statuses_by_quote = defaultdict(list)
        for row in sorted(
            fetch_sql_rows(self.data_dir, "first_non_null"), key=lambda row: row[0]
        ):
            if row[4] is not None:
                statuses_by_quote[row[1:4]].append((capture_times[row[0]], row[4]))

        rows = []
        for transaction_id in self.lookup.keys() - feed_transaction_ids:
            quote_number, _, opportunity, version = quote = self.lookup[transaction_id]
            pages = [
                (name, ts)
                for name, ts, _ in latest_pages
                if name.rpartition(".")[0] == transaction_id
            ]
            saved_at = max(
                (ts for name, ts in pages if name in pages_with_actions), default=None
            )
            if saved_at is None:
                rows.append(
                    (
                        transaction_id,
                        *quote,
                        "no_history" if pages else "never_saved",
                        None,
                    )
                )
                continue
            status_history = statuses_by_quote[quote_number, opportunity, version]
            status_at_save = next(
                (status for ts, status in reversed(status_history) if ts <= saved_at),
                None,
            )
            later_statuses = {status for ts, status in status_history if ts > saved_at}
            if status_at_save not in (
                "Won",
                "Lost",
                "Expired",
                "Superseded",
            ) or later_statuses - {status_at_save}:
                rows.append((transaction_id, *quote, "may_have_changed", saved_at))
        return rows
