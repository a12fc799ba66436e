"""Generators for small test tables with many edge cases. All data is synthetic, including the corrupt content."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from changetrail.schemas import KEY_HEADERS
from tests.support import builders
from tests.support.builders import (
    FULL_HEADER,
    GRID_HEADER,
    make_action_table,
    make_grid,
    html_row,
    wrap_in_table,
)

START = datetime(2024, 2, 26, 6)
NAN, INF = float("nan"), float("inf")

QUOTES = ["Q1", "Q2", "Q3", "Q4", "Q5", "Q6", "Q7", "q1", " Q1", "", None]
OPPORTUNITIES = [
    "O1",
    "O2",
    "O3",
    "O4",
    "O5",
    "O6",
    "O7",
    "O8",
    "O9",
    "Q1",
    "",
    None,
    None,
]
VERSIONS = [1, 1, 2, 3, 10, -1, None]
PARTS = [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "a",
    "9",
    "10",
    "X, Y",
    "NaN",
    "\uffee",
    "📦",
]
MISSING_PART_VALUES = [None, "", "\u00a0", "nan", " nan\n"]
SET_TEXTS = [
    "{A, B}",
    "{B,A, ,A}",
    "\u00a0{C\t}\n",
    "{}",
    "{",
    "A, B",
    "{A, {B}}",
    "{nan}",
    "{📦,\uffee}",
    " ",
    None,
]
STATUS_VALUES = [
    "Draft",
    "Draft",
    "draft",
    "Approved",
    "Sent",
    "Sent",
    "Sent ",
    "Won",
    "Lost",
    "Expired",
    "",
    None,
]
OWNERS = ["ann", "bo", "Ann", "", ' "a", b\\\r\n', None]
IDS = ["1", "2", "3", "4", "5", "6", "7", "007", "8", "9", "10", "a.b"]
USERS = ["ann", "bo", " bo", "robot", "—", None]
ATTRIBUTES = [
    "Status",
    "Status",
    "Status",
    " Status\n",
    "status",
    "Price",
    "Price",
    "Price",
    "Net  Total",
    "–",
    None,
]
NUMBERS = ["7", "007", "7.0", "8", "8", "9", "6.5", "-1.50", "0", "-0.0", "700"]
EDGE_CASE_VALUES = [
    *(
        "+0",
        ".0",
        "0.",
        "0e5",
        "1e-400",
        "0d",
        "0x0p0",
        "+5",
        "1e3",
        "1,000",
        "٠",
        "NaN",
        "Infinity",
        "7\u200b",
    ),
    *(
        "-nothing-",
        "- nothing -",
        "-\u2003 nothing\t-",
        "_-nothing-_",
        "Nothing special",
        "NOTHİNG",
        "—",
        "",
        None,
    ),
    *(
        "REVERTTODEFAULT",
        "xleaveValueUnchanged",
        "x" * 45 + "revertToDefault",
        "📦" * 50,
        "📦" * 51,
        "9" * 51,
    ),
    *(
        "\\&lt;p\\&gt;",
        "\\\\&lt;",
        "\\<p\\>",
        "a\x1cb\x85",
        'say "hi", C:\\new',
        "User: Action Date:",
    ),
]
DATE_FORMATS = [
    *["%Y-%m-%d %H:%M:%S"] * 6,
    *(
        "%Y-%-m-%-d %-H:%-M",
        "%m/%d/%Y %H:%M:%S",
        "%-m/%-d/%Y %H:%M",
        "%m/%d/%Y %I:%M %p",
        "%m/%d/%Y %-I:%M:%S %P",
    ),
    *(
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%b %-d, %Y",
        " %Y-%m-%d\u00a0 %H:%M\n",
    ),
    *("%d.%m.%Y", "%m/%d/%y %H:%M"),
]
EDGE_CASE_DATES = [
    *(
        "2024-02-30 10:00",
        "2024-03-01 24:00",
        "2024-03-01 10:00:60",
        "0000-01-01 00:00",
        "3/1/2024 0:30 AM",
    ),
    *(
        "3/1/2024 13:30 PM",
        "2024-03-01T10:00",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30",
        "0001-01-01 00:00",
    ),
    *(
        "9999-12-31 23:59:59",
        "1582-10-10",
        "2024-04-01 00:00:00",
        "pending",
        "pending 2",
        "",
        None,
    ),
]


def _random_timestamp(rng: Random) -> datetime:
    """Sample from a small set of timestamps so that ties, exact intervals and capture-time matches are common."""
    return START + timedelta(
        weeks=rng.randint(-1, 11), minutes=rng.choice([0, 0, 30, 60, 91, 360, 1080])
    )


def _random_date_text(rng: Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.1
        else timestamp.strftime(rng.choice(DATE_FORMATS))
    )


def _random_edit(rng: Random) -> list[str | None]:
    attribute = rng.choice(ATTRIBUTES)
    typical_values = STATUS_VALUES if "Status" in (attribute or "") else NUMBERS
    return [
        attribute,
        *(
            rng.choice(typical_values if rng.random() < 0.7 else EDGE_CASE_VALUES)
            for _ in range(2)
        ),
    ]


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_exports(rng: Random) -> list[tuple]:
    missing_columns = {2: "Part Number", 4: "Status", 5: "Owner", 8: "Discount %"}
    rows = []
    for week in range(12):
        snapshot_time = START + timedelta(weeks=week)
        captured_at = snapshot_time - timedelta(weeks={6: 1, 9: 3}.get(week, 0))
        header = [
            name
            for name in rng.sample(FULL_HEADER, len(FULL_HEADER))
            if name != missing_columns.get(week)
        ]
        arrived_at = snapshot_time + timedelta(weeks=rng.choice([0, 0, 1, 5]))
        rows.append(
            (
                f"{snapshot_time:%Y%m%d_%H%M%S}",
                captured_at,
                arrived_at,
                [*header, None, "part number"],
            )
        )
    return rows


def _generate_lines(
    rng: Random, snapshot_ids: list[str], keys: list[tuple]
) -> list[tuple]:
    rows = []
    for key in keys:
        parts = set(rng.sample(PARTS, rng.choice([0, 1, 3, 9, 11])))
        status, owner = "Draft", rng.choice(OWNERS)
        for snapshot_id in snapshot_ids[rng.randrange(7) :]:
            event = rng.random()
            if event < 0.25 and parts:
                parts = parts - {rng.choice(sorted(parts))} | {rng.choice(PARTS)}
            elif event < 0.3:
                parts = parts ^ set(rng.sample(PARTS, 2))
            elif event < 0.35:
                key = (key[0], rng.choice(OPPORTUNITIES), key[2])
            elif event < 0.55:
                status = rng.choice(STATUS_VALUES)
            elif event < 0.62:
                continue
            for part in [
                *sorted(parts),
                rng.choice(
                    [*MISSING_PART_VALUES, *(f"\u3000{p} " for p in sorted(parts)[:1])]
                ),
            ]:
                cells = [status, owner, "Acme", 2, 10.25, 5.0, None]
                if rng.random() < 0.15:
                    edge_case_numbers = [
                        rng.choice([None, NAN, INF, -0.0, 0.0, -3.5]) for _ in range(2)
                    ]
                    cells = [
                        rng.choice(STATUS_VALUES),
                        *rng.choices(OWNERS, k=2),
                        rng.choice([None, 0, -2]),
                    ]
                    cells += [*edge_case_numbers, rng.choice(EDGE_CASE_VALUES)]
                rows.append((snapshot_id, *key, part, *cells))
    rows += [(snapshot_id, "idle", None, 1, "A") for snapshot_id in snapshot_ids]
    for copy_index, size in enumerate([4, 4, 7, 10, 13, 13, 14]):
        rows += [
            (snapshot_ids[-2], f"copy {copy_index}", None, rng.choice(VERSIONS), part)
            for part in PARTS[:size]
        ]
    rng.shuffle(rows)
    return _add_duplicates(
        rng,
        [
            (snapshot_id, 3 * i - 50, *rest)
            for i, (snapshot_id, *rest) in enumerate(rows)
        ],
    )


def _generate_part_list_row(rng: Random, keys: list[tuple]) -> tuple:
    month = rng.choice(["m1", "m10", "m2", ""])
    return month, *rng.choice(keys), rng.choice(SET_TEXTS), rng.choice(STATUS_VALUES)


def _generate_key_row(rng: Random, keys: list[tuple]) -> tuple:
    quote, opportunity, version = rng.choice(keys)
    classification = rng.choice(["Sales"] * 6 + ["sales", "Sales ", "Service", None])
    transaction_id = rng.choice([*IDS, *IDS, " 1\u00a0", "", " ", None, "unfetched"])
    return (
        classification,
        transaction_id,
        quote,
        rng.choice(OWNERS),
        opportunity,
        version,
    )


def _generate_feed(rng: Random) -> list[tuple]:
    rows = []
    for transaction_id in [*IDS[:8], *IDS[:3] * 4, " 1", "", "orphan"]:
        for save_seq in range(rng.randint(1, 25)):
            action_time = _random_timestamp(rng)
            user = rng.choice(USERS)
            edits = [_random_edit(rng) for _ in range(rng.randint(1, 4))]
            attribute, old, new = edits[0]
            for edit in edits + rng.choice(
                [[], [], [[attribute, old, new]], [[attribute, new, old]]]
            ):
                received_at = action_time + timedelta(
                    hours=rng.choice([-1, 0, 24, 900]), microseconds=rng.randrange(2)
                )
                rows.append(
                    (
                        transaction_id,
                        save_seq,
                        user,
                        _random_date_text(rng, action_time),
                        *edit,
                        received_at,
                    )
                )
    rng.shuffle(rows)
    return _add_duplicates(
        rng,
        [
            (transaction_id, 2 * i - 99, *rest)
            for i, (transaction_id, *rest) in enumerate(rows)
        ],
    )


def _generate_save_html(rng: Random) -> str:
    date = _random_date_text(rng, _random_timestamp(rng)) or ""
    rows = [
        [
            cell or ""
            for cell in [*_random_edit(rng), "extra"][: rng.choice([0, 1, 3, 3, 3, 4])]
        ]
        for _ in range(3)
    ]
    edge_case_actions = [
        "",
        wrap_in_table(make_action_table(date)),
        make_action_table(date, user=""),
        f"<table>{html_row(['User:', 'bo', 'Action Date:'])}</table>",
        f"<table>{html_row(['User:', 'bo', 'Action Date:', ' ', 'Action:'])}</table>",
        f"<table>{html_row(['User:', 'Action', 'Date:', date])}</table>",
        f"<table>{html_row(['User:', 'Action Date:'], 'th')}{html_row(['bo', date])}</table>",
    ]
    edge_case_changes = [
        make_grid(*rows),
        wrap_in_table(wrap_in_table(make_grid(*rows))),
        wrap_in_table(make_grid(*rows) + make_grid(*rows)),
        wrap_in_table(make_grid(*rows, header=GRID_HEADER[::-1]))
        .upper()
        .replace("VALUE", "Value"),
        wrap_in_table(make_grid(*rows, header=GRID_HEADER[::-1])).replace(
            "<td>", "<TD title='a > b'><b>"
        ),
        wrap_in_table(make_grid(*rows)).replace("</td>", "", 2),
        wrap_in_table("<table></table>" + make_grid(*rows)),
        f"<!-- {wrap_in_table(make_grid(*rows))} --><script>{wrap_in_table(make_grid(*rows))}</script>",
        f"<div>{wrap_in_table(make_grid(*rows))[:-30]}</div>",
    ]
    action = (
        make_action_table(date) if rng.random() < 0.6 else rng.choice(edge_case_actions)
    )
    return action + (
        wrap_in_table(make_grid(*rows))
        if rng.random() < 0.6
        else rng.choice(edge_case_changes)
    )


def _generate_pages(rng: Random) -> tuple[list[tuple], list[tuple]]:
    names = [f"{id}.htm" for id in IDS] + [
        "1.html",
        "_2.htm",
        "3.HTM",
        "4.htm.tmp",
        "5.old.html",
        ".htm",
        "x",
    ]
    saves_by_page = {
        name: [_generate_save_html(rng) for _ in range(12)]
        for name in [*names, "unfetched.html"]
    }

    def generate_page_version(name: str) -> tuple:
        content = "".join(saves_by_page[name][: rng.choice([0, 3, 6, 9, 12])]).encode()
        content = content.replace(b"Pri", b"Pr\xff\xe2\x80i", rng.randrange(2))
        truncate_at = rng.choice([None, None, None, len(content) * 2 // 3])
        return name, START + timedelta(rng.randrange(3)), content[:truncate_at]

    fetches = [
        (7 * i - 20, *generate_page_version(rng.choice(list(saves_by_page))))
        for i in range(40)
    ]
    return [generate_page_version(name) for name in names], _add_duplicates(
        rng, fetches
    )


def _generate_sheet(rng: Random, headers: list[str], rows: list[tuple]) -> list[list]:
    """Return a header and rows with shuffled columns and an occasional missing, blank or duplicate column name."""
    column_order = rng.sample(range(len(headers)), len(headers))
    header = [headers[i] for i in column_order]
    if rng.random() < 0.3:
        header[-1] = rng.choice([None, "", header[0], header[-1].lower()])
    data_rows = [
        [row[i] for i in column_order] + rng.choice([[], [], ["surplus"]])
        for row in rows
    ]
    return [header, *data_rows[:2], [], [None, ""], *data_rows[2:]]


def _generate_site_files(
    rng: Random, keys: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    def generate_workbook(headers: list[str], rows: list[tuple]) -> bytes:
        content = builders.make_workbook(*_generate_sheet(rng, headers, rows))
        return content if rng.random() < 0.85 else content[: rng.choice([0, 200])]

    def generate_key_rows() -> list[tuple]:
        return [
            _generate_key_row(rng, keys) for _ in range(rng.choice([0, 12, 12, 12]))
        ]

    def generate_csv() -> bytes:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows(
            _generate_sheet(rng, list(KEY_HEADERS.values()), generate_key_rows())
        )
        return rng.choice([b"", b"\xef\xbb\xbf"]) + buffer.getvalue().encode().replace(
            b"Sal", b"Sa\xffl", 1
        )

    column_values = [
        QUOTES[:2],
        [None, "O1"],
        [1, "1", 1.0, "01", 1.5, " 1", None],
        [*PARTS[:4], *MISSING_PART_VALUES, 123.0],
        STATUS_VALUES,
    ]
    archived, downloaded = [], []
    for site in ["north", "007", "süd/west %41", ""]:
        for name in [
            "a.xlsx",
            "b.xlsx",
            "c.xlsx",
            "d.xlsx",
            "e.xlsx",
            "~$e.xlsx",
            "f.XLSX",
            "f.xlsx.bak",
        ]:
            rows = [
                (*map(rng.choice, column_values), rng.choice(PARTS), 2.5)
                for _ in range(rng.choice([0, 9, 9]))
            ]
            archived.append(
                (
                    site,
                    name,
                    _random_timestamp(rng),
                    generate_workbook([*FULL_HEADER[:5], "a.`b`", "Parts"], rows),
                )
            )
        for name in [
            "keys.xlsx",
            "keys (1).xlsx",
            "keys (10).xlsx",
            "keys (9).xlsx",
            "keys.xlsx.partial",
        ]:
            created_at = datetime(
                2024, 3, 10, 2, 30, rng.randrange(3), rng.randrange(2)
            )
            downloaded.append(
                (
                    site,
                    name,
                    created_at,
                    generate_workbook(list(KEY_HEADERS.values()), generate_key_rows()),
                )
            )
        members = {
            "a.csv": generate_csv(),
            "deep/er/b.csv": generate_csv(),
            "c.CSV": generate_csv(),
            "empty.csv": b"",
        }
        downloaded.append(
            (site, "export.zip", _random_timestamp(rng), builders.make_zip(members))
        )
        downloaded.append(
            (site, "cut.zip", _random_timestamp(rng), builders.make_zip(members)[:-40])
        )
    return archived, downloaded


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    keys = [
        (rng.choice(QUOTES), rng.choice(OPPORTUNITIES), rng.choice(VERSIONS))
        for _ in range(30)
    ]
    exports = _generate_exports(rng)
    snapshot_ids = [row[0] for week, row in enumerate(exports) if week != 3] + [
        "unlisted"
    ]
    reports = [
        ("b", START),
        ("r (9)", START + timedelta(1)),
        ("r (10)", START + timedelta(1)),
        ("a", START),
    ]
    report_names = ["b", "r (9)", "r (10)", "unlisted"]
    history_pages, page_refetches = _generate_pages(rng)
    archive_files, download_files = _generate_site_files(rng, keys[:4])
    return {
        "snapshot_files": exports,
        "snapshot_lines": _generate_lines(rng, snapshot_ids, keys),
        "part_lists": [
            (-i, *_generate_part_list_row(rng, keys[:8])) for i in range(50)
        ],
        "key_reports": reports,
        "key_report_rows": _add_duplicates(
            rng,
            [
                (name, i - 5, *_generate_key_row(rng, keys[:8]))
                for name in report_names
                for i in range(45)
            ],
        ),
        "history_pages": history_pages,
        "page_refetches": page_refetches,
        "raw_changes": _generate_feed(rng),
        "archive_files": archive_files,
        "download_files": download_files,
    }
