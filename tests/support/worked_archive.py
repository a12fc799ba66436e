"""A small sample archive and its manually computed expected changelog.

Snapshot 3 lacks the part column and is skipped, Q2 is missing from snapshot 4, snapshot 5 lacks the status
column, and snapshot 6 has a header only. Every opportunity number is null.
"""

from tests.support.builders import make_export_row, snapshot_lines

EXPORTS = [
    make_export_row(1),
    make_export_row(2),
    make_export_row(3, without="Part Number"),
    make_export_row(4),
    make_export_row(5, without="Status"),
    make_export_row(6),
]

LINES = snapshot_lines(
    (1, "Q1", "A", None),
    (1, "Q1", "B", "Draft"),
    (1, "Q1", "B", "Sent"),
    (1, "Q2", "X", "Open"),
    (2, "Q1", "BC", "Sent"),
    (2, "Q2", "X", "Open"),
    (3, "Q1", "", "Lost"),
    (4, "Q1", "BC", "Sent"),
    (5, "Q1", "C", None),
    (5, "Q2", "X", None),
)

CHANGELOG = [
    ("s1", "s2", "Q1", None, 1, "Added", "C", None, "Draft", "Sent"),
    ("s1", "s2", "Q1", None, 1, "Removed", "A", None, "Draft", "Sent"),
    (
        "s1",
        "s2",
        "Q1",
        None,
        1,
        "Status Changed",
        None,
        "Status Changed",
        "Draft",
        "Sent",
    ),
    ("s2", "s4", "Q2", None, 1, "Removed", "X", None, "Open", None),
    ("s2", "s4", "Q2", None, 1, "Status Changed", None, "Status Changed", "Open", None),
    ("s4", "s5", "Q1", None, 1, "Removed", "B", None, "Sent", None),
    ("s4", "s5", "Q2", None, 1, "Added", "X", None, None, None),
    ("s5", "s6", "Q1", None, 1, "Removed", "C", None, None, None),
    ("s5", "s6", "Q2", None, 1, "Removed", "X", None, None, None),
]
