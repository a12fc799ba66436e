"""Portal-specific configuration: column headers and cleaning rules."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from changetrail.errors import ChangeTrailError
from changetrail.functions.text import MAX_VALUE_LENGTH, PLACEHOLDERS, TRUNCATION_MARKER
from changetrail.functions.values import NOISE_WORDS
from changetrail.schemas import LINE_HEADERS, QUOTE_KEY

# The classification of the quotes whose history is tracked.
SALES = "Sales"

# Column names generated by the snapshot jobs.
_RESERVED_COLUMNS = frozenset(
    "site file_name row_seq part_number member status other_cells snapshot_id snapshot_no parts parts_text held_in "
    "following from_no until_no stay_length stays old new has_status in_old in_new status_changed ts1 ts2 "
    "change_type details old_status new_status is_new parts_digest digests_differ correction".split()
)


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Append underscores to `name` until it is not in `existing_names`, ignoring case as Spark does."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Cleaning:
    """Change history cleaning rules: tracked classifications, placeholders, noise words and maximum value length.

    Incremental jobs persist these settings and reprocess all stored data when they change.
    """

    classifications: Sequence[str] = (SALES,)
    placeholders: Sequence[str] = PLACEHOLDERS
    noise_words: Sequence[str] = NOISE_WORDS
    cut_length: int = MAX_VALUE_LENGTH

    def __post_init__(self) -> None:
        if self.cut_length < len(TRUNCATION_MARKER):
            raise ChangeTrailError(
                f"The cut length must leave room for {TRUNCATION_MARKER!r}"
            )

    @property
    def key_rules(self) -> dict:
        """Settings that affect the lookup, as JSON values normalized so that equivalent configs compare equal."""
        return {"classifications": sorted(set(self.classifications))}

    @property
    def cell_rules(self) -> dict:
        """Settings that affect cleaned edits, normalized like `key_rules`."""
        text_rules = {
            "placeholders": sorted(set(self.placeholders)),
            "noise_words": sorted(set(self.noise_words)),
        }
        return {**text_rules, "cut_length": self.cut_length}

    @property
    def rules(self) -> dict:
        """The combined key and cell rules, sufficient to reconstruct this config."""
        return self.key_rules | self.cell_rules


@dataclass(frozen=True)
class Headers:
    """Workbook headers for an entity's key, member and status columns."""

    key_headers: Sequence[str] = tuple(LINE_HEADERS[name] for name in QUOTE_KEY)
    member_header: str = LINE_HEADERS["part_number"]
    status_header: str = LINE_HEADERS["status"]

    def __post_init__(self) -> None:
        if not self.key_headers:
            raise ChangeTrailError("At least one key header is needed")

    @property
    def required(self) -> list[str]:
        """The headers a workbook must have to be compared."""
        return [*self.key_headers, self.member_header]

    @property
    def key(self) -> dict[str, str]:
        """Mapping of key column names to headers. Known headers use their standard name; others use snake case."""
        standard_names = {header: name for name, header in LINE_HEADERS.items()}
        columns = {}
        for header in self.key_headers:
            name = (
                standard_names.get(header)
                or re.sub(r"\W+", "_", header.lower()).strip("_")
                or "key"
            )
            columns[make_unique_name(name, [*_RESERVED_COLUMNS, *columns])] = header
        return columns

    @property
    def member_column(self) -> str:
        """The name of the member column in the changelog."""
        return (
            "part_number"
            if self.member_header == LINE_HEADERS["part_number"]
            else "member"
        )
