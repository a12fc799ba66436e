"""String cleaning functions for audit cells, identifiers and file names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_PADDING = rf"\A{_WHITE_SPACE}+|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"

# Placeholders that the portal displays for a missing value.
PLACEHOLDERS = ("_-nothing-_", "- nothing -", "—", "–")

# Markup tokens that the portal escapes with a backslash.
ESCAPED_ENTITIES = ("&lt;", "&gt;")
ESCAPED_BRACKETS = ("<", ">")

# Maximum value length in the change history, and the suffix for truncated values.
MAX_VALUE_LENGTH = 50
TRUNCATION_MARKER = "…[TRUNCATED]"


def trim_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike Spark's `trim`, which strips only spaces.

    Nearly all strings start and end with visible ASCII, so they take a fast path that skips the regex.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, _PADDING, ""))


def collapse_whitespace(text: Column) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{_WHITE_SPACE}+", " "))


def unescape_markup(text: Column, escaped: Sequence[str] = ESCAPED_ENTITIES) -> Column:
    """Remove one backslash directly before each of the `escaped` tokens."""
    for token in escaped:
        text = F.replace(text, F.lit("\\" + token), F.lit(token))
    return text


def nullify_placeholders(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace empty strings and exact placeholder matches with null."""
    return F.when(~text.isin("", *placeholders), text)


def shorten(
    text: Column, max_length: int = MAX_VALUE_LENGTH, marker: str = TRUNCATION_MARKER
) -> Column:
    """Truncate strings longer than `max_length` code points to that length, including the `marker` suffix."""
    truncated = F.concat(F.substring(text, 1, max_length - len(marker)), F.lit(marker))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def clean_identifier(identifier: Column) -> Column:
    """Trim an identifier, returning null if it is blank. The result is a string, so '007' differs from '7'."""
    return F.nullif(trim_white_space(identifier.cast("string")), F.lit(""))


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def missing_names(names: Column, required: Sequence[str]) -> Column:
    """Return the `required` names missing from the `names` array, preserving order. A null array yields null."""
    return F.array_except(F.lit(list(required)), names)


def has_names(names: Column, required: Sequence[str]) -> Column:
    """Check whether the `names` array contains all `required` names. A null array yields false."""
    return F.array_size(missing_names(names, required)).eqNullSafe(0)


def quoted(name: str) -> str:
    """Quote a column name with backticks, since user-supplied headers may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))
