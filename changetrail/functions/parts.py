"""Column functions for part numbers and part sets serialized as '{A, B}'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changetrail.functions.text import nullify_placeholders, trim_white_space

# Placeholder that spreadsheet tools write for an empty part cell.
MISSING_PART = "nan"


def clean_part_number(part: Column) -> Column:
    """Return the trimmed part number, or null if it is missing."""
    return nullify_placeholders(trim_white_space(part.cast("string")), [MISSING_PART])


def format_part_set(parts: Column) -> Column:
    """Format an array of parts as '{A, B}', or '{}' if it is empty."""
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def parse_part_list(text: Column) -> Column:
    """Parse a serialized part set into an array, keeping duplicates. A string without braces is a single part."""
    text = trim_white_space(text)
    raw_parts = F.when(
        text.startswith("{") & text.endswith("}"),
        F.split(text.substr(F.lit(2), F.length(text) - 2), ","),
    ).otherwise(F.array(text))
    return F.filter(F.transform(raw_parts, trim_white_space), lambda part: part != "")


def parse_part_set(text: Column) -> Column:
    """Parse a serialized part set into distinct parts sorted by code point. Missing input yields an empty array."""
    return F.sort_array(F.array_distinct(parse_part_list(text)))
