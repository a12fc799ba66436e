"""Classify cleaned audit cell values as system noise, zero, numeric or text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that the portal logs when no value was entered.
NOISE_WORDS = ("-nothing-", "leaveValueUnchanged", "revertToDefault")

_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ANY_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def contains_word(value: Column, words: Sequence[str]) -> Column:
    """Check whether the value contains any of `words`, ignoring ASCII case. Null yields false."""
    if not words:
        return F.lit(False)
    return value.isNotNull() & value.rlike("(?i)" + "|".join(map(re.escape, words)))


def is_noise(value: Column, words: Sequence[str] = NOISE_WORDS) -> Column:
    """Check whether the value is null or contains a noise word."""
    return value.isNull() | contains_word(value, words)


def is_zero(value: Column) -> Column:
    """Check whether the value is zero in any decimal notation, such as '+0', '.0' or '0e5'. Null yields false.

    The regex rejects '0d' and '0x0p0', which a cast alone would accept.
    """
    text = F.trim(value)
    return F.when(text.rlike(_ANY_DECIMAL), text.try_cast("double")).eqNullSafe(0.0)


def value_number(value: Column) -> Column:
    """Parse a plain decimal ('007', '-1.50') as a double, or return null. Negative zero is normalized to zero."""
    text = F.trim(value)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double") + 0.0)


def value_text(value: Column, number: Column) -> Column:
    """Return the trimmed value only if `number` is null, so the text and numeric columns are mutually exclusive."""
    return F.when(number.isNull(), F.trim(value))


def value_struct(prefix: str) -> Column:
    """Pack the `<prefix>_num` and `<prefix>_text` columns into a struct for null-safe comparison."""
    return F.struct(
        F.col(f"{prefix}_num").alias("num"), F.col(f"{prefix}_text").alias("text")
    )


def value_columns(value: Column, prefix: str) -> list[Column]:
    """Unpack a value struct into `<prefix>_num` and `<prefix>_text` columns. Inverse of `value_struct`."""
    return [value["num"].alias(f"{prefix}_num"), value["text"].alias(f"{prefix}_text")]


def nan_to_null(number: Column) -> Column:
    """Replace NaN, which spreadsheet tools write for missing numbers, with null."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)
