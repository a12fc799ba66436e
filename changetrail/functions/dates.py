"""Action date parsing and arithmetic on timezone-naive timestamps.

Date strings are matched against a fixed list of formats, rewritten as year-month-day and cast. Unlike
`try_to_timestamp`, this bypasses the session time zone, where a wall-clock time can fall into a
daylight-saving gap, and avoids raising an exception for every format that does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"((?!0000)\d{4})"
_DASHED_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_SLASHED_DATE = rf"(\d\d?)/(\d\d?)/{_YEAR}"
_NAMED_MONTH_DATE = rf"(?i:{'|'.join(MONTH_NAMES)}) (\d\d?), {_YEAR}"
_TIME = r"\d\d?:\d\d?(?::\d\d?)?"
_TIME_WITH_SECONDS = r"\d\d?:\d\d?:\d\d?"
_TWELVE_HOUR_TIME = r"((?:0?[1-9]|1[0-2]):\d\d?(?::\d\d?)?) (?i:AM|PM)"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _try_cast_timestamp(year_first_text: Column) -> Column:
    return year_first_text.try_cast("timestamp_ntz")


def _parse_slashed_date(text: Column) -> Column:
    return _try_cast_timestamp(F.regexp_replace(text, _SLASHED_DATE, "$3-$1-$2"))


def _parse_12_hour_timestamp(text: Column) -> Column:
    year_first_text = F.regexp_replace(
        text, f"{_SLASHED_DATE} {_TWELVE_HOUR_TIME}", "$3-$1-$2 $4"
    )
    am_timestamp = _try_cast_timestamp(
        F.replace(year_first_text, F.lit(" 12:"), F.lit(" 0:"))
    )
    return am_timestamp + F.make_dt_interval(
        hours=F.when(text.rlike("(?i)PM"), 12).otherwise(0)
    )


def _parse_named_month_date(text: Column) -> Column:
    day, year = (F.regexp_extract(text, _NAMED_MONTH_DATE, group) for group in (1, 2))
    return _try_cast_timestamp(
        F.concat_ws("-", year, month_number(text).cast("string"), day)
    )


def month_number(name: Column) -> Column:
    """Return the month (1-12) if the string starts with an English month abbreviation, otherwise 0."""
    return F.array_position(F.lit(list(MONTH_NAMES)), F.lower(F.substring(name, 1, 3)))


def strict_timestamp(text: Column, slashed_needs_seconds: bool = False) -> Column:
    """Parse the portal's 24-hour formats, 'Y-M-D h:m[:s]' and 'M/D/Y h:m[:s]'. Other input yields null."""
    slashed_time_pattern = _TIME_WITH_SECONDS if slashed_needs_seconds else _TIME
    return F.when(
        _matches(text, f"{_DASHED_DATE} {_TIME}"), _try_cast_timestamp(text)
    ).when(
        _matches(text, f"{_SLASHED_DATE} {slashed_time_pattern}"),
        _parse_slashed_date(text),
    )


def parse_fallback_timestamp(text: Column) -> Column:
    """Parse the fallback formats: 'Y-M-DTh:m:s', 'M/D/Y h:m[:s] AM', 'Y-M-D', 'M/D/Y' and 'Jan D, Y'."""
    return (
        F.when(
            _matches(text, f"{_DASHED_DATE}(?:T{_TIME_WITH_SECONDS})?"),
            _try_cast_timestamp(text),
        )
        .when(_matches(text, _SLASHED_DATE), _parse_slashed_date(text))
        .when(
            _matches(text, f"{_SLASHED_DATE} {_TWELVE_HOUR_TIME}"),
            _parse_12_hour_timestamp(text),
        )
        .when(_matches(text, _NAMED_MONTH_DATE), _parse_named_month_date(text))
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse any supported format, returning null for invalid dates and unrecognized input."""
    return F.coalesce(strict_timestamp(text), parse_fallback_timestamp(text))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def week_of(time: Column) -> Column:
    """Truncate a timestamp to the first day of its week (Monday)."""
    return F.trunc(time.cast("date"), "week")


def format_date_stamp(time: Column) -> Column:
    """Format a timestamp as a sortable yyyyMMdd string."""
    return F.substring(second_stamp(time), 1, 8)


def second_stamp(time: Column) -> Column:
    """Format a timestamp as a sortable yyyyMMdd_HHmmss string."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")
