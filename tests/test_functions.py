"""Example-based tests for the column functions."""

from __future__ import annotations

import random
import struct
import sys
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from changetrail.functions import dates, parts, text, values
from changetrail.operators.history_layouts import short_decimal, shortest_decimal
from tests.support.builders import make_df
from tests.support.compare import collect_rows

ALL_WHITESPACE = "".join(
    chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
)
ZERO_WIDTH = "\u200b\u180e\ufeff"


def assert_maps(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    cases: Mapping,
    data_type: str = "string",
):
    input_df = make_df(spark, f"given {data_type}", [(value,) for value in cases])
    assert (
        dict(
            collect_rows(
                input_df.select("given", column_fn(F.col("given")).alias("result"))
            )
        )
        == cases
    )


def test_collapses_all_unicode_whitespace(spark):
    cases = {
        "  a \t\n b ": "a b",
        f"a{ALL_WHITESPACE}b": "a b",
        ALL_WHITESPACE: "",
        None: None,
    }
    assert_maps(spark, text.collapse_whitespace, cases | {ZERO_WIDTH: ZERO_WIDTH})


def test_trim_preserves_inner_whitespace(spark):
    padded = {
        template.format(space): "a  b"
        for space in ALL_WHITESPACE
        for template in ("{0}a  b", "a  b{0}{0}")
    }
    unchanged = {
        value: value
        for value in ["", "~", "~a~", "é", ZERO_WIDTH, "a" + " " * 100_000 + "é", None]
    }
    assert_maps(spark, text.trim_white_space, padded | unchanged | {ALL_WHITESPACE: ""})


def test_unescape_markup_applies_only_selected_escape_set(spark):
    entities, brackets = r"\&lt;p\&gt;", r"\<p\>"
    assert_maps(
        spark,
        text.unescape_markup,
        {entities: "&lt;p&gt;", brackets: brackets, r"\\&lt;": r"\&lt;"},
    )
    assert_maps(
        spark,
        lambda c: text.unescape_markup(c, text.ESCAPED_BRACKETS),
        {entities: entities, brackets: "<p>"},
    )


def test_only_exact_placeholders_become_null(spark):
    unchanged = {value: value for value in ["-nothing-", "-", "- Nothing -"]}
    assert_maps(
        spark,
        text.nullify_placeholders,
        dict.fromkeys(["_-nothing-_", "- nothing -", "—", "–", ""]) | unchanged,
    )


def test_values_are_truncated_by_code_point(spark):
    cases = {"📦" * 50: "📦" * 50, "📦" * 51: "📦" * 38 + "…[TRUNCATED]", None: None}
    assert_maps(spark, text.shorten, cases)


def test_cleaned_identifiers_remain_strings(spark):
    assert_maps(
        spark, text.clean_identifier, {"\u00a0007 ": "007", " ": None, None: None}
    )


def test_file_stem_strips_only_last_extension(spark):
    assert_maps(
        spark,
        text.file_stem,
        {"123.htm": "123", "a b.x.html": "a b.x", "plain": "plain"},
    )


def test_is_noise_matches_nulls_and_noise_words(spark):
    noise = dict.fromkeys(
        [None, "x-NOTHING-y", "LEAVEVALUEUNCHANGED", "revertToDefault"], True
    )
    assert_maps(
        spark,
        values.is_noise,
        noise | dict.fromkeys(["nothing", "0", "", "-nothİng-"], False),
    )


def test_noise_words_are_matched_literally(spark):
    assert_maps(
        spark,
        lambda c: values.is_noise(c, ["(n.a.)"]),
        {"(N.A.)": True, "nxax": False, "-nothing-": False},
    )
    assert_maps(
        spark, lambda c: values.is_noise(c, []), {"-nothing-": False, None: True}
    )


def test_is_zero_accepts_multiple_numeric_formats(spark):
    zeros = dict.fromkeys(
        ["0", " 0.00 ", "-0", "+0", ".0", "0.", "0e5", "1e-400"], True
    )
    non_zeros = dict.fromkeys(
        [None, "", ".", "0d", "0x0p0", "$0.00", "0,00", "nan", "0.01", "٠"], False
    )
    assert_maps(spark, values.is_zero, zeros | non_zeros)


def test_only_plain_decimals_parse_as_numbers(spark):
    unparsed = dict.fromkeys(["+5", ".5", "5.", "1e3", "1,000", "NaN", None])
    assert_maps(
        spark, values.value_number, {"007": 7.0, "-1.50": -1.5, " 3 ": 3.0} | unparsed
    )
    assert_maps(spark, lambda c: values.value_number(c).cast("string"), {"-0.0": "0.0"})


def test_strict_timestamp_parsing(spark):
    date_strings = ["2024-01-05 09:03:07", "2024-1-5 9:3:7", "01/05/2024 09:03:07"]
    unparsed = [
        "01/05/2024 3:04 PM",
        "1/5/24 9:03",
        "2024-02-30 10:00",
        "2024-01-05 24:00",
        "2024-01-05",
        "x",
        None,
    ]
    cases = dict.fromkeys(date_strings, datetime(2024, 1, 5, 9, 3, 7)) | {
        "1/5/2024 9:03": datetime(2024, 1, 5, 9, 3)
    }
    assert_maps(spark, dates.strict_timestamp, cases | dict.fromkeys(unparsed))
    assert_maps(
        spark,
        lambda c: dates.strict_timestamp(c, slashed_needs_seconds=True),
        {"1/5/2024 9:03": None},
    )


def test_lenient_timestamp_parsing(spark):
    cases = {
        "01/05/2024 3:04 PM": datetime(2024, 1, 5, 15, 4),
        "1/5/2024 12:12:12 am": datetime(2024, 1, 5, 0, 12, 12),
        "1/5/2024 12:00 PM": datetime(2024, 1, 5, 12),
        "2024-01-05T09:03:07": datetime(2024, 1, 5, 9, 3, 7),
        "FEB 29, 2024": datetime(2024, 2, 29),
    }
    unparsed = [
        "Feb 29, 2023",
        "January 5, 2024",
        "1/5/2024 0:30 AM",
        "2024-01-05T09:03",
        "0000-01-01",
        "pending",
    ]
    assert_maps(spark, dates.lenient_timestamp, cases | dict.fromkeys(unparsed))


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    gap_ts = datetime(2024, 3, 10, 2, 30)
    assert_maps(
        spark,
        dates.lenient_timestamp,
        {"2024-03-10 02:30": gap_ts, "3/10/2024 2:30 AM": gap_ts},
    )
    assert_maps(
        spark,
        dates.second_stamp,
        {gap_ts.replace(microsecond=999_999): "20240310_023000"},
        "timestamp_ntz",
    )
    assert_maps(spark, dates.week_of, {gap_ts: date(2024, 3, 4)}, "timestamp_ntz")


def test_missing_part_numbers_become_null(spark):
    assert_maps(
        spark,
        parts.clean_part_number,
        {" P1 ": "P1", "NaN": "NaN", " nan": None, " ": None, None: None},
    )


def test_parses_and_formats_part_sets(spark):
    cases = {
        "{B, A, , A}": ["A", "B"],
        " {9,10} ": ["10", "9"],
        "A, B": ["A, B"],
        "{": ["{"],
        "{}": [],
        None: [],
    }
    assert_maps(spark, parts.parse_part_set, cases)
    assert_maps(
        spark,
        lambda c: parts.format_part_set(parts.parse_part_set(c)),
        {"{B,A}": "{A, B}", None: "{}"},
    )


def test_shortest_decimal_matches_python_repr(spark):
    rng = random.Random(0)
    numbers = [
        None,
        0.0,
        -0.0,
        0.1 + 0.2,
        2e23,
        5e-324,
        float("inf"),
        float("nan"),
        1e15 - 1,
    ]
    numbers += [
        sign * base**power
        for sign in (1, -1)
        for base in (2.0, 10.0)
        for power in range(-60, 61)
    ]
    numbers += struct.unpack("5000d", rng.randbytes(40_000))
    numbers += [
        float(f"{rng.uniform(-9, 9):.{i % 17}f}e{i % 23 - 6}") for i in range(50_000)
    ]
    formatted_df = make_df(
        spark, "number double", [(number,) for number in numbers]
    ).select(shortest_decimal(F.col("number")))
    assert collect_rows(formatted_df) == [
        (None if number is None else repr(number),) for number in numbers
    ]


def test_formats_common_numbers_with_builtin_functions(spark):
    cases = {
        0.0: "0.0",
        -1.5: "-1.5",
        0.002: "0.002",
        1234567.89: "1234567.89",
        12345678.0: "12345678.0",
    }
    assert_maps(
        spark,
        short_decimal,
        cases | dict.fromkeys([0.1 + 0.2, 1.5e-5, 1e16, None]),
        "double",
    )
