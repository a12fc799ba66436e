"""Tests for range-based data skipping on sorted tables, which must never drop a matching row."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from changetrail.operators.skipping import (
    compute_covering_ranges,
    filter_by_covering_ranges,
)
from tests.support.builders import make_df
from tests.support.compare import collect_rows


@pytest.mark.parametrize("max_ranges", [1, 7, 500])
def test_ranges_respect_limit_and_cover_every_key(spark, max_ranges):
    rng = Random(1)
    keys = sorted(
        {"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(300)}
    )
    ranges = compute_covering_ranges(
        make_df(spark, "locator string", [(key,) for key in keys]), max_ranges
    )
    assert len(ranges) == min(max_ranges, len(keys))
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)


def test_late_arriving_row_gets_its_own_range(spark):
    timestamps = [("2023-10-02 08:00",)]
    timestamps += [
        (f"2024-06-01 {hour:02d}:{minute:02d}",)
        for hour in (8, 9)
        for minute in range(60)
    ]
    assert (
        compute_covering_ranges(make_df(spark, "locator string", timestamps), 4)[0]
        == ("2023-10-02 08:00",) * 2
    )


def test_matching_rows_are_kept_for_arbitrary_key_bytes(spark, store):
    def lookup(*numbers):
        keys_df = names_df.where(names_df["number"].isin(list(numbers))).select(
            "the name"
        )
        return {
            number
            for (number,) in collect_rows(
                filter_by_covering_ranges(names_df, keys_df), "number"
            )
        }

    # The last two names are deliberately invalid UTF-8.
    names = [
        None,
        b"",
        b"a",
        b"ab",
        b"it's \\",
        "é".encode(),
        "📦".encode(),
        b"a\x80",
        b"\xff",
    ]
    input_df = make_df(spark, "number bigint, name binary", list(enumerate(names)))
    store.append(
        "names",
        input_df.selectExpr("number", "string(name) AS `the name`"),
        sorted_by=["the name"],
    )
    names_df = store.read("names")
    assert lookup() == lookup(0) == set()
    assert lookup(0, 1, 2, 4, 6) == {1, 2, 4, 6}
    assert lookup(3, 7, 8) >= {3, 7, 8}
