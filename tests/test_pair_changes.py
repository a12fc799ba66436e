"""Tests for comparing selected snapshot pairs using per-quote digests."""

from __future__ import annotations

from changetrail.operators.pair_changes import compare_pairs, quote_states
from changetrail.operators.rows import create_local_df
from tests.support.builders import make_df, snapshot_lines
from tests.support.compare import assert_same_rows, collect_rows


def make_snapshot_lines_df(spark, *quotes):
    return make_df(spark, "snapshot_lines", snapshot_lines(*quotes)).repartition(3)


def get_pair_changes(spark, state_lines_df, lines_df):
    pairs_df = create_local_df(
        spark, [("s1", "s2", True)], "ts1 string, ts2 string, has_status boolean"
    )
    return compare_pairs(pairs_df, quote_states(state_lines_df), lines_df).select(
        "quote_number", "change_type", "part_number"
    )


def test_digest_depends_on_parts_but_not_their_order(spark):
    quotes = [
        (1, parts, parts, None) for parts in ("ABC", "CAB", "AB", "ABD", "AA", "BB", "")
    ]
    digests = dict(
        collect_rows(
            quote_states(make_snapshot_lines_df(spark, *quotes)),
            "quote_number",
            "parts_digest",
        )
    )
    assert (
        digests["ABC"] == digests["CAB"]
        and len(set(digests.values())) == len(digests) - 1
    )


def test_duplicate_part_is_not_reported_as_change(spark):
    old_quotes = [
        (1, "twice", "AB", None),
        (1, None, "A", None),
        (1, "filled", "", None),
    ]
    lines_df = make_snapshot_lines_df(
        spark,
        *old_quotes,
        (2, "twice", "ABA", None),
        (2, None, "B", None),
        (2, "filled", "C", None),
    )
    expected = [(None, "Removed", "A"), (None, "Added", "B"), ("filled", "Added", "C")]
    assert_same_rows(get_pair_changes(spark, lines_df, lines_df), expected)


def test_skips_part_comparison_when_digests_match(spark):
    common_quotes = [
        (1, "same", "AB", "Draft"),
        (1, "grown", "A", None),
        (2, "grown", "AB", None),
    ]
    original_df, modified_df = (
        make_snapshot_lines_df(spark, *common_quotes, (2, "same", parts, "Won"))
        for parts in ("BA", "XY")
    )
    assert_same_rows(
        get_pair_changes(spark, original_df, modified_df),
        [("same", "Status Changed", None), ("grown", "Added", "B")],
    )
