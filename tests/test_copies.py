"""Tests for deduplicating rows that were loaded more than once."""

from __future__ import annotations

import random
import re

import pytest

from changetrail.operators.bloom import BLOCK_BYTES
from changetrail.operators.copies import find_duplicate_positions, deduplicate_rows
from changetrail.operators.joins import MAX_BROADCAST_BYTES
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

SCHEMA = "export string, row_seq bigint, part string"
BOUNDARY_VALUES = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def lines(export_id, positions):
    return [(export_id, position, f"part {position}") for position in positions]


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, BLOCK_BYTES, 0])
def test_removes_duplicates_regardless_of_broadcast_limit(
    spark, many_partitions, max_bytes
):
    rng = random.Random(0)
    distinct_rows = [
        row
        for export_id in ("a", "", None)
        for row in lines(export_id, [*BOUNDARY_VALUES, *range(100, 2_000, 3)])
    ]
    input_rows = [
        row
        for row in distinct_rows
        for _ in range(rng.choices([1, 2, 3, 4], [90, 8, 1, 1])[0])
    ]
    input_rows += (
        lines("a", BOUNDARY_VALUES)
        + lines(None, BOUNDARY_VALUES) * 2
        + lines("", [100]) * 1_000
    )
    rng.shuffle(input_rows)
    assert_same_rows(
        deduplicate_rows(make_df(spark, SCHEMA, input_rows), ["export"], max_bytes),
        distinct_rows,
    )


def test_flags_position_for_two_occurrences_and_block_for_three(spark):
    input_rows = lines("a", [1, 2, 2, 63, 63, 64, 65, 65, 65, 130]) + lines(
        "b", [1, 2, 65]
    )
    positions_df = find_duplicate_positions(
        make_df(spark, SCHEMA, input_rows), ["export"]
    )
    assert_same_rows(positions_df, [("a", 2), ("a", 63), ("a", 64), ("a", 65)])


def test_handles_empty_input(spark):
    assert deduplicate_rows(make_df(spark, SCHEMA, []), ["export"]).isEmpty()


def test_unique_rows_are_not_shuffled(spark, many_partitions, capsys):
    input_df = spark.range(1_010).selectExpr(
        "'a' AS export", "id % 1000 AS row_seq", "string(id % 1000) AS part"
    )
    deduplicate_rows(input_df, ["export"]).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"LeftAnti|LeftSemi|Exchange hash", plan) == [
        "LeftAnti",
        "Exchange hash",
        "LeftSemi",
    ]


def get_sort_and_shuffle_steps(df, capsys):
    """Return the physical plan's sort and shuffle steps for the duplicate rows, in execution order."""
    df.explain()
    return re.findall(r"Sort(?= \[)|Exchange(?= hash)", capsys.readouterr().out)[::-1]


def test_export_loaded_twice_is_not_sorted_before_shuffle(
    spark, many_partitions, capsys
):
    export_rows = lines("a", range(1_000))
    deduplicated_df = deduplicate_rows(
        make_df(spark, SCHEMA, export_rows * 2), ["export"]
    )
    assert get_sort_and_shuffle_steps(deduplicated_df, capsys) == ["Exchange", "Sort"]
    assert_same_rows(deduplicated_df, export_rows)


def test_skewed_key_is_deduplicated_in_two_stages(spark, many_partitions, capsys):
    export_rows = lines("a", [None, *range(1_000)])
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'a'", "id * 0", "'part 0'"
    )
    deduplicated_df = deduplicate_rows(
        make_df(spark, SCHEMA, export_rows * 2).union(skewed_df), ["export"]
    )
    assert get_sort_and_shuffle_steps(deduplicated_df, capsys) == [
        "Exchange",
        "Sort",
        "Exchange",
        "Sort",
    ]
    assert_same_rows(deduplicated_df, export_rows)
