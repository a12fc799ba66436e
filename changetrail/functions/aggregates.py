"""Aggregates that combine map-side, and whose result does not depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changetrail.functions.text import column_named

# The positions of a `row_block`: one for each bit of a long.
BLOCK_ROWS = 64


def first_non_null(name: str) -> Column:
    """The aggregate that picks a column's non-null value with the least `row_seq`."""
    value = column_named(name)
    return F.min_by(value, F.when(value.isNotNull(), F.col("row_seq"))).alias(name)


def part_set() -> Column:
    """The aggregate that gathers the distinct part numbers in code point order; empty if there are none."""
    return F.sort_array(F.collect_set("part_number"))


def multiset_hash(value: Column) -> Column:
    """The aggregate that sums the 64-bit hashes of the non-null values; null if there are none.

    The same values give the same digest in any order and partitioning, and others do so about once in 2^64 times.
    """
    return F.sum(F.when(value.isNotNull(), F.xxhash64(value)).cast("decimal(28, 0)"))


def row_block() -> Column:
    """The block of 64 positions that a row's `row_seq` falls in. Group by it to use `distinct_rows`."""
    return F.shiftright("row_seq", 6).alias("row_block")


def row_bit() -> Column:
    """The bit that stands for a row's position within its `row_block`."""
    return F.expr("shiftleft(1L, int(row_seq & 63))")


def count_distinct_rows(where: Column | None = None) -> Column:
    """The aggregate that counts the rows of one `row_block`, each once however often it was loaded.

    Every position is one bit of a number, so a block is shuffled where `count_distinct` shuffles each row.
    """
    return F.bit_count(
        F.bit_or(row_bit() if where is None else F.when(where, row_bit()).otherwise(0))
    )


def most_frequent(value: str, count: str) -> Column:
    """The aggregate that picks the non-null `value` with the greatest `count`, ties to the least value."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(count), value))
    )
