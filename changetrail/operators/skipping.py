"""Data skipping for Parquet tables sorted by a string column.

Lookup values are summarized as a bounded number of ranges, which are pushed down to the scan. Parquet min/max
statistics then prune the files, row groups and pages outside those ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.text import quoted
from changetrail.operators.rows import top_n_per_key

MAX_RANGES = 128
# Values with a common prefix of this length always fall in the same range.
PREFIX_LENGTH = 24


def compute_covering_ranges(
    values: DataFrame, max_ranges: int = MAX_RANGES
) -> list[tuple[str, str]]:
    """Cover a string column with at most `max_ranges` sorted, disjoint ranges, one per value if the limit allows.

    The sorted values are split where adjacent values have the shortest common prefix. These boundaries are the min
    and max values for some prefix, so they can be found by aggregating over prefixes, without a global sort.
    """
    prefix_lengths = F.explode(F.sequence(F.lit(0), F.lit(PREFIX_LENGTH))).alias(
        "length"
    )
    prefixed = values.toDF("value").dropna().distinct().select("value", prefix_lengths)
    min_max = F.array(F.min("value"), F.max("value")).alias("ends")
    prefix_ranges = prefixed.groupBy("length", F.left("value", "length")).agg(min_max)
    endpoints = prefix_ranges.select(
        "length", F.posexplode("ends").alias("side", "value")
    )
    candidates = endpoints.groupBy("side", "value").agg(F.min("length").alias("length"))
    boundaries = top_n_per_key(
        candidates, ["side"], ["length", "value"], max_ranges
    ).collect()
    return list(
        zip(
            *(
                sorted(row.value for row in boundaries if row.side == side)
                for side in (0, 1)
            )
        )
    )


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a binary search predicate over `ranges`, using only comparisons that can be pushed down to Parquet."""

    def build_comparison(operator: str, value: str) -> str:
        return f"{quoted(column)} {operator} string(X'{value.encode().hex()}')"

    def exclude_gaps(subranges: Sequence[tuple[str, str]]) -> str:
        if len(subranges) == 1:
            return ""
        low = subranges[: len(subranges) // 2]
        high = subranges[len(subranges) // 2 :]
        below = build_comparison("<=", low[-1][1])
        above = build_comparison(">=", high[0][0])
        return f" AND ({below}{exclude_gaps(low)} OR {above}{exclude_gaps(high)})"

    return f"{build_comparison('>=', ranges[0][0])} AND {build_comparison('<=', ranges[-1][1])}{exclude_gaps(ranges)}"


def filter_by_covering_ranges(
    scan: DataFrame, lookup_keys: DataFrame, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Filter `scan` to ranges covering the non-null values of the single-column `lookup_keys`.

    Callers must handle false positives, usually with an exact join. No matches are lost if the table is unsorted.
    """
    (column,) = lookup_keys.columns
    ranges = compute_covering_ranges(lookup_keys, max_ranges)
    # Invalid UTF-8 is collected with replacement characters, so it no longer sorts like the stored value.
    if any("\N{REPLACEMENT CHARACTER}" in low + high for low, high in ranges):
        return scan
    return (
        scan.where(_build_range_predicate(column, ranges)) if ranges else scan.limit(0)
    )
