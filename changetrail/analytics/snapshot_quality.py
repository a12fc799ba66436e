"""Data quality checks for export defects that could be mistaken for real changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.aggregates import (
    count_distinct_rows,
    most_frequent,
    row_block,
)
from changetrail.functions.text import column_named
from changetrail.operators.changelog import align, match_parts
from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import (
    Snapshots,
    check_headers,
    replace_nan_with_null,
)
from changetrail.storage.scratch import materialize

QUOTE_FIELDS = ("status", "owner", "customer")


def build_manifest(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """List every snapshot in `exports` or `lines` with its validity and the previous valid snapshot."""
    previous_id = F.lag("snapshot_id").over(
        Window.partitionBy("is_valid").orderBy("snapshot_id")
    )
    checked_exports = check_headers(exports).withColumn(
        "previous_valid", F.when(F.col("is_valid"), previous_id)
    )
    block_counts = lines.groupBy("snapshot_id", row_block()).agg(
        count_distinct_rows().alias("lines")
    )
    line_counts = block_counts.groupBy("snapshot_id").agg(
        F.sum("lines").alias("line_count")
    )
    return (
        checked_exports.join(line_counts, "snapshot_id", "full")
        .withColumn("is_listed", F.col("is_valid").isNotNull())
        .fillna({"is_valid": False, "has_status": False, "line_count": 0})
        .select(
            "snapshot_id",
            "is_listed",
            "missing_columns",
            "is_valid",
            "has_status",
            "line_count",
            "previous_valid",
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Count null and distinct values per export and column to detect broken exports before comparison.

    Distinct counts are HyperLogLog estimates. These are unaffected by duplicate rows, so the values
    themselves are never shuffled.
    """
    lines = replace_nan_with_null(lines)
    names = [name for name in lines.columns if name not in ("snapshot_id", "row_seq")]
    columns = [column_named(name) for name in names]

    null_counts = [
        count_distinct_rows(column.isNull()).alias(name)
        for name, column in zip(names, columns)
    ]
    counts = (
        lines.groupBy("snapshot_id", row_block())
        .agg(count_distinct_rows().alias("_rows"), *null_counts)
        .groupBy("snapshot_id")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.array(*map(F.sum, columns)).alias("null_count"),
        )
    )
    sketches = [
        F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)))
        for column in columns
    ]
    estimates = F.array(*map(F.hll_sketch_estimate, sketches)).alias("distinct_count")
    return (
        counts.join(lines.groupBy("snapshot_id").agg(estimates), "snapshot_id")
        .withColumn("column_name", F.lit(names))
        .select(
            "snapshot_id",
            "row_count",
            F.inline(F.arrays_zip("column_name", "null_count", "distinct_count")),
        )
        .select(
            "snapshot_id", "column_name", "row_count", "null_count", "distinct_count"
        )
    )


def find_line_conflicts(
    snapshots: Snapshots, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Find `fields` with conflicting values across a quote's lines, which collapsing to the first value would hide."""
    quote_key = ["snapshot_id", *snapshots.key]
    string_columns = [F.col(name).cast("string").alias(name) for name in fields]
    blocks = snapshots.lines.groupBy(*quote_key, *string_columns, row_block())
    variants = materialize(
        blocks.agg(
            count_distinct_rows().alias("lines"), F.min("row_seq").alias("row_seq")
        )
    )

    # Conflicts are rare, so filter to the affected quotes before counting values.
    has_conflict = F.array_contains(
        F.array(*[F.min(name) != F.max(name) for name in fields]), True
    )
    conflicting_quotes = (
        variants.groupBy(quote_key)
        .agg(has_conflict.alias("disagrees"))
        .where("disagrees")
    )
    value_counts = (
        join_on(variants, conflicting_quotes, quote_key, "semi")
        .unpivot([*quote_key, "lines", "row_seq"], list(fields), "field", "value")
        .where("value IS NOT NULL")
        .groupBy(*quote_key, "field", "value")
        .agg(F.sum("lines").alias("lines"), F.min("row_seq").alias("row_seq"))
    )
    return (
        value_counts.groupBy(*quote_key, "field")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "row_seq").alias("chosen_value"),
            most_frequent("value", "lines").alias("majority_value"),
            (F.sum("lines") - F.min_by("lines", "row_seq")).alias("overruled_lines"),
        )
        .where("value_count > 1")
    )


def find_reappearances(snapshots: Snapshots) -> DataFrame:
    """Find each reappearance of a quote version after a snapshot gap, and flag whether its parts are unchanged."""
    key = snapshots.key
    last_no = F.lag("snapshot_no").over(Window.partitionBy(key).orderBy("snapshot_no"))
    gaps = (
        snapshots.states()
        .select(
            *key, last_no.alias("last_no"), F.col("snapshot_no").alias("returned_no")
        )
        .withColumn("missed_snapshots", F.expr("bigint(returned_no - last_no - 1)"))
        .where("missed_snapshots > 0")
    )
    parts = match_parts(
        snapshots.lines, gaps, key, snapshot_no=("last_no", "returned_no")
    )
    gaps = parts.groupBy(gaps.columns).agg(
        F.expr("every(part_number IS NULL OR in_old = in_new)").alias("same_parts")
    )
    gaps = snapshots.annotate(gaps, "last_no", last_seen="snapshot_id")
    gaps = snapshots.annotate(gaps, "returned_no", returned_in="snapshot_id")
    return gaps.select(
        *key, "last_seen", "returned_in", "missed_snapshots", "same_parts"
    )


def find_opportunity_changes(snapshots: Snapshots) -> DataFrame:
    """Find quote versions that move from one opportunity to another between consecutive snapshots."""
    version_key = [*snapshots.series, "quote_number", "version"]
    opportunity_columns = ("old_opportunity", "new_opportunity")
    opportunity = F.col("opportunity_number")
    is_removed = F.col("new").isNull()
    is_added = F.col("old").isNull()
    moves = (
        align(snapshots.states().where("quote_number IS NOT NULL"), snapshots.key)
        .where(is_removed | is_added)
        .groupBy(*version_key, F.col("snapshot_no").alias("new_no"))
        .agg(
            ((F.count_if(is_removed) == 1) & (F.count_if(is_added) == 1)).alias(
                "is_move"
            ),
            F.max(F.when(is_removed, opportunity)).alias("old_opportunity"),
            F.max(F.when(is_added, opportunity)).alias("new_opportunity"),
        )
        .where("is_move")
        .selectExpr(
            *version_key, *opportunity_columns, "new_no - 1 AS old_no", "new_no"
        )
    )
    part_counts = (
        match_parts(
            snapshots.lines,
            moves,
            version_key,
            snapshot_no=("old_no", "new_no"),
            opportunity_number=opportunity_columns,
        )
        .groupBy(
            *version_key, *opportunity_columns, F.col("new_no").alias("snapshot_no")
        )
        .agg(
            F.expr("count(part_number) FILTER (WHERE in_old AND in_new)").alias(
                "kept_parts"
            ),
            F.expr("count(part_number) FILTER (WHERE NOT in_new)").alias(
                "removed_parts"
            ),
            F.expr("count(part_number) FILTER (WHERE NOT in_old)").alias("added_parts"),
        )
    )
    return snapshots.with_pair(part_counts).select(
        "ts1",
        "ts2",
        *version_key,
        *opportunity_columns,
        "kept_parts",
        "removed_parts",
        "added_parts",
    )
