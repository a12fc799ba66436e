"""Queries that collapse, compare and validate archived snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.analytics import lifecycle, snapshot_changes, snapshot_quality
from changetrail.functions.parts import format_part_set, parse_part_set
from changetrail.jobs import comparison
from changetrail.operators.changelog import build_changelog
from changetrail.plans.inputs import Inputs, open_store


def snapshot_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a changelog of added parts, removed parts and status changes per quote version between snapshots."""
    inputs = Inputs(spark, data_dir)
    return comparison.write_changelog(
        inputs.lines(), inputs.exports(), open_store(spark, output)
    )


def collapse_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per valid snapshot and quote version, with its set of parts."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    comparison.write_collapsed(inputs.lines(), inputs.exports(), store)
    return store.read("collapsed")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's validity, missing headers and previous valid snapshot."""
    inputs = Inputs(spark, data_dir)
    return snapshot_quality.build_manifest(
        inputs.table("snapshot_lines"), inputs.exports()
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for every column of every export."""
    return snapshot_quality.profile_columns(Inputs(spark, data_dir).lines())


def collapse_conflicts(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = snapshot_quality.QUOTE_FIELDS,
) -> DataFrame:
    """Find fields with conflicting values across a quote's lines, where collapsing would drop a value."""
    return snapshot_quality.find_line_conflicts(
        Inputs(spark, data_dir).snapshots(), fields
    )


def reappearing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that disappear from the exports and later reappear, causing false removal events."""
    return snapshot_quality.find_reappearances(Inputs(spark, data_dir).snapshots())


def rekeyed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote versions that are logged as removed and added only because their opportunity changed."""
    return snapshot_quality.find_opportunity_changes(
        Inputs(spark, data_dir).snapshots()
    )


def snapshot_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged quotes, and events by type, for each snapshot pair."""
    return snapshot_changes.summarize_snapshot_pairs(
        Inputs(spark, data_dir).snapshots()
    )


def month_end_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes between month-end snapshots, ignoring intermediate snapshots."""
    return build_changelog(
        snapshot_changes.select_month_end_snapshots(Inputs(spark, data_dir).snapshots())
    )


def quantity_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and line count changes for parts that remain on a quote."""
    return snapshot_changes.find_quantity_changes(Inputs(spark, data_dir).snapshots())


def price_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit price changes for parts that remain on a quote."""
    return snapshot_changes.find_price_changes(Inputs(spark, data_dir).snapshots())


def continuing_quote_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each quote against its last seen state, so gaps in the exports cause no false changes."""
    return snapshot_changes.diff_against_last_seen(Inputs(spark, data_dir).snapshots())


def field_changelog(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = snapshot_changes.TRACKED_FIELDS,
) -> DataFrame:
    """Return field changes between snapshots, by default for owner, customer and discount."""
    return snapshot_changes.find_field_changes(
        Inputs(spark, data_dir).snapshots(), fields
    )


def quoted_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in total quoted value between snapshots by removed, retained and added quotes."""
    return snapshot_changes.value_bridge(Inputs(spark, data_dir).snapshots())


def stale_quotes(
    spark: SparkSession, data_dir: str, min_idle_days: int = 28
) -> DataFrame:
    """List open quotes whose parts and status have not changed for at least `min_idle_days` days."""
    return snapshot_changes.stale_quotes(
        Inputs(spark, data_dir).snapshots(), min_idle_days
    )


def parse_part_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse brace-delimited part lists into sets and add their canonical text form."""
    part_lists_df = Inputs(spark, data_dir).table("part_lists")
    parsed_df = part_lists_df.select(
        "list_id", parse_part_set(F.col("parts_text")).alias("parts")
    )
    return parsed_df.withColumn("canonical_text", format_part_set(F.col("parts")))


def part_list_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changelog of a legacy archive that stores part sets only as text."""
    return build_changelog(
        snapshot_changes.part_lists_to_snapshots(
            Inputs(spark, data_dir).table("part_lists")
        )
    )


def quote_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each quote version's initial state, change activity and outcome."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    history_df = inputs.page_history().unionByName(inputs.feed_history())
    store.replace(
        "lifecycles", lifecycle.build_quote_lifecycles(inputs.snapshots(), history_df)
    )
    return store.read("lifecycles")
