"""Queries on parts, and on quotes related through shared parts or opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import part_usage, related_quotes, snapshot_changes
from changetrail.plans.inputs import Inputs


def part_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the archived snapshots into presence intervals per part and quote version."""
    return snapshot_changes.build_presence_intervals(
        Inputs(spark, data_dir).snapshots()
    )


def version_part_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts added or removed between consecutive versions of each quote."""
    return snapshot_changes.diff_quote_versions(Inputs(spark, data_dir).snapshots())


def approx_quotes_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of quote versions per part, monthly and overall."""
    return part_usage.estimate_quotes_per_part(Inputs(spark, data_dir).snapshots())


def part_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each part is added to or removed from quotes that persist between snapshots."""
    return part_usage.compute_part_churn(Inputs(spark, data_dir).snapshots())


def part_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of parts where one replaces the other on a quote."""
    return part_usage.compute_swap_shares(Inputs(spark, data_dir).snapshots())


def part_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replacement chains to find the current successor of each replaced part."""
    return part_usage.resolve_replacement_chains(Inputs(spark, data_dir).snapshots())


def parts_quoted_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of parts that co-occur on quote versions, with support and lift."""
    return part_usage.find_frequent_part_pairs(
        Inputs(spark, data_dir).snapshots(), min_baskets
    )


def similar_quotes(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Detect copied quotes by matching each to another with a near-duplicate initial part set."""
    return related_quotes.find_near_duplicates(
        Inputs(spark, data_dir).snapshots(), threshold
    )


def deal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quotes into deals when they are linked by shared opportunities, directly or transitively."""
    return related_quotes.cluster_quotes_by_opportunity(
        Inputs(spark, data_dir).snapshots()
    )
