"""Queries on the key reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import key_quality
from changetrail.plans.inputs import Inputs


def quote_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Sales transaction in the latest key report to its quote, owner, opportunity and version."""
    return Inputs(spark, data_dir).lookup()


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions with conflicting rows in the same key report."""
    return key_quality.find_key_conflicts(
        Inputs(spark, data_dir).table("key_report_rows")
    )


def page_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Sales transactions with no audit data, and audit data with no matching key."""
    inputs = Inputs(spark, data_dir)
    return key_quality.check_key_coverage(
        inputs.lookup(), inputs.table("history_pages"), inputs.table("raw_changes")
    )
