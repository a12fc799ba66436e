"""Queries that analyze quote status transitions and reconcile snapshots with the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import reconciliation, status_flow
from changetrail.plans.inputs import Inputs


def quote_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build status intervals for each quote version from the snapshots."""
    return status_flow.build_snapshot_status_intervals(
        Inputs(spark, data_dir).snapshots()
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive snapshots, including self-transitions."""
    return status_flow.transitions(Inputs(spark, data_dir).snapshots())


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the eventual win and loss probabilities for each status from the observed transitions."""
    return status_flow.compute_outcome_probabilities(
        Inputs(spark, data_dir).snapshots()
    )


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time quotes spend in each status, based on the audit trail."""
    return status_flow.summarize_status_durations(Inputs(spark, data_dir).edits())


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status sequences that quotes follow, with rework, frequency and duration."""
    return status_flow.summarize_status_paths(Inputs(spark, data_dir).edits())


def reconcile_status_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote statuses in the snapshots that do not match the audit trail at capture time."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_status_mismatches(
        inputs.snapshots(), inputs.edits(), inputs.lookup()
    )


def explain_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match snapshot changes to audit trail edits from the same period and flag unexplained changes."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_changes(
        inputs.snapshots(), inputs.edits(), inputs.lookup()
    )
