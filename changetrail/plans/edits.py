"""Queries on the cleaned edit log and change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import activity, edit_sizes, field_history
from changetrail.plans.inputs import Inputs


def attribute_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each value per transaction and field."""
    return field_history.build_value_intervals(Inputs(spark, data_dir).edits())


def quote_state_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Reconstruct each transaction's audited fields as of the given timestamp."""
    return field_history.get_state_as_of(Inputs(spark, data_dir).edits(), moment)


def edit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the audit trail: edits whose original value differs from the previous edit's new value."""
    return field_history.find_audit_gaps(Inputs(spark, data_dir).edits())


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits reverted by the next edit to the same field, with the time until the revert."""
    return field_history.find_reverted_edits(Inputs(spark, data_dir).edits())


def monthly_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the edit log to one net change per transaction, field and month."""
    return field_history.monthly_net(Inputs(spark, data_dir).edits())


def edits_after_approval(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = field_history.APPROVED_STATUSES,
) -> DataFrame:
    """List the edits made while a Sales quote was already approved, sent or won."""
    inputs = Inputs(spark, data_dir)
    return field_history.find_edits_in_status(inputs.edits(), inputs.lookup(), statuses)


def owner_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change history by owner and week, with a rolling four-week total."""
    return activity.weekly_activity_by_owner(Inputs(spark, data_dir).feed_history())


def most_edited_quotes(
    spark: SparkSession, data_dir: str, per_owner: int = 5
) -> DataFrame:
    """Rank each owner's most edited quotes, with the most frequently changed field of each."""
    return activity.rank_most_edited_quotes(
        Inputs(spark, data_dir).feed_history(), per_owner
    )


def edit_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's edits across transactions to detect bulk updates."""
    return activity.sessionize_edits(Inputs(spark, data_dir).edits(), gap_minutes)


def attributes_changed_together(
    spark: SparkSession, data_dir: str, min_saves: int = 1
) -> DataFrame:
    """Find the fields that tend to change in the same save."""
    return activity.find_co_edited_fields(Inputs(spark, data_dir).edits(), min_saves)


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of edit size for each numeric field."""
    return edit_sizes.compute_change_quantiles(Inputs(spark, data_dir).edits())


def unusual_numeric_edits(
    spark: SparkSession, data_dir: str, min_score: float = 10.0
) -> DataFrame:
    """Flag numeric edits whose size is an outlier for their field, such as misplaced decimal points."""
    return edit_sizes.find_outliers(Inputs(spark, data_dir).edits(), min_score)
