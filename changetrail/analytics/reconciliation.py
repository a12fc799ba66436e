"""Reconcile the snapshots with the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.analytics.field_history import EDIT_ORDER
from changetrail.analytics.status_flow import filter_status_edits
from changetrail.functions.dates import week_of
from changetrail.operators.changelog import count_step_events
from changetrail.operators.joins import join_on
from changetrail.operators.keys import enrich
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import QUOTE_KEY
from changetrail.storage.scratch import materialize


def _with_period(edits: DataFrame, periods: DataFrame) -> DataFrame:
    """Left-join each edit to the periods with `start` < `action_ts` <= `captured_at`.

    Exploding each period into the weeks it overlaps turns the range join into an equi-join.
    """
    first_week, last_week = (
        F.unix_date(week_of(F.col(bound))) for bound in ("start", "captured_at")
    )
    period_weeks = periods.where("start < captured_at").withColumn(
        "week", F.explode(F.sequence(first_week, last_week, F.lit(7)))
    )
    is_in_period = F.expr("start < action_ts AND action_ts <= captured_at")
    edits = edits.withColumn("week", F.unix_date(week_of(F.col("action_ts"))))
    return join_on(edits, period_weeks, ["week"], "left", also=is_in_period).drop(
        "week", "start"
    )


def find_status_mismatches(
    snapshots: Snapshots, edits: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find snapshots where a quote's status differs from its transaction's audit trail as of the capture time.

    Only the latest status edit before each capture matters, so the edits are pre-aggregated to those. The
    as-of lookup then processes at most two rows per transaction and snapshot.
    """
    snapshots = snapshots.only(F.col("has_status"))
    capture_window = Window.partitionBy("is_valid").orderBy("captured_at")
    periods = snapshots.timeline.select(
        F.lag("captured_at").over(capture_window).alias("start"), "captured_at"
    )
    first_capture = snapshots.timeline.select(F.min("captured_at")).scalar()
    last_edits = (
        _with_period(filter_status_edits(edits), periods)
        .withColumn("captured_at", F.coalesce("captured_at", first_capture))
        .where("action_ts <= captured_at")
        .groupBy("transaction_id", "captured_at")
        .agg(F.max(F.struct(*EDIT_ORDER, "status")).alias("edit"))
    )

    states = snapshots.states("status")
    states = snapshots.annotate(
        states, "snapshot_no", snapshot_id="snapshot_id", captured_at="captured_at"
    )
    as_of_window = Window.partitionBy("transaction_id").orderBy("captured_at")
    return (
        join_on(lookup, states, QUOTE_KEY)
        .unionByName(last_edits, allowMissingColumns=True)
        .withColumn("edit", F.max("edit").over(as_of_window))
        .where(
            "snapshot_id IS NOT NULL AND edit IS NOT NULL AND status IS DISTINCT FROM edit.status"
        )
        .selectExpr(
            "snapshot_id",
            "transaction_id",
            *QUOTE_KEY,
            "status AS snapshot_status",
            "edit.status AS audit_status",
            "edit.action_ts AS audit_ts",
        )
    )


def reconcile_changes(
    snapshots: Snapshots, edits: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return each quote that changed between two snapshots, with that period's audited edit count and last editor.

    A row with `is_audited` set but no edits indicates a change that is missing from the audit trail.
    """
    join_keys = [*QUOTE_KEY, "snapshot_no"]
    periods = snapshots.timeline.select(
        "snapshot_no", F.col("previous.captured_at").alias("start"), "captured_at"
    )
    last_edit = F.max(
        F.struct("action_ts", "transaction_id", "row_seq", "action_user")
    ).alias("last_edit")
    by_transaction = _with_period(edits, periods).groupBy(
        "transaction_id", "snapshot_no"
    )
    activity = materialize(
        enrich(by_transaction.agg(F.count("*").alias("edits"), last_edit), lookup)
        .groupBy(join_keys)
        .agg(F.sum("edits").alias("edits"), F.max("last_edit").alias("last_edit"))
    )
    audited_quotes = activity.select(
        *QUOTE_KEY, F.lit(True).alias("audited")
    ).distinct()

    changed_quotes = count_step_events(snapshots).where("event_count > 0")
    return join_on(
        join_on(changed_quotes, activity, join_keys, "left"),
        audited_quotes,
        QUOTE_KEY,
        "left",
    ).selectExpr(
        "ts1",
        "ts2",
        *QUOTE_KEY,
        "event_count",
        "audited IS NOT NULL AS is_audited",
        "coalesce(edits, 0) AS edit_count",
        "last_edit.action_ts AS last_edit_ts",
        "last_edit.action_user AS last_user",
    )
