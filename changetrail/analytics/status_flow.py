"""Analyze quote status transitions from the audit trail and from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.analytics.field_history import EDIT_ORDER, filter_dated_edits
from changetrail.functions.dates import month_start, seconds_between
from changetrail.operators.changelog import status_steps
from changetrail.operators.markov import reach_probabilities
from changetrail.operators.ordered import find_run_starts
from changetrail.operators.quantiles import exact_quantiles
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import CLOSED_STATUSES, LOST, STATUS_ATTRIBUTE, WON
from changetrail.storage.scratch import checkpoint


def filter_status_edits(edits: DataFrame) -> DataFrame:
    """Return dated edits to the status field, with the new value as `status`."""
    status_edits = filter_dated_edits(edits).where(
        F.col("attribute") == STATUS_ATTRIBUTE
    )
    return status_edits.select(
        "transaction_id", *EDIT_ORDER, F.col("new_text").alias("status")
    )


def build_audit_status_intervals(edits: DataFrame) -> DataFrame:
    """Build each transaction's status intervals, with start `action_ts` and duration `seconds` (null if still open)."""
    status_edits = filter_status_edits(edits).where("status IS NOT NULL")
    intervals = find_run_starts(
        status_edits, ["transaction_id"], EDIT_ORDER, F.col("status"), until="left_at"
    )
    return intervals.withColumn(
        "seconds", seconds_between(F.col("action_ts"), F.col("left_at"))
    )


def summarize_status_durations(edits: DataFrame) -> DataFrame:
    """Summarize interval durations by status and start month, including the exact median and 90th percentile."""
    group_key = ["status", "month"]
    intervals = checkpoint(
        build_audit_status_intervals(edits).select(
            "status", month_start(F.col("action_ts")).alias("month"), "seconds"
        )
    )
    totals = intervals.groupBy(group_key).agg(
        F.count("seconds").alias("closed_stays"),
        F.count_if(F.col("seconds").isNull()).alias("open_stays"),
        F.avg("seconds").alias("mean_seconds"),
    )
    quantiles = exact_quantiles(
        intervals, group_key, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return totals.join(quantiles, group_key, "left")


def summarize_status_paths(edits: DataFrame) -> DataFrame:
    """Summarize each distinct status path: its frequency, mean duration and whether it revisits a status.

    Consecutive duplicate statuses are dropped first, so only the steps that appear in the result are collected.
    """
    paths = (
        build_audit_status_intervals(edits)
        .groupBy("transaction_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*EDIT_ORDER, "status")))[
                "status"
            ].alias("path"),
            F.zeroifnull(F.sum("seconds")).alias("seconds"),
        )
    )
    path_stats = checkpoint(
        paths.groupBy("path").agg(
            F.count("*").alias("transaction_count"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
    return path_stats.select(
        "path",
        "transaction_count",
        (
            F.col("transaction_count")
            / path_stats.select(F.sum("transaction_count")).scalar()
        ).alias("share"),
        (F.size(F.array_distinct("path")) < F.size("path")).alias("has_rework"),
        "mean_seconds",
    )


def build_snapshot_status_intervals(snapshots: Snapshots) -> DataFrame:
    """Build each quote version's status intervals from the snapshots that have a status column."""
    snapshots = snapshots.only(F.col("has_status"))
    # Gaps and islands: snapshot_no minus rank is constant across consecutive snapshots with the same status.
    rank = F.row_number().over(
        Window.partitionBy(*snapshots.key, "status").orderBy("snapshot_no")
    )
    runs = (
        snapshots.states("status")
        .withColumn("run", F.col("snapshot_no") - rank)
        .groupBy(*snapshots.key, "status", "run")
        .agg(
            F.min("snapshot_no").alias("from_no"),
            (F.max("snapshot_no") + 1).alias("until_no"),
        )
    )
    runs = snapshots.annotate(
        runs, "from_no", from_snapshot="snapshot_id", valid_from="captured_at"
    )
    runs = snapshots.annotate(
        runs, "until_no", until_snapshot="snapshot_id", valid_to="captured_at"
    )
    snapshot_count = F.expr("bigint(until_no - from_no)").alias("snapshot_count")
    return runs.select(
        *snapshots.key,
        "status",
        "from_snapshot",
        "until_snapshot",
        "valid_from",
        "valid_to",
        snapshot_count,
    )


def transitions(snapshots: Snapshots) -> DataFrame:
    """Count status transitions between consecutive snapshots, including self-transitions."""
    return (
        status_steps(snapshots)
        .where("has_status AND old_status IS NOT NULL AND new_status IS NOT NULL")
        .groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct(F.struct(*snapshots.key)).alias("quote_count"),
        )
        .withColumn(
            "share",
            F.col("step_count")
            / F.sum("step_count").over(Window.partitionBy("old_status")),
        )
    )


def compute_outcome_probabilities(snapshots: Snapshots) -> DataFrame:
    """Compute eventual win and loss probabilities per status, modeling `transitions` as a Markov chain."""
    transition_counts = checkpoint(
        transitions(snapshots).select("old_status", "new_status", "step_count")
    )
    statuses = transition_counts.select(
        F.explode(F.array("old_status", "new_status")).alias("status")
    )
    reachable = reach_probabilities(
        transition_counts.where(~F.col("old_status").isin(*CLOSED_STATUSES)),
        [WON, LOST],
    )
    probabilities = statuses.selectExpr(
        "status", "status AS target", "1D AS chance"
    ).union(reachable)
    p_won, p_lost = (
        F.max(F.when(F.col("target") == outcome, F.col("chance")).otherwise(0.0))
        for outcome in (WON, LOST)
    )
    # Clamp so that floating-point error cannot push either probability, or their sum, above 1.
    p_won = F.least(p_won, F.lit(1.0))
    return probabilities.groupBy("status").agg(
        p_won.alias("p_won"), F.least(p_lost, 1 - p_won).alias("p_lost")
    )
