"""Combine snapshots and audit histories into one lifecycle summary row per quote version."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.analytics.snapshot_changes import diff_against_last_seen, line_value
from changetrail.functions.aggregates import first_non_null
from changetrail.operators.changelog import ADDED, REMOVED
from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import CLOSED_STATUSES, QUOTE_KEY
from changetrail.storage.scratch import materialize


def _filter_endpoint_lines(snapshots: Snapshots, statuses: DataFrame) -> Snapshots:
    """Keep only the lines from the first and final snapshots of each quote version's lifecycle."""
    snapshot_no = F.col("snapshot_no")
    first_closed_no = F.min(F.when(F.col("status").isin(*CLOSED_STATUSES), snapshot_no))
    endpoints = (
        statuses.groupBy(*QUOTE_KEY)
        .agg(
            F.array(
                F.min(snapshot_no), F.coalesce(first_closed_no, F.max(snapshot_no))
            ).alias("ends")
        )
        .select(*QUOTE_KEY, F.explode("ends").alias("snapshot_no"))
    )
    return replace(
        snapshots,
        lines=join_on(snapshots.lines, endpoints, [*QUOTE_KEY, "snapshot_no"], "semi"),
    )


def _get_endpoint_states(snapshots: Snapshots) -> DataFrame:
    """Return each quote version's initial (`start`), first closed (`closing`, if any) and final (`finish`) states."""
    states = (
        snapshots.distinct_lines("status", "owner", line_value().alias("value"))
        .groupBy(*QUOTE_KEY, "snapshot_no")
        .agg(
            first_non_null("status"),
            first_non_null("owner"),
            F.zeroifnull(F.sum("value")).alias("value"),
        )
    )
    state = F.struct("snapshot_id", "captured_at", "status", "owner", "value")
    closing_state = F.min(F.when(F.col("status").isin(*CLOSED_STATUSES), state))
    return (
        snapshots.annotate(
            states, "snapshot_no", snapshot_id="snapshot_id", captured_at="captured_at"
        )
        .groupBy(*QUOTE_KEY)
        .agg(
            F.min(state).alias("start"),
            closing_state.alias("closing"),
            F.coalesce(closing_state, F.max(state)).alias("finish"),
        )
    )


def build_quote_lifecycles(snapshots: Snapshots, history: DataFrame) -> DataFrame:
    """Return each quote version's initial state, change counts and outcome.

    A lifecycle ends at the first snapshot where the quote is closed, or otherwise at the last one containing it.
    Part additions and removals are counted up to that point, including across gaps in the exports. The edit count
    includes all of the quote's rows in `history`.
    """
    statuses = materialize(snapshots.states("status"))
    # Deduplicating reloaded lines and summing them takes two shuffles, so filter to the endpoint lines first.
    quotes = materialize(
        _get_endpoint_states(_filter_endpoint_lines(snapshots, statuses))
    )
    final_snapshots = quotes.select(*QUOTE_KEY, "finish.snapshot_id")
    change_type = F.col("change_type")
    changes = diff_against_last_seen(snapshots, statuses).where(
        change_type.isin(ADDED, REMOVED)
    )
    part_counts = (
        join_on(
            changes,
            final_snapshots,
            QUOTE_KEY,
            "semi",
            also=F.col("ts2") <= F.col("snapshot_id"),
        )
        .groupBy(*QUOTE_KEY)
        .agg(
            F.count_if(change_type == ADDED).alias("parts_added"),
            F.count_if(change_type == REMOVED).alias("parts_removed"),
        )
    )
    edit_stats = history.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("edit_count"), F.max("action_ts").alias("last_edit_ts")
    )
    return join_on(
        join_on(quotes, part_counts, QUOTE_KEY, "left"), edit_stats, QUOTE_KEY, "left"
    ).select(
        *QUOTE_KEY,
        "finish.owner",
        F.col("start.captured_at").alias("first_seen_at"),
        F.col("closing.captured_at").alias("closed_at"),
        F.col("closing.status").alias("outcome"),
        F.col("start.value").alias("start_value"),
        F.col("finish.value").alias("end_value"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("parts_added", "parts_removed", "edit_count")
        ),
        "last_edit_ts",
    )
