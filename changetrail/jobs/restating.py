"""Restate change histories after a new key report or a cleaning config change, and record the differences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.jobs import history
from changetrail.jobs.key_archive import archive_key_reports, read_archived_lookup
from changetrail.jobs.page_refresh import apply_cleaning, read_current_edits
from changetrail.jobs.stored_history import SourceState, publish_history
from changetrail.operators.cleaning import deduplicate_edits, sort_history
from changetrail.operators.deltas import (
    union_old_and_new,
    count_copies,
    find_regrouped_quotes,
)
from changetrail.operators.joins import join_on
from changetrail.operators.keys import enrich, build_latest_lookup
from changetrail.operators.rows import create_local_df
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS
from changetrail.settings import Cleaning
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store

# Grain of the `restatements` table.
_RESTATEMENT_KEY = ("report_name", *QUOTE_COLUMNS)


def _paired_lookups(store: Store, predecessors: Mapping[str, str | None]) -> DataFrame:
    """Return each report's lookup (flagged `is_new`) and its predecessor's, both labelled with the report's name."""
    sides = [(name, name, True) for name in predecessors] + [
        (previous, name, False) for name, previous in predecessors.items()
    ]
    lookups = store.read("lookups", [side[0] for side in sides]).withColumnRenamed(
        "report_name", "side"
    )
    return lookups.join(
        create_local_df(
            store.spark, sides, "side string, report_name string, is_new boolean"
        ),
        "side",
    )


def _compute_restatements(store: Store, lookups: DataFrame) -> DataFrame:
    """Count the history rows inserted and withdrawn between paired lookups, comparing only the quotes that differ."""
    affected_lookups = materialize(
        join_on(
            lookups,
            find_regrouped_quotes(lookups, ["report_name"]).distinct(),
            _RESTATEMENT_KEY,
            "semi",
        )
    )
    histories = deduplicate_edits(
        enrich(read_current_edits(store, affected_lookups), affected_lookups),
        ["report_name", "is_new"],
    )
    return (
        count_copies(histories, ["report_name"])
        .groupBy(*_RESTATEMENT_KEY)
        .agg(
            F.expr("sum(greatest(new_count - old_count, 0))").alias("inserted_rows"),
            F.expr("sum(greatest(old_count - new_count, 0))").alias("withdrawn_rows"),
            F.sum("new_count").alias("stored_rows"),
        )
        .where("inserted_rows + withdrawn_rows > 0")
    )


def _update_restatements(store: Store, names: list[str], new_names: set[str]) -> None:
    """Compute restatements for new reports and their direct successors. In the rest, refresh quotes with new pages."""
    source_state = SourceState(store, "restatements")
    predecessors = dict(zip(names, [None, *names]))
    pending = {
        name: previous
        for name, previous in predecessors.items()
        if source_state.is_void() or new_names & {previous, name}
    }
    processed = {
        name: previous for name, previous in predecessors.items() if name not in pending
    }
    if pending or source_state.is_void():
        store.append(
            "restatements",
            _compute_restatements(store, _paired_lookups(store, pending)),
            "report_name",
            pending,
        )
    if processed and (transactions := source_state.new_transactions()) is not None:
        lookups = _paired_lookups(store, processed)
        stale_keys = materialize(
            lookups.join(transactions, "transaction_id", "semi")
            .select(*_RESTATEMENT_KEY)
            .distinct()
        )
        if not stale_keys.isEmpty():
            unchanged = join_on(
                store.read("restatements", processed),
                stale_keys,
                _RESTATEMENT_KEY,
                "anti",
            )
            recomputed = _compute_restatements(
                store, join_on(lookups, stale_keys, _RESTATEMENT_KEY, "semi")
            )
            store.append(
                "restatements",
                unchanged.unionByName(recomputed),
                "report_name",
                processed,
            )
    source_state.record()


def apply_key_reports(
    reports: DataFrame,
    report_rows: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
) -> None:
    """Update `history` to match the latest key report, and record each report's changes in `restatements`.

    Pages must already be loaded (`page_refresh.load_pages`); none are parsed here. Applying a report is idempotent,
    and a late-arriving report also corrects the restatements of its successor. Pages loaded and config changes made
    since the last run apply retroactively. The result is therefore independent of how the input was batched across
    runs, and total inserted rows minus total withdrawn rows equals the row count of the history.
    """
    with store.transaction():
        apply_cleaning(store, cleaning)
        names, new_names = archive_key_reports(reports, report_rows, store, cleaning)
        _update_restatements(store, names, new_names)
        publish_history(read_archived_lookup(store, names), store)


def reclean(
    pages: DataFrame,
    raw_changes: DataFrame,
    reports: DataFrame,
    report_rows: DataFrame,
    store: Store,
    new_config: Cleaning,
    old_config: Cleaning | None = None,
) -> None:
    """Write `pages_history` and `feed_history` using `new_config`, plus their `differences` against `old_config`.

    `old_config` defaults to the most recent different config this store was recleaned with, or else the default config.
    """
    if old_config is None:
        previous_rules = [
            rules
            for rules in store.notes.get("recleaned", [])
            if rules != new_config.rules
        ]
        old_config = Cleaning(**previous_rules[-1]) if previous_rules else Cleaning()
    sources = {
        "pages": (history.page_history, pages),
        "feed": (history.feed_history, raw_changes),
    }
    old_lookup, new_lookup = (
        build_latest_lookup(report_rows, reports, cleaning)
        for cleaning in (old_config, new_config)
    )
    source_histories = []
    with store.transaction():
        for source, (build_history, source_df) in sources.items():
            edits = union_old_and_new(
                build_history(source_df, old_lookup, old_config, merge=False),
                build_history(source_df, new_lookup, new_config, merge=False),
            )
            # Most edits are identical under both configs, and deduplication collapses each such pair into one row.
            edits = edits.withColumn("is_old", ~F.col("is_new"))
            deduplicated = materialize(
                deduplicate_edits(edits, flags=["is_old", "is_new"])
            )
            store.replace(
                f"{source}_history",
                sort_history(deduplicated.where("is_new").select(*HISTORY_COLUMNS)),
            )
            source_histories.append(deduplicated.withColumn("source", F.lit(source)))
        histories = DataFrame.unionByName(*source_histories)
        # A row's counts can differ only if one of its edits is retained under exactly one of the configs.
        changed_edits = materialize(histories.where("is_old != is_new"))
        row_counts = count_copies(
            histories, ["source"], is_old="is_old", among=changed_edits
        )
        store.replace("differences", row_counts.where("old_count != new_count"))
        store.notes["recleaned"] = [old_config.rules, new_config.rules]
