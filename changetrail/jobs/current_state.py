"""Incrementally merge exports and key reports into current-state tables.

Each export or key report contains most keys, so a merge overwrites the whole table instead of updating
individual rows. The commit also records which inputs were merged, making merges idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.aggregates import first_non_null, part_set
from changetrail.jobs.key_archive import archive_key_reports
from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import check_headers, clean_lines
from changetrail.schemas import QUOTE_COLUMNS, QUOTE_KEY
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store

STATE_COLUMNS = ("parts", "status", "owner")


def _get_last_seen_states(lines: DataFrame) -> DataFrame:
    """Return each quote version's snapshot statistics and state, aggregating parts from its latest snapshot only."""
    snapshot_stats = materialize(
        lines.select(*QUOTE_KEY, "snapshot_id")
        .distinct()
        .groupBy(*QUOTE_KEY)
        .agg(
            F.min("snapshot_id").alias("first_seen"),
            F.max("snapshot_id").alias("last_seen"),
            F.count("*").alias("snapshot_count"),
        )
    )
    return (
        join_on(
            clean_lines(lines).withColumnRenamed("snapshot_id", "last_seen"),
            snapshot_stats,
            [*QUOTE_KEY, "last_seen"],
        )
        .groupBy(snapshot_stats.columns)
        .agg(
            part_set().alias("parts"), first_non_null("status"), first_non_null("owner")
        )
    )


def merge_snapshots(exports: DataFrame, lines: DataFrame, store: Store) -> None:
    """Upsert new, valid exports into `current_quotes`, which has one row per quote version ever seen.

    Each quote takes its values from the highest snapshot ID containing it, so late-arriving exports never
    overwrite newer data. Quotes missing from the latest snapshot are retained with `is_listed` set to false.
    """
    merged_ids = set(store.notes.get("merged_snapshots", []))
    valid_exports = check_headers(exports).where("is_valid").select("snapshot_id")
    new_ids = {row.snapshot_id for row in valid_exports.collect()} - merged_ids
    if not new_ids and "current_quotes" in store:
        return

    states = _get_last_seen_states(lines.where(F.col("snapshot_id").isin(new_ids)))
    if "current_quotes" in store:
        states = states.unionByName(store.read("current_quotes").drop("is_listed"))
    quotes = states.groupBy(*QUOTE_KEY).agg(
        *[F.max_by(name, "last_seen").alias(name) for name in STATE_COLUMNS],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("snapshot_count").alias("snapshot_count"),
    )
    merged_ids |= new_ids
    with store.transaction():
        store.replace(
            "current_quotes",
            quotes.withColumn(
                "is_listed", F.col("last_seen") == max(merged_ids, default="")
            ),
        )
        store.notes["merged_snapshots"] = sorted(merged_ids)


def _merge_report(
    store: Store, report_name: str, existing_keys: DataFrame | None
) -> DataFrame:
    incoming_keys = (
        store.read("lookups", [report_name])
        .drop("report_name")
        .withColumns(
            {
                "first_report": F.lit(report_name),
                "last_report": F.lit(report_name),
                "change_count": F.lit(0).cast("bigint"),
                "is_current": F.lit(True),
            }
        )
    )
    if existing_keys is None:
        return incoming_keys
    # Each transaction has at most two rows here: one existing and one incoming.
    rows_differ = F.min(F.struct(*QUOTE_COLUMNS)) != F.max(F.struct(*QUOTE_COLUMNS))
    return (
        incoming_keys.unionByName(existing_keys.withColumn("is_current", F.lit(False)))
        .groupBy("transaction_id")
        .agg(
            *[F.max_by(column, "is_current").alias(column) for column in QUOTE_COLUMNS],
            F.min_by("first_report", "is_current").alias("first_report"),
            F.max_by("last_report", "is_current").alias("last_report"),
            (F.sum("change_count") + rows_differ.cast("int")).alias("change_count"),
            F.max("is_current").alias("is_current"),
        )
    )


def merge_key_reports(reports: DataFrame, report_rows: DataFrame, store: Store) -> None:
    """Upsert new key reports into `quote_keys`, oldest first, in a single commit.

    Transactions no longer reported are retained with `is_current` set to false. `change_count` depends on
    report order, so a report older than the last one merged triggers a full rebuild from the stored
    lookups. Callers only need to supply the rows of new reports.
    """
    with store.transaction():
        report_names, new_names = archive_key_reports(reports, report_rows, store)
        if not report_names:
            store.replace("quote_keys", _merge_report(store, "", None))
        merged_count = len(report_names) - len(new_names)
        start = (
            0 if new_names.intersection(report_names[:merged_count]) else merged_count
        )
        for index, report_name in enumerate(report_names[start:], start):
            store.replace(
                "quote_keys",
                _merge_report(
                    store, report_name, store.read("quote_keys") if index else None
                ),
            )
