"""Streaming jobs for incoming exports and workbooks.

A deleted quote can only be detected against a complete snapshot. The export streams therefore consume
completion markers and reload the export lines with `read_lines` for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.jobs.archive import archive_exports
from changetrail.jobs.comparison import find_invalid_exports
from changetrail.jobs.current_state import merge_snapshots
from changetrail.jobs.reporting import report_problems
from changetrail.operators.ordered import with_previous
from changetrail.operators.pair_changes import compare_pairs, quote_states
from changetrail.operators.rows import create_local_df
from changetrail.operators.sheets import FILE_KEY, build_workbook_manifest
from changetrail.operators.snapshots import check_headers, clean_lines
from changetrail.schemas import TABLE_SCHEMAS
from changetrail.sources.workbooks import decode_workbooks
from changetrail.storage.store import Store
from changetrail.streaming.ledger import register_new_keys
from changetrail.streaming.runner import Stream


def update_changelog(exports: DataFrame, lines: DataFrame, store: Store) -> None:
    """Archive a batch of completed exports and incrementally update `changelog`, partitioned by `ts2`.

    Only pairs that include a new snapshot are compared, and only their partitions are read. A late-arriving
    snapshot overwrites its successor's partition, even if the new diff is empty. The `states` of each valid
    snapshot are computed once, and their digests are used to skip the lines of unchanged quotes.
    """
    with store.transaction():
        new_ids = set(archive_exports(exports, lines, store))
        if not new_ids and "changelog" in store:
            return
        archived_exports = store.read("exports")
        valid_exports = check_headers(archived_exports).where("is_valid")
        has_status = dict(valid_exports.select("snapshot_id", "has_status").collect())
        if "skipped" not in store or not has_status.keys() >= new_ids:
            report_problems(store, "skipped", find_invalid_exports(archived_exports))
        new_states = quote_states(
            clean_lines(store.read("lines", new_ids & has_status.keys()))
        )
        store.append(
            "states",
            new_states.hint("rebalance", "snapshot_id"),
            partition_by="snapshot_id",
        )

        affected_pairs = [
            pair for pair in pairwise(sorted(has_status)) if new_ids.intersection(pair)
        ]
        ids_to_overwrite = {ts2 for _, ts2 in affected_pairs}
        ids_to_read = {ts for pair in affected_pairs for ts in pair}
        pairs = [
            (ts1, ts2, has_status[ts1] and has_status[ts2])
            for ts1, ts2 in affected_pairs
        ]
        changes = compare_pairs(
            create_local_df(
                store.spark, pairs, "ts1 string, ts2 string, has_status boolean"
            ),
            store.read("states", ids_to_read),
            clean_lines(store.read("lines", ids_to_read)),
        )
        store.append(
            "changelog",
            changes.hint("rebalance", "ts2"),
            partition_by="ts2",
            replacing=ids_to_overwrite,
        )


def changelog_stream(read_lines: Callable[[], DataFrame], store: Store) -> Stream:
    """Build a stream that runs `update_changelog` on each micro-batch of completed exports."""
    return Stream(
        store,
        TABLE_SCHEMAS["snapshot_files"],
        lambda batch: update_changelog(batch, read_lines(), store),
    )


def current_quotes_stream(read_lines: Callable[[], DataFrame], store: Store) -> Stream:
    """Build a stream that merges each micro-batch of completed exports into `current_quotes`."""
    return Stream(
        store,
        TABLE_SCHEMAS["snapshot_files"],
        lambda batch: merge_snapshots(batch, read_lines(), store),
    )


def workbook_stream(store: Store) -> Stream:
    """Build a stream that appends each new workbook to `manifest`, including unreadable ones."""

    def append_to_manifest(files: DataFrame) -> None:
        entries = build_workbook_manifest(
            decode_workbooks(files.select(*FILE_KEY, "content"), with_rows=False)
        )
        store.append(
            "manifest",
            register_new_keys(
                store, "seen_files", entries, FILE_KEY, F.col("file_name")
            ),
        )

    return Stream(store, TABLE_SCHEMAS["archive_files"], append_to_manifest)


def read_header_changes(store: Store) -> DataFrame:
    """Return column changes between each site's consecutive readable workbooks in `manifest`, in file name order."""
    readable_workbooks = (
        store.read("manifest").where("is_readable").select(*FILE_KEY, "header")
    )
    return (
        with_previous(
            readable_workbooks,
            ["site"],
            ["file_name"],
            F.struct("file_name", "header"),
            "previous",
        )
        .select(
            *FILE_KEY,
            F.col("previous.file_name").alias("previous_file"),
            F.sort_array(F.array_except("header", "previous.header")).alias(
                "added_columns"
            ),
            F.sort_array(F.array_except("previous.header", "header")).alias(
                "dropped_columns"
            ),
        )
        .where("array_size(added_columns) + array_size(dropped_columns) > 0")
    )
