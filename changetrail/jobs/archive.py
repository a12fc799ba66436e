"""Incremental, append-only archives. Inputs that are already archived are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.dates import second_stamp
from changetrail.jobs.reporting import report_problems
from changetrail.operators.copies import deduplicate_rows
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_previous
from changetrail.session import with_session_settings
from changetrail.sources.workbooks import (
    WORKBOOK_SUFFIX,
    decode_workbooks,
    filter_workbooks,
)
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store

DOWNLOAD_KEY = ("site", "file_name", "created_at")
# Limits the number of output files that a task has open at once.
SNAPSHOTS_PER_WRITE = 32


def _append_lines(lines: DataFrame, snapshot_ids: list[str], store: Store) -> None:
    """Append the deduplicated lines of the given snapshots in batches, partitioned by snapshot.

    By default, Spark sorts each task's rows by the partition column, and lines take about 20x their Parquet size in
    memory. It skips the sort as long as the number of output partitions stays below the concurrent writer limit.
    """
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(SNAPSHOTS_PER_WRITE + 1)
    }
    for start in range(0, max(len(snapshot_ids), 1), SNAPSHOTS_PER_WRITE):
        batch = lines.where(
            F.col("snapshot_id").isin(snapshot_ids[start : start + SNAPSHOTS_PER_WRITE])
        )
        deduplicated = deduplicate_rows(batch, ["snapshot_id"])
        store.append(
            "lines",
            with_session_settings(deduplicated, writer_conf),
            partition_by="snapshot_id",
        )


def archive_exports(exports: DataFrame, lines: DataFrame, store: Store) -> list[str]:
    """Archive new exports without validating their headers, and return their snapshot IDs.

    Each snapshot adds one partition to `lines` and one row to `exports`. A snapshot and its lines are
    committed atomically.
    """
    if "exports" in store:
        exports = exports.join(store.read("exports"), "snapshot_id", "anti")
    new_ids = sorted(
        {row.snapshot_id for row in exports.select("snapshot_id").collect()}
    )
    if new_ids or "exports" not in store:
        with store.transaction():
            _append_lines(lines, new_ids, store)
            line_counts = (
                store.read("lines", new_ids)
                .groupBy("snapshot_id")
                .agg(F.count("*").alias("line_count"))
            )
            exports_with_counts = exports.dropDuplicates(["snapshot_id"]).join(
                line_counts, "snapshot_id", "left"
            )
            store.append("exports", exports_with_counts.fillna({"line_count": 0}))
    return new_ids


def read_archive_log(store: Store) -> DataFrame:
    """Return each archived export with its predecessor, the highest snapshot ID among earlier arrivals."""
    preceding_window = Window.orderBy("arrived_at", "snapshot_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    exports = store.read("exports").withColumn(
        "previous", F.max(F.struct("snapshot_id", "line_count")).over(preceding_window)
    )
    return exports.select(
        "snapshot_id",
        "line_count",
        F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        F.zeroifnull("previous.line_count").alias("previous_line_count"),
    )


def read_previous_snapshot(store: Store, snapshot_id: str) -> DataFrame:
    """Return the lines of an export's predecessor, reading only that partition. Empty if there is no predecessor."""
    entry = read_archive_log(store).where(F.col("snapshot_id") == snapshot_id).first()
    return store.read("lines", [entry.previous_snapshot_id] if entry else [])


def archive_downloads(downloads: DataFrame, store: Store) -> None:
    """Archive each new, readable workbook, naming it after its download timestamp.

    `downloads` logs every processed workbook with its header, `rows` stores the cells by column position and
    `row_seq`, and `unreadable` lists the workbooks that could not be archived.
    """
    workbooks = filter_workbooks(downloads).select(*DOWNLOAD_KEY, "content")
    if "downloads" in store:
        new_downloads = materialize(
            workbooks.drop("content").join(
                store.read("downloads"), list(DOWNLOAD_KEY), "anti"
            )
        )
        if new_downloads.isEmpty():
            return
        workbooks = workbooks.join(new_downloads, list(DOWNLOAD_KEY), "semi")
    archive_name = F.concat(second_stamp(F.col("created_at")), F.lit(WORKBOOK_SUFFIX))
    decoded = materialize(
        decode_workbooks(workbooks.withColumn("archive_name", archive_name))
    )
    with store.transaction():
        store.append("downloads", decoded.where("row_seq = 0").drop("row_seq", "cells"))
        store.append(
            "rows",
            decoded.where("row_seq > 0").select(
                *DOWNLOAD_KEY, "archive_name", "row_seq", "cells"
            ),
        )
        unreadable = store.read("downloads").where("error IS NOT NULL")
        report_problems(store, "unreadable", unreadable.select(*DOWNLOAD_KEY, "error"))


def _read_archive_entries(store: Store) -> DataFrame:
    """Return the latest readable download per site and archive name. Downloads in the same second share a name."""
    latest_entry = F.max(
        F.struct("created_at", "file_name", "row_count", "header")
    ).alias("entry")
    readable = store.read("downloads").where("error IS NULL")
    return (
        readable.groupBy("site", "archive_name")
        .agg(latest_entry)
        .select("site", "archive_name", "entry.*")
    )


def read_download_log(store: Store) -> DataFrame:
    """Return each site's archive entries with the name and row count of the previous entry."""
    entries = _read_archive_entries(store).select(
        "site", "archive_name", "file_name", "row_count"
    )
    entries_with_previous = with_previous(
        entries,
        ["site"],
        ["archive_name"],
        F.struct("archive_name", "row_count"),
        "previous",
    )
    return entries_with_previous.select(
        *entries.columns,
        F.col("previous.archive_name").alias("previous_name"),
        F.zeroifnull("previous.row_count").alias("previous_row_count"),
    )


def read_archived_workbooks(store: Store) -> DataFrame:
    """Read all archive entries in the `decode_workbooks` output schema, with the archive name as `file_name`."""
    entries = _read_archive_entries(store)
    rows = join_on(
        store.read("rows"), entries.select(*DOWNLOAD_KEY, "header"), DOWNLOAD_KEY
    )
    return (
        entries.withColumn("row_seq", F.lit(0))
        .unionByName(rows, allowMissingColumns=True)
        .select(
            "site",
            F.col("archive_name").alias("file_name"),
            "row_seq",
            "header",
            "cells",
            "row_count",
        )
        .withColumn("error", F.lit(None).cast("string"))
    )


def read_download(store: Store, site: str, archive_name: str | None) -> DataFrame:
    """Read an archived workbook's `row_seq`, `header` and `cells`. Empty if `archive_name` is None (no predecessor)."""
    is_requested = (F.col("site") == site) & (F.col("file_name") == archive_name)
    return (
        read_archived_workbooks(store)
        .where(is_requested)
        .where("row_seq > 0")
        .select("row_seq", "header", "cells")
    )
