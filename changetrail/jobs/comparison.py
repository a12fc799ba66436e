"""Collapse and compare all snapshots in an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.jobs.reporting import logger, report_problems, require_valid_snapshot
from changetrail.operators import sheets
from changetrail.operators.changelog import build_changelog, sort_changelog
from changetrail.operators.snapshots import Snapshots, check_headers, clean_lines
from changetrail.settings import Headers
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store


def find_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return the exports that fail header validation, with their missing columns."""
    return (
        check_headers(exports)
        .where("NOT is_valid")
        .select("snapshot_id", "missing_columns")
    )


def _write_collapsed(
    snapshots: Snapshots, skipped: DataFrame, store: Store, file_format: str
) -> None:
    require_valid_snapshot(store, snapshots.timeline, skipped)
    collapsed = snapshots.collapse()
    if file_format == "csv":
        json_columns = {
            name: F.to_json(name) for name in collapsed.columns if name == "other_cells"
        }
        collapsed = collapsed.drop("parts").withColumns(json_columns)
    store.replace("collapsed", collapsed, file_format=file_format)


def _get_status_states(
    snapshots: Snapshots, store: Store, file_format: str
) -> DataFrame:
    """Return the status `states`. For Parquet, read only the needed `collapsed` columns to avoid rescanning the lines.

    Multiline CSV is not splittable and does not support column pruning, so it is never read back here.
    """
    if file_format != "parquet":
        return snapshots.states("status")
    join_keys = [*snapshots.series, "snapshot_id"]
    statuses = store.read("collapsed").select(*snapshots.key, "snapshot_id", "status")
    return statuses.join(
        snapshots.timeline.select(*join_keys, "snapshot_no"), join_keys
    ).drop("snapshot_id")


def _write_comparison(
    snapshots: Snapshots,
    skipped: DataFrame,
    store: Store,
    file_format: str,
    member_column: str = "part_number",
) -> DataFrame:
    with store.transaction():
        _write_collapsed(snapshots, skipped, store, file_format)
        states = _get_status_states(snapshots, store, file_format)
        changelog = sort_changelog(
            build_changelog(snapshots, states), snapshots.series, snapshots.quote_key
        )
        store.replace(
            "changelog",
            changelog.withColumnRenamed("part_number", member_column),
            file_format=file_format,
        )
        stored_changelog = store.read("changelog")
        if stored_changelog.isEmpty():
            logger.info("The snapshots do not differ, so no changelog is published")
            store.drop("changelog")
        return stored_changelog


def write_collapsed(
    lines: DataFrame, exports: DataFrame, store: Store, file_format: str = "parquet"
) -> None:
    """Write one row per valid snapshot and quote version to `collapsed`, and list invalid exports in `skipped`.

    CSV does not support complex types, so parts are written only as `parts_text` and the cell map as JSON.
    """
    with store.transaction():
        _write_collapsed(
            Snapshots.from_exports(lines, exports),
            find_invalid_exports(exports),
            store,
            file_format,
        )


def write_changelog(
    lines: DataFrame, exports: DataFrame, store: Store, file_format: str = "parquet"
) -> DataFrame:
    """Write the `write_collapsed` tables plus the sorted `changelog`, unless it is empty. Return the changelog."""
    return _write_comparison(
        Snapshots.from_exports(lines, exports),
        find_invalid_exports(exports),
        store,
        file_format,
    )


def write_site_changelogs(
    decoded_workbooks: DataFrame,
    store: Store,
    file_format: str = "parquet",
    headers: Headers = Headers(),
) -> DataFrame:
    """Like `write_changelog`, but for decoded workbooks with the given `headers`, compared per site in file name order.

    All extra columns are preserved in the `other_cells` map of `collapsed`; see `sheets.flatten_site_cells`.
    Valid workbooks missing the status header are listed in `without_status`.
    """
    decoded = materialize(decoded_workbooks)
    manifest = sheets.build_workbook_manifest(
        decoded, headers.required, headers.status_header
    )
    lines = clean_lines(
        sheets.extract_quote_lines(decoded, headers).withColumnRenamed(
            "file_name", "snapshot_id"
        )
    )
    workbooks = manifest.selectExpr(
        "site", "file_name AS snapshot_id", "is_valid", "has_status"
    )
    snapshots = Snapshots.from_manifest(lines, workbooks, ["site"], list(headers.key))
    with store.transaction():
        skipped = sheets.get_invalid_workbooks(manifest)
        changelog = _write_comparison(
            snapshots, skipped, store, file_format, headers.member_column
        )
        report_problems(
            store,
            "without_status",
            manifest.where("is_valid AND NOT has_status").select(*sheets.FILE_KEY),
        )
        return changelog
