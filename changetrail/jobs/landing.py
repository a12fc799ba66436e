"""Ingest workbooks and zip files into landing tables. Each file is decoded once, and corrupt files never fail a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.dates import format_date_stamp
from changetrail.jobs.reporting import report_problems
from changetrail.operators import sheets
from changetrail.operators.joins import join_on
from changetrail.operators.sheets import FILE_KEY
from changetrail.schemas import KEY_HEADERS
from changetrail.sources.workbooks import decode_workbooks
from changetrail.sources.zipped_csv import decode_zipped_csv
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store


def write_workbook_manifest(archive_files: DataFrame, store: Store) -> None:
    """Validate every archived workbook and write the results to `manifest`."""
    decoded = decode_workbooks(
        archive_files.select(*FILE_KEY, "content"), with_rows=False
    )
    manifest = sheets.build_workbook_manifest(decoded).select(
        *FILE_KEY,
        "is_readable",
        "header",
        "missing_columns",
        "is_valid",
        "has_status",
        "row_count",
        "error",
    )
    store.replace("manifest", manifest)


def land_snapshot_workbooks(archive_files: DataFrame, store: Store) -> None:
    """Write the rows of valid workbooks to `lines`, and list invalid workbooks in `skipped`.

    Values from unrecognized columns are preserved in `other_cells` as sorted 'header=cell' strings.
    """
    decoded = materialize(decode_workbooks(archive_files.select(*FILE_KEY, "content")))
    serialized_cells = F.transform(
        F.map_entries("other_cells"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    with store.transaction():
        report_problems(
            store,
            "skipped",
            sheets.get_invalid_workbooks(sheets.build_workbook_manifest(decoded)),
        )
        store.replace(
            "lines",
            sheets.extract_quote_lines(decoded).withColumn(
                "other_cells", F.sort_array(serialized_cells)
            ),
        )


def land_key_workbooks(downloads: DataFrame, store: Store) -> None:
    """Write the rows of all readable key reports to `key_rows`, flagging each site's latest report with `is_latest`.

    Workbooks that are unreadable or missing a required header are listed in `problems`.
    """
    decoded = materialize(
        decode_workbooks(downloads.select(*FILE_KEY, "created_at", "content"))
    )
    manifest = sheets.build_workbook_manifest(decoded, list(KEY_HEADERS.values()))
    latest_workbooks = sheets.get_latest_workbooks(manifest).select(
        *FILE_KEY, F.lit(True).alias("is_latest")
    )
    rows = join_on(
        sheets.key_rows(decoded, *FILE_KEY), latest_workbooks, FILE_KEY, "left"
    ).fillna({"is_latest": False})
    with store.transaction():
        report_problems(store, "problems", sheets.get_invalid_workbooks(manifest))
        store.replace("key_rows", rows)


def land_zipped_exports(downloads: DataFrame, store: Store) -> None:
    """Write the rows of zipped CSV key exports to `key_rows`, partitioned by a `label` derived from the load date.

    Zip files that cannot be read are listed in `unreadable`.
    """
    decoded = materialize(
        decode_zipped_csv(downloads.select(*FILE_KEY, "created_at", "content"))
    )
    label = F.format_string("KEY_%s.csv", format_date_stamp(F.col("created_at"))).alias(
        "label"
    )
    rows = sheets.key_rows(decoded, *FILE_KEY, "member", label)
    with store.transaction():
        report_problems(
            store, "unreadable", decoded.where("row_seq = 0").select(*FILE_KEY, "error")
        )
        store.replace("key_rows", rows.hint("rebalance", "label"), partition_by="label")
