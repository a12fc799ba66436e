"""Queries on the sites' archived and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics.broken_exports import MAX_MISSING_SHARE
from changetrail.jobs import (
    archive,
    collapsed_sheets,
    comparison,
    landing,
    site_archive,
)
from changetrail.plans.inputs import Inputs, open_store
from changetrail.settings import Headers
from changetrail.sources.workbooks import decode_workbooks

QUOTES_PER_OPPORTUNITY = Headers(
    ("Opportunity Number",), member_header="Quote Number", status_header="Discount %"
)


def validate_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a manifest recording which archived workbooks can be read and compared."""
    store = open_store(spark, output)
    landing.write_workbook_manifest(Inputs(spark, data_dir).archive_files(), store)
    return store.read("manifest").drop("error")


def scan_snapshot_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid archived workbooks into one table of quote lines, preserving unknown columns."""
    store = open_store(spark, output)
    landing.land_snapshot_workbooks(Inputs(spark, data_dir).archive_files(), store)
    return store.read("lines")


def scan_key_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest downloaded key reports as typed rows and flag the latest report for each site."""
    store = open_store(spark, output)
    landing.land_key_workbooks(Inputs(spark, data_dir).downloads(), store)
    return store.read("key_rows")


def load_zipped_key_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest zipped CSV key exports as typed rows, tagged with their load date."""
    store = open_store(spark, output)
    landing.land_zipped_exports(Inputs(spark, data_dir).downloads(), store)
    return store.read("key_rows")


def archive_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each downloaded workbook by download time and record the site's previous workbook."""
    store = open_store(spark, output)
    archive.archive_downloads(Inputs(spark, data_dir).downloads(), store)
    return archive.read_download_log(store)


def snapshot_changelog_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    headers: Headers = Headers(),
) -> DataFrame:
    """Validate, collapse and compare the workbooks in every site's archive."""
    workbooks_df = decode_workbooks(Inputs(spark, data_dir).archive_files())
    return comparison.write_site_changelogs(
        workbooks_df, open_store(spark, output), headers=headers
    )


def configured_changelog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    headers: Headers = QUOTES_PER_OPPORTUNITY,
) -> DataFrame:
    """Build a changelog using custom headers, by default tracking each opportunity's quotes and discount."""
    return snapshot_changelog_from_files(spark, data_dir, output, headers)


def publish_collapsed_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    headers: Headers = Headers(),
) -> DataFrame:
    """Write each site's collapsed workbooks as one CSV with a column per header, then read back the result."""
    store = open_store(spark, output)
    collapsed_sheets.write_collapsed_sheets(
        decode_workbooks(Inputs(spark, data_dir).archive_files()), store, headers
    )
    return collapsed_sheets.read_collapsed_sheets(store)


def withdraw_broken_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_missing_share: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Store the site archives, quarantine empty and incomplete exports, and return the changelog corrections."""
    store = open_store(spark, output)
    with store.transaction():
        site_archive.store_site_archives(
            decode_workbooks(Inputs(spark, data_dir).archive_files()), store
        )
        site_archive.withdraw_broken_exports(store, max_missing_share)
    return store.read("corrections")
