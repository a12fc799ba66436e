"""Queries on the saved history pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import page_quality, refetching
from changetrail.jobs import history, page_export
from changetrail.operators.cleaning import CHANGE_COLUMNS
from changetrail.operators.history_layouts import CLASSIC
from changetrail.operators.pages import parse_pages
from changetrail.plans.inputs import Inputs, open_store
from changetrail.schemas import QUOTE_COLUMNS
from changetrail.settings import Cleaning


def change_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Build a cleaned, chronological history from the saved pages and latest key report, and write it as CSV."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    history.write_page_history(
        inputs.pages(required=True), inputs.lookup(), store, cleaning
    )
    return store.read("history")


def change_history_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Write each site's change history as CSV, using its latest downloaded workbook as the key report."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    history.write_site_histories(
        inputs.downloads(), inputs.pages(required=True), store, cleaning
    )
    return store.read("history")


def publish_history_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Write the pages' change history as CSV with one Original Value and one New Value column, as on the pages."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    history.write_page_history(
        inputs.pages(required=True), inputs.lookup(), store, cleaning, CLASSIC
    )
    return store.read("history").toDF("timestamp_text", *CHANGE_COLUMNS, *QUOTE_COLUMNS)


def parse_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dated field edits from every page, before noise filtering."""
    return parse_pages(Inputs(spark, data_dir).pages(required=True))


def export_page_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every page's untruncated edits as a new run, leaving earlier runs unchanged."""
    store = open_store(spark, output)
    run = page_export.export_pages(Inputs(spark, data_dir).pages(required=True), store)
    return page_export.read_run(store, run)


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables on every page, classified as action, change or other."""
    return page_quality.table_inventory(Inputs(spark, data_dir).pages())


def extract_page_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List who saved each transaction and when, including saves with no changes."""
    return page_quality.extract_actions(Inputs(spark, data_dir).pages())


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted rows per page, including empty pages, with a grand total."""
    return page_quality.row_counts(Inputs(spark, data_dir).pages())


def page_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages where parsing silently drops bytes, grids or dates."""
    return page_quality.find_extraction_losses(Inputs(spark, data_dir).pages())


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Sales transactions whose pages need fetching, to avoid a full refetch."""
    inputs = Inputs(spark, data_dir)
    page_versions = inputs.pages().unionByName(
        inputs.refetches(), allowMissingColumns=True
    )
    return refetching.build_fetch_list(
        inputs.lookup(), page_versions, inputs.table("raw_changes"), inputs.snapshots()
    )


def lost_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits present in an earlier page version but missing from the latest, which a refresh would drop."""
    inputs = Inputs(spark, data_dir)
    return refetching.find_lost_edits(inputs.pages(), inputs.refetches())
