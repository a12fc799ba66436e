"""One query per step of the change history pipeline, for inspecting intermediate results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.analytics.feed_quality import deduplicate_feed_rows
from changetrail.functions import dates, text, values
from changetrail.jobs import history, page_export
from changetrail.operators import cleaning, keys, pages, sheets
from changetrail.operators.cleaning import CHANGE_COLUMNS, RAW_VALUE_COLUMNS, ROW_KEY
from changetrail.plans.inputs import Inputs, open_store
from changetrail.schemas import QUOTE_COLUMNS, VALUE_COLUMNS
from changetrail.sources.html_tables import decode_pages
from changetrail.sources.workbooks import decode_workbooks
from changetrail.sources.zipped_csv import decode_zipped_csv


def _read_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).feed().select(*ROW_KEY, *CHANGE_COLUMNS)


def _read_clean_cells(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_feed_rows(Inputs(spark, data_dir).feed(), *columns)


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.classify_tables(
        Inputs(spark, data_dir).pages().select("file_name", "content")
    )


def scan_xlsx_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every downloaded workbook as a header and rows of text cells."""
    rows = decode_workbooks(Inputs(spark, data_dir).downloads()).where("row_seq > 0")
    return rows.select(*sheets.FILE_KEY, "row_seq", "header", "cells")


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every CSV file in the downloaded zip files as a header and rows of text cells."""
    rows = decode_zipped_csv(Inputs(spark, data_dir).downloads()).where("row_seq > 0")
    return rows.select(*sheets.FILE_KEY, "member", "row_seq", "header", "cells")


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently downloaded workbook for each site."""
    return sheets.get_latest_workbooks(Inputs(spark, data_dir).table("download_files"))


def filter_sales_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the key report rows whose classification is exactly 'Sales'."""
    return keys.filter_sales_rows(Inputs(spark, data_dir).table("key_report_rows"))


def normalize_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key report row's raw transaction ID alongside the trimmed join key."""
    rows = (
        Inputs(spark, data_dir)
        .table("key_report_rows")
        .select("report_name", "row_seq", "transaction_id")
    )
    return rows.withColumn("clean_id", text.clean_identifier(F.col("transaction_id")))


def project_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction-to-quote lookup for every key report, not just the latest."""
    return keys.build_lookup(
        Inputs(spark, data_dir).table("key_report_rows"), per=["report_name"]
    )


def source_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the transaction ID from each saved file's name."""
    files = Inputs(spark, data_dir).table("history_pages")
    return files.select(
        "file_name", text.file_stem(F.col("file_name")).alias("transaction_id")
    )


def select_keyed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages of Sales transactions, the only ones that need parsing."""
    inputs = Inputs(spark, data_dir)
    return keys.filter_pages_by_lookup(
        inputs.table("history_pages").drop("content"), inputs.lookup()
    )


def scan_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page as UTF-8, counting its tables and the invalid bytes dropped."""
    decoded_pages = decode_pages(
        Inputs(spark, data_dir).pages(required=True).select("file_name", "content")
    )
    return decoded_pages.selectExpr(
        "file_name", "array_size(tables) - 1L AS table_count", "dropped_bytes"
    )


def extract_action_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw date string from each action table."""
    action_tables = _tables(spark, data_dir).where(F.col("kind") == pages.ACTION)
    return action_tables.select("file_name", "table_seq", "date_text")


def detect_change_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that wrap a change grid, with their edit counts."""
    change_tables = _tables(spark, data_dir).where(F.col("kind") == pages.CHANGES)
    return change_tables.select("file_name", "table_seq", "edit_count")


def carry_action_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill action dates onto the change tables within each page."""
    change_tables = _tables(spark, data_dir).where(F.col("kind") == pages.CHANGES)
    return change_tables.select("file_name", "table_seq", "action_date_raw")


def explode_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each change table into one row per edit, reading cells by position."""
    decoded_pages = decode_pages(
        Inputs(spark, data_dir).pages().select("file_name", "content")
    )
    edits = pages.read_edits(
        decoded_pages, replace(pages.HISTORY_RULES, shorten_values=False)
    )
    return edits.select("file_name", "table_seq", *CHANGE_COLUMNS)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the feed's cells and collapse consecutive whitespace to a single space."""
    collapsed_columns = {
        name: text.collapse_whitespace(F.col(name)) for name in CHANGE_COLUMNS
    }
    return _read_raw_cells(spark, data_dir).withColumns(collapsed_columns)


def unescape_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the backslashes that the portal uses to escape markup in the feed's cells."""
    unescaped_columns = {
        name: text.unescape_markup(F.col(name)) for name in CHANGE_COLUMNS
    }
    return _read_raw_cells(spark, data_dir).withColumns(unescaped_columns)


def nullify_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's cells, replacing placeholder-only values with null."""
    return cleaning.clean_cells(_read_raw_cells(spark, data_dir), CHANGE_COLUMNS)


def drop_empty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the cleaned rows that have neither an attribute nor a value."""
    return nullify_placeholders(spark, data_dir).where(~cleaning.is_empty_change())


def truncate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate cleaned values that exceed the history's length limit."""
    return cleaning.shorten_values(nullify_placeholders(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date using only the portal's formats, giving the timestamp used for deduplication."""
    rows = _read_clean_cells(spark, data_dir, "action_date_raw")
    return rows.withColumn(
        "strict_ts", dates.strict_timestamp(F.col("action_date_raw"))
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date using any known format, giving the timestamp shown in the history."""
    rows = _read_clean_cells(spark, data_dir, "action_date_raw")
    return rows.withColumn(
        "action_ts", dates.lenient_timestamp(F.col("action_date_raw"))
    )


def is_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag original and new values that are missing or system noise."""
    flags = {
        f"{side}_is_noise": values.is_noise(F.col(f"{side}_value"))
        for side in ("original", "new")
    }
    return _read_clean_cells(spark, data_dir, *RAW_VALUE_COLUMNS).withColumns(flags)


def is_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows whose new value represents zero."""
    return _read_clean_cells(spark, data_dir, "new_value").withColumn(
        "is_zero", values.is_zero(F.col("new_value"))
    )


def drop_noise_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows in which both values are noise."""
    return _read_clean_cells(spark, data_dir, *CHANGE_COLUMNS).where(
        ~cleaning.is_noise_change()
    )


def drop_nothing_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows that change an unset field to zero."""
    return _read_clean_cells(spark, data_dir, *CHANGE_COLUMNS).where(
        ~cleaning.is_unset_to_zero()
    )


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's values into numeric and text columns."""
    return cleaning.split_values(
        _read_clean_cells(spark, data_dir, *RAW_VALUE_COLUMNS)
    ).select(*ROW_KEY, *VALUE_COLUMNS)


def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the quote columns onto the cleaned rows of Sales transactions."""
    enriched = keys.enrich(
        _read_clean_cells(spark, data_dir, *CHANGE_COLUMNS),
        Inputs(spark, data_dir).lookup(),
    )
    return enriched.select(*ROW_KEY, *CHANGE_COLUMNS, *QUOTE_COLUMNS)


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edits per quote, producing the unsorted feed history."""
    return Inputs(spark, data_dir).feed_history()


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one history from the union of the pages and the feed, since each covers only some transactions."""
    inputs = Inputs(spark, data_dir)
    columns = ["transaction_id", "action_date_raw", *CHANGE_COLUMNS]
    page_edits = pages.parse_pages(inputs.pages())
    feed_edits = cleaning.clean_feed(inputs.feed())
    return cleaning.build_history(
        page_edits.select(columns).union(feed_edits.select(columns)), inputs.lookup()
    )


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the feed history by timestamp, nulls last."""
    return cleaning.sort_history(Inputs(spark, data_dir).feed_history())


def write_history_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed history as CSV with a header."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    history.write_feed_history(inputs.feed(), inputs.lookup(), store, file_format="csv")
    return store.read("history")


def write_per_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the pages and return the run's page manifest, including pages with no edits."""
    store = open_store(spark, output)
    run = page_export.export_pages(Inputs(spark, data_dir).pages(required=True), store)
    return page_export.list_pages(store, run)
