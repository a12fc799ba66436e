"""Queries that clean and profile the raw audit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics import date_recovery, feed_quality, noise_discovery
from changetrail.jobs import history, restating
from changetrail.operators.cleaning import FEED_TEXT_COLUMNS
from changetrail.plans.inputs import Inputs, open_store
from changetrail.settings import Cleaning

# Extends the default config with service quotes, two placeholders, a "recalc" noise word and a higher length limit.
EXTENDED_CLEANING = Cleaning(
    classifications=(*Cleaning.classifications, "Service"),
    placeholders=(*Cleaning.placeholders, "NULL", "-"),
    noise_words=(*Cleaning.noise_words, "recalc"),
    cut_length=80,
)


def clean_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Build an enriched, deduplicated, chronological change history from the feed, with noise removed."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    history.write_feed_history(inputs.feed(), inputs.lookup(), store, cleaning)
    return store.read("history")


def reclean_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = EXTENDED_CLEANING,
) -> DataFrame:
    """Rebuild the page and feed histories with a different cleaning config, and list added and removed rows."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    report_tables = inputs.table("key_reports"), inputs.table("key_report_rows")
    restating.reclean(inputs.pages(), inputs.feed(), *report_tables, store, cleaning)
    return store.read("differences")


def clean_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the feed's cells, handling whitespace, escaped markup, placeholders, empty rows and long values."""
    return feed_quality.deduplicate_feed_rows(
        Inputs(spark, data_dir).feed(), "action_seq", *FEED_TEXT_COLUMNS
    )


def clean_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's edits per transaction, preserving their order and user."""
    return Inputs(spark, data_dir).edits()


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down the raw rows by the cleaning rule that rejects them, and quarantine the rejected rows."""
    store = open_store(spark, output)
    history.write_quarantine(Inputs(spark, data_dir).feed(), store)
    return store.read("funnel")


def parse_action_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date string in strict and lenient mode, showing which fail to parse."""
    return feed_quality.profile_dates(Inputs(spark, data_dir).feed())


def recover_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates that match no known format, inferring each format from when its rows were received."""
    return date_recovery.recover_dates(Inputs(spark, data_dir).feed())


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each audit value as noise, zero, number or text."""
    return feed_quality.profile_values(Inputs(spark, data_dir).feed())


def frequent_value_changes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent changes, which are likely candidates for new noise rules."""
    return feed_quality.find_frequent_changes(Inputs(spark, data_dir).feed(), min_share)


def discover_noise_values(
    spark: SparkSession, data_dir: str, min_transactions: int = 5
) -> DataFrame:
    """Find likely placeholders and system-generated edits that the static noise words miss."""
    return noise_discovery.propose_noise_rules(
        Inputs(spark, data_dir).edits(), min_transactions
    )
