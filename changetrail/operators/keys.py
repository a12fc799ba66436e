"""Build and apply the lookup table that maps transaction ids to quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.text import clean_identifier, file_stem
from changetrail.operators.joins import MAX_BROADCAST_BYTES, join_on, prefilter_by_keys
from changetrail.schemas import QUOTE_COLUMNS
from changetrail.settings import Cleaning
from changetrail.sources.html_tables import only_pages


def filter_sales_rows(
    report_rows: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Keep rows with a tracked classification. Matching is case- and whitespace-sensitive."""
    return report_rows.where(
        F.col("classification").isin(list(cleaning.classifications))
    )


def with_clean_ids(report_rows: DataFrame) -> DataFrame:
    """Trim transaction ids and drop rows without one."""
    cleaned = report_rows.withColumn(
        "transaction_id", clean_identifier(F.col("transaction_id"))
    )
    return cleaned.where(F.col("transaction_id").isNotNull())


def build_lookup(
    report_rows: DataFrame, per: Sequence[str] = (), cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return the last row of each Sales transaction, including its nulls, in each report identified by `per`."""
    return (
        with_clean_ids(filter_sales_rows(report_rows, cleaning))
        .groupBy(*per, "transaction_id")
        .agg(F.max_by(F.struct(*QUOTE_COLUMNS), "row_seq").alias("quote"))
        .select(*per, "transaction_id", "quote.*")
    )


def build_latest_lookup(
    report_rows: DataFrame, reports: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Build the lookup from the most recently created report, even if it is empty. Only its rows are scanned."""
    latest_report = reports.select(
        F.max_by("report_name", F.struct("created_at", "report_name"))
    ).scalar()
    return build_lookup(
        report_rows.where(F.col("report_name") == latest_report), cleaning=cleaning
    )


def enrich(changes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the `lookup` columns to the changes with an inner join on `transaction_id`."""
    return join_on(changes, lookup, ["transaction_id"])


def filter_pages_by_lookup(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep pages whose file stem matches a transaction id in `lookup`."""
    return only_pages(pages).join(
        lookup, file_stem(F.col("file_name")) == F.col("transaction_id"), "semi"
    )


def skip_unkeyed_pages(
    pages: DataFrame, lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Prefilter pages, without shuffling them, to avoid parsing those that `enrich` would drop.

    If the lookup is very large, some unmatched pages pass the filter.
    """
    return prefilter_by_keys(
        pages,
        [file_stem(F.col("file_name"))],
        lookup.select("transaction_id"),
        max_bytes,
    )
