"""Check the key reports for internal conflicts and mismatches with the audit data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.text import file_stem
from changetrail.operators.keys import filter_sales_rows, with_clean_ids
from changetrail.schemas import QUOTE_COLUMNS
from changetrail.sources.html_tables import only_pages


def find_key_conflicts(report_rows: DataFrame) -> DataFrame:
    """Find transactions with conflicting Sales rows within a report. The lookup would hide these conflicts."""
    variants = (
        with_clean_ids(filter_sales_rows(report_rows))
        .groupBy("report_name", "transaction_id", *QUOTE_COLUMNS)
        .agg(
            F.count_distinct("row_seq").alias("rows"), F.max("row_seq").alias("row_seq")
        )
    )
    # Wrap each column in a struct so that min and max treat null as a distinct value.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in QUOTE_COLUMNS
    ]
    return (
        variants.groupBy("report_name", "transaction_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.array(*differing_columns).alias("differing_columns"),
            F.max("row_seq").alias("winning_row_seq"),
        )
        .where("variant_count > 1")
        .withColumn("differing_columns", F.array_compact("differing_columns"))
    )


def check_key_coverage(
    lookup: DataFrame, pages: DataFrame, raw_changes: DataFrame
) -> DataFrame:
    """Classify each transaction as 'covered', 'missing' (not yet fetched) or 'orphan' (audit data without a key)."""
    lookup_keys = lookup.select(
        "transaction_id", "owner", F.lit(True).alias("is_keyed")
    )
    pages_by_transaction = only_pages(pages).groupBy(
        file_stem(F.col("file_name")).alias("transaction_id")
    )
    row_counts = raw_changes.groupBy("transaction_id").agg(
        F.count_distinct("row_seq").alias("raw_row_count")
    )
    coverage = (
        F.when(F.col("is_keyed").isNull(), "orphan")
        .when(F.col("page_count") + F.col("raw_row_count") == 0, "missing")
        .otherwise("covered")
    )
    return (
        lookup_keys.join(
            pages_by_transaction.agg(F.count("*").alias("page_count")),
            "transaction_id",
            "full",
        )
        .join(row_counts, "transaction_id", "full")
        .fillna(0, ["page_count", "raw_row_count"])
        .select(
            "transaction_id",
            coverage.alias("coverage"),
            "page_count",
            "raw_row_count",
            "owner",
        )
    )
