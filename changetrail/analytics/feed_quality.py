"""Data profiling and cleaning metrics for the raw audit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.dates import lenient_timestamp, strict_timestamp
from changetrail.functions.values import is_noise, is_zero, value_number, value_text
from changetrail.operators import cleaning
from changetrail.operators.cleaning import CHANGE_COLUMNS, RAW_VALUE_COLUMNS, ROW_KEY
from changetrail.operators.rows import explode_non_null_structs, repeat_rows
from changetrail.storage.scratch import checkpoint

KEPT = "kept"


def deduplicate_feed_rows(raw_changes: DataFrame, *columns: str) -> DataFrame:
    """Return the row key and cleaned `columns` of each non-empty feed row, deduplicating redelivered rows."""
    return cleaning.clean_feed(raw_changes).select(*ROW_KEY, *columns).distinct()


def profile_dates(raw_changes: DataFrame) -> DataFrame:
    """Return each date string with its strict and lenient parse results, to identify unsupported formats."""
    date_text = F.col("action_date_raw")
    raw_dates = deduplicate_feed_rows(raw_changes, "action_date_raw").where(
        date_text.isNotNull()
    )
    return raw_dates.groupBy(date_text).agg(
        strict_timestamp(date_text).alias("strict_ts"),
        lenient_timestamp(date_text).alias("action_ts"),
        F.count("*").alias("row_count"),
    )


def profile_values(raw_changes: DataFrame) -> DataFrame:
    """Return each distinct original or new value with its frequency and how the cleaning rules classify it."""
    value = F.col("value")
    values = deduplicate_feed_rows(raw_changes, *RAW_VALUE_COLUMNS).select(
        F.explode(F.array(*RAW_VALUE_COLUMNS)).alias("value")
    )
    return (
        values.where(value.isNotNull())
        .groupBy(value)
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "is_noise": is_noise(value),
                "is_zero": is_zero(value),
                "value_num": value_number(value),
            }
        )
        .withColumn("value_text", value_text(value, F.col("value_num")))
    )


def find_frequent_changes(
    raw_changes: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return exact counts of the changes, including noise, that make up at least `min_share` of the feed."""
    changes = deduplicate_feed_rows(raw_changes, *CHANGE_COLUMNS)
    counts = checkpoint(
        changes.groupBy(*CHANGE_COLUMNS).agg(F.count("*").alias("row_count"))
    )
    return counts.where(
        F.col("row_count") / counts.select(F.sum("row_count")).scalar() >= min_share
    )


def daily_counts(raw_changes: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Count total and late-arriving rows per action date and field, including noise."""
    is_late = F.col("received_at") - F.col("action_ts") > F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    return (
        cleaning.clean_feed(raw_changes)
        .select(
            *ROW_KEY,
            "attribute",
            "received_at",
            lenient_timestamp(F.col("action_date_raw")).alias("action_ts"),
        )
        .dropDuplicates(list(ROW_KEY))
        .groupBy(F.col("action_ts").cast("date").alias("day"), "attribute")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def classify_cleaning_outcomes(raw_changes: DataFrame) -> DataFrame:
    """Return each unmodified row as a `raw` struct, with its cleaning `outcome` and number of `copies`.

    The outcome is the first match among 'redelivered', 'empty', 'noise', 'nothing_to_zero',
    'duplicate' and 'kept'. Identical rows are aggregated into a count, so a row delivered millions
    of times costs no more than any other.
    """
    columns = raw_changes.columns
    distinct_rows = (
        raw_changes.groupBy(columns)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("raw", F.struct(*columns))
    )
    cleaned = cleaning.shorten_values(
        cleaning.clean_cells(distinct_rows, CHANGE_COLUMNS)
    )
    retained_keys = cleaning.build_edit_log(raw_changes).select(
        *ROW_KEY, F.lit(True).alias("survives")
    )
    outcome = (
        F.when(F.col("survives"), KEPT)
        .when(cleaning.is_empty_change(), "empty")
        .when(cleaning.is_noise_change(), "noise")
        .when(cleaning.is_unset_to_zero(), "nothing_to_zero")
        .otherwise("duplicate")
    )
    first_delivery = F.expr("struct(first_outcome AS outcome, 1L AS copies)")
    redeliveries = F.expr(
        "if(deliveries > 1, struct('redelivered' AS outcome, deliveries - 1 AS copies), NULL)"
    )
    # Force a sort-merge join: the planner may underestimate the narrow key table, which covers nearly every row.
    classified = cleaned.join(
        retained_keys.hint("merge"), list(ROW_KEY), "left"
    ).withColumn("first_outcome", outcome)
    return classified.select(
        "raw", "attribute", explode_non_null_structs(first_delivery, redeliveries)
    )


def get_rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Return every copy of each raw row rejected during cleaning, unmodified, with its `outcome`."""
    rejected = outcomes.where(F.col("outcome") != KEPT).select(
        "raw.*", "outcome", "copies"
    )
    return repeat_rows(rejected, F.col("copies"), "copy").drop("copies", "copy")


def funnel_counts(outcomes: DataFrame) -> DataFrame:
    """Count rows and transactions per cleaned attribute and outcome. Row counts sum to the feed total."""
    return outcomes.groupBy("attribute", "outcome").agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct("raw.transaction_id").alias("transaction_count"),
    )
