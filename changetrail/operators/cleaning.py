"""Transform raw audit cells into cleaned edits.

The order of the steps affects the result. Values are truncated before noise is filtered, numbers are
normalised before deduplication, and fallback date formats are tried only after deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.dates import parse_fallback_timestamp, strict_timestamp
from changetrail.functions.text import (
    collapse_whitespace,
    nullify_placeholders,
    shorten,
    unescape_markup,
)
from changetrail.functions.values import (
    NOISE_WORDS,
    contains_word,
    is_noise,
    is_zero,
    value_number,
    value_text,
)
from changetrail.operators.keys import enrich
from changetrail.operators.rows import add_columns_with_pushdown_barrier
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS, VALUE_COLUMNS
from changetrail.settings import Cleaning

RAW_VALUE_COLUMNS = ("original_value", "new_value")
CHANGE_COLUMNS = ("attribute", *RAW_VALUE_COLUMNS)
FEED_TEXT_COLUMNS = ("action_user", "action_date_raw", *CHANGE_COLUMNS)
ROW_KEY = ("transaction_id", "row_seq")

# Rows that match on these columns are duplicates. Dates are compared as timestamps if they match the
# portal's own formats and as text otherwise, so edits with different unparseable dates remain distinct.
EDIT_DEDUP_KEY = ("attribute", "strict_ts", "unparsed_date", *VALUE_COLUMNS)


def clean_cells(
    df: DataFrame,
    columns: Sequence[str] = FEED_TEXT_COLUMNS,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Collapse whitespace, unescape markup and replace placeholders with null."""
    normalised = df.withColumns(
        {name: unescape_markup(collapse_whitespace(F.col(name))) for name in columns}
    )
    cleaned = normalised.withColumns(
        {
            name: nullify_placeholders(F.col(name), cleaning.placeholders)
            for name in columns
        }
    )
    return add_columns_with_pushdown_barrier(cleaned, *CHANGE_COLUMNS)


def is_empty_change() -> Column:
    """Check whether the attribute and both values are null."""
    return F.coalesce(*CHANGE_COLUMNS).isNull()


def is_noise_change(noise_words: Sequence[str] = NOISE_WORDS) -> Column:
    """Check whether both values are missing or system noise."""
    return is_noise(F.col("original_value"), noise_words) & is_noise(
        F.col("new_value"), noise_words
    )


def is_unset_to_zero() -> Column:
    """Check whether the portal defaulted an unset field to zero. A null original value does not count as unset."""
    return contains_word(F.col("original_value"), ["nothing"]) & is_zero(
        F.col("new_value")
    )


def shorten_values(df: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Truncate values that exceed the length limit. The attribute is not truncated."""
    return df.withColumns(
        {name: shorten(F.col(name), cleaning.cut_length) for name in RAW_VALUE_COLUMNS}
    )


def clean_feed(raw_changes: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Clean the audit feed, drop empty rows and truncate values to match the page parser's output.

    Redelivered rows are kept because most callers deduplicate them in their own aggregation.
    """
    return shorten_values(
        clean_cells(raw_changes, FEED_TEXT_COLUMNS, cleaning).where(~is_empty_change()),
        cleaning,
    )


def split_values(changes: DataFrame) -> DataFrame:
    """Parse each value into either a numeric or a text column, so that '007' equals '7.0'."""
    values = {side: F.col(f"{side}_value") for side in ("original", "new")}
    parsed = changes.withColumns(
        {f"{side}_num": value_number(value) for side, value in values.items()}
    )
    return parsed.withColumns(
        {
            f"{side}_text": value_text(v, F.col(f"{side}_num"))
            for side, v in values.items()
        }
    )


def filter_meaningful_edits(
    changes: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Filter noise from cleaned changes and replace the raw date and values with the `EDIT_DEDUP_KEY` columns."""
    filtered = changes.where(
        ~is_noise_change(cleaning.noise_words) & ~is_unset_to_zero()
    )
    parsed = (
        split_values(filtered)
        .withColumn("strict_ts", strict_timestamp(F.col("action_date_raw")))
        .withColumn(
            "unparsed_date",
            F.when(F.col("strict_ts").isNull(), F.col("action_date_raw")),
        )
    )
    return add_columns_with_pushdown_barrier(
        parsed.drop("action_date_raw", *RAW_VALUE_COLUMNS),
        "strict_ts",
        "unparsed_date",
        *VALUE_COLUMNS,
    )


def with_action_time(edits: DataFrame) -> DataFrame:
    """Add `action_ts`, parsed from any supported date format. Edits with an unparseable date are kept."""
    return edits.withColumn(
        "action_ts",
        F.coalesce("strict_ts", parse_fallback_timestamp(F.col("unparsed_date"))),
    )


def build_edit_log(
    raw_changes: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return the distinct edits per transaction, each with the `row_seq`, `action_seq` and user of its first row."""
    edits = (
        filter_meaningful_edits(clean_feed(raw_changes, cleaning), cleaning)
        .groupBy("transaction_id", *EDIT_DEDUP_KEY)
        .agg(
            F.min_by("action_seq", "row_seq").alias("action_seq"),
            F.min_by("action_user", "row_seq").alias("action_user"),
            F.min("row_seq").alias("row_seq"),
        )
    )
    return with_action_time(edits).select(
        *ROW_KEY, "action_seq", "action_user", "action_ts", "attribute", *VALUE_COLUMNS
    )


def deduplicate_edits(
    enriched_edits: DataFrame, per: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate edits across all transactions of a quote to produce the change history rows.

    Edits with different date strings that match only a fallback format remain distinct, so the output can contain
    duplicates. Each boolean column in `flags` is true if it is true for any of the merged edits.
    """
    dedup_key = *per, *EDIT_DEDUP_KEY, *QUOTE_COLUMNS
    if flags:
        deduplicated = enriched_edits.groupBy(*dedup_key).agg(
            *[F.bool_or(flag).alias(flag) for flag in flags]
        )
    else:
        deduplicated = enriched_edits.select(*dedup_key).distinct()
    return with_action_time(deduplicated).select(*per, *HISTORY_COLUMNS, *flags)


def build_history(
    changes: DataFrame,
    lookup: DataFrame,
    per: Sequence[str] = (),
    cleaning: Cleaning = Cleaning(),
    merge: bool = True,
) -> DataFrame:
    """Build the change history from parsed pages or the cleaned feed, for each `per` group of the lookup.

    With `merge=False` the caller must run `deduplicate_edits`, which lets several histories share its shuffle.
    """
    edits = enrich(filter_meaningful_edits(changes, cleaning), lookup)
    return deduplicate_edits(edits, per) if merge else edits


def sort_history(history: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sort edits oldest first, with undated edits last. Other columns break ties so tied rows can span partitions."""
    return history.orderBy(*per, *map(F.asc_nulls_last, HISTORY_COLUMNS))
