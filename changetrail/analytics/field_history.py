"""Field-level change history for each transaction, derived from the edit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.dates import month_start, seconds_between
from changetrail.functions.values import value_struct, value_columns
from changetrail.operators.keys import enrich
from changetrail.operators.ordered import forward_fill, find_run_starts, with_previous
from changetrail.schemas import STATUS_ATTRIBUTE, VALUE_COLUMNS

FIELD_KEY = ("transaction_id", "attribute")
EDIT_ORDER = ("action_ts", "row_seq")
APPROVED_STATUSES = ("Approved", "Sent", "Won")


def filter_dated_edits(edits: DataFrame) -> DataFrame:
    """Keep edits with a non-null timestamp and attribute, both of which are required to build a field's history."""
    return edits.where("action_ts IS NOT NULL AND attribute IS NOT NULL")


def _with_previous_edit(edits: DataFrame) -> DataFrame:
    """Return dated edits with `original` and `new` value structs, and the field's preceding edit as `previous`."""
    values = [value_struct(side).alias(side) for side in ("original", "new")]
    edits = filter_dated_edits(edits).select(*FIELD_KEY, *EDIT_ORDER, *values)
    return with_previous(
        edits,
        FIELD_KEY,
        EDIT_ORDER,
        F.struct(*EDIT_ORDER, "original", "new"),
        "previous",
    )


def build_value_intervals(edits: DataFrame) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each field's values, using only the last edit per timestamp."""
    by_timestamp = filter_dated_edits(edits).groupBy(
        *FIELD_KEY, F.col("action_ts").alias("valid_from")
    )
    values = by_timestamp.agg(F.max_by(value_struct("new"), "row_seq").alias("value"))
    intervals = find_run_starts(
        values, FIELD_KEY, ["valid_from"], F.col("value"), until="valid_to"
    )
    return intervals.select(
        *FIELD_KEY, "valid_from", "valid_to", *value_columns(F.col("value"), "value")
    )


def get_state_as_of(edits: DataFrame, as_of_ts: str) -> DataFrame:
    """Return each audited field's value at `as_of_ts`, for transactions edited at or before that time.

    A field first edited later defaults to that edit's original value, with a null `set_at`.
    """
    as_of_sort_key = F.when(
        F.col("action_ts") <= F.lit(as_of_ts).cast("timestamp_ntz"),
        F.struct(*EDIT_ORDER),
    )
    latest_value = F.max_by(value_struct("new"), as_of_sort_key)
    initial_value = F.min_by(value_struct("original"), F.struct(*EDIT_ORDER))
    return (
        filter_dated_edits(edits)
        .groupBy(*FIELD_KEY)
        .agg(
            F.coalesce(latest_value, initial_value).alias("value"),
            F.max(as_of_sort_key["action_ts"]).alias("set_at"),
        )
        .withColumn(
            "fields_set", F.count("set_at").over(Window.partitionBy("transaction_id"))
        )
        .where("fields_set > 0")
        .select(*FIELD_KEY, *value_columns(F.col("value"), "value"), "set_at")
    )


def find_audit_gaps(edits: DataFrame) -> DataFrame:
    """Find edits whose original value differs from the previous edit's new value, indicating an unlogged edit."""
    return (
        _with_previous_edit(edits)
        .where("original != previous.new")
        .select(
            "transaction_id",
            "row_seq",
            "attribute",
            "action_ts",
            F.col("previous.row_seq").alias("previous_row_seq"),
            *value_columns(F.col("previous.new"), "expected"),
            *value_columns(F.col("original"), "original"),
        )
    )


def find_reverted_edits(edits: DataFrame) -> DataFrame:
    """Find edits reverted by the field's next edit, ignoring no-ops, with the elapsed time in seconds."""
    return (
        _with_previous_edit(
            edits.where(value_struct("original") != value_struct("new"))
        )
        .where("original = previous.new AND new = previous.original")
        .select(
            "transaction_id",
            "previous.row_seq",
            "attribute",
            "previous.action_ts",
            *value_columns(F.col("previous.original"), "original"),
            *value_columns(F.col("previous.new"), "new"),
            F.col("row_seq").alias("revert_row_seq"),
            seconds_between(F.col("previous.action_ts"), F.col("action_ts")).alias(
                "seconds_lasted"
            ),
        )
    )


def monthly_net(edits: DataFrame) -> DataFrame:
    """Compute the net change per field and month, from the first edit's original value to the last edit's new value."""
    opening = F.col("opening")
    closing = F.col("closing")
    return (
        filter_dated_edits(edits)
        .groupBy(*FIELD_KEY, month_start(F.col("action_ts")).alias("month"))
        .agg(
            F.count("*").alias("edit_count"),
            F.min_by(value_struct("original"), F.struct(*EDIT_ORDER)).alias("opening"),
            F.max_by(value_struct("new"), F.struct(*EDIT_ORDER)).alias("closing"),
        )
        .select(
            *FIELD_KEY,
            "month",
            "edit_count",
            *value_columns(opening, "opening"),
            *value_columns(closing, "closing"),
            (opening != closing).alias("is_changed"),
            (closing["num"] - opening["num"]).alias("delta"),
        )
    )


def find_edits_in_status(
    edits: DataFrame, lookup: DataFrame, statuses: Sequence[str] = APPROVED_STATUSES
) -> DataFrame:
    """Find edits to non-status fields made while a Sales quote was in one of `statuses`, ignoring no-ops."""
    is_status = F.col("attribute") == STATUS_ATTRIBUTE
    relevant_edits = filter_dated_edits(edits).where(
        is_status | (value_struct("original") != value_struct("new"))
    )
    status = F.when(
        is_status, F.expr("struct(new_text AS status, action_ts AS status_since)")
    )
    edits_with_status = forward_fill(
        relevant_edits.drop("action_seq"),
        ["transaction_id"],
        EDIT_ORDER,
        status,
        "in_force",
    )
    return enrich(
        edits_with_status.where(~is_status & F.col("in_force.status").isin(*statuses)),
        lookup,
    ).select(
        "transaction_id",
        "row_seq",
        "quote_number",
        "owner",
        "action_user",
        "action_ts",
        "attribute",
        *VALUE_COLUMNS,
        "in_force.*",
    )
