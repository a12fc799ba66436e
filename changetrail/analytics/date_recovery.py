"""Parse action dates that match no known format by inferring their formats from the data.

On its own, '5.3.2024' could be in March or May. The field order is therefore chosen by a vote across all strings
with the same layout: a parsed date is plausible if it falls shortly before the row was received. Unlike
inferring the format from the first value, voting is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.analytics.feed_quality import deduplicate_feed_rows
from changetrail.functions.dates import lenient_timestamp, month_number
from changetrail.operators.joins import join_on
from changetrail.operators.rows import add_columns_with_pushdown_barrier
from changetrail.storage.scratch import checkpoint

# Candidate field orders; ties go to the one listed first.
FIELD_ORDERS = ("MDY", "DMY", "YMD")
# Two-digit years at or above this value map to the 1900s, as in POSIX.
CENTURY_PIVOT = 69

_FIELD = r"(\d{4}|\d\d?|[a-z]{3,9})(?:st|nd|rd|th)?"
_SEPARATOR = r"([-./, ]{1,2})"
_FREE_FORM = (
    rf"(?i)\A(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? )?{_FIELD}{_SEPARATOR}{_FIELD}{_SEPARATOR}{_FIELD}"
    r"(?:(?:T|,? | at )(\d\d?):(\d\d?)(?::([0-5]?\d)(?:\.\d+)?)? ?(am|pm)? ?(?:z|utc|gmt)?)?\z"
)
_GROUPS = (
    "field_1",
    "gap_1",
    "field_2",
    "gap_2",
    "field_3",
    "hour",
    "minute",
    "second",
    "half",
)


def _extract_date_fields(df: DataFrame) -> DataFrame:
    """Add a column per capture group in `_GROUPS` (empty if unmatched) and the date's `layout`, e.g. 'n.n.nnnn'."""
    date_text = F.regexp_replace(
        "action_date_raw", r"\A(\d{4})(\d\d)(\d\d)(?!\d)", "$1 $2 $3"
    )
    df = df.withColumns(
        {
            name: F.regexp_extract(date_text, _FREE_FORM, i)
            for i, name in enumerate(_GROUPS, start=1)
        }
    )
    layout = F.concat(*_GROUPS[:5])
    for pattern, symbol in (("[A-Za-z]+", "a"), (r"\d{4}", "nnnn"), (r"\d+", "n")):
        layout = F.regexp_replace(layout, pattern, symbol)
    return df.withColumn("layout", F.nullif(layout, F.lit("")))


def _parse_with_field_order(order: str) -> Column:
    year, month, day = (F.col(f"field_{order.index(letter) + 1}") for letter in "YMD")
    year_number = year.try_cast("int")
    full_year = F.when((F.length(year) == 4) & (year_number > 0), year_number).when(
        F.length(year) == 2,
        year_number + F.when(year_number < CENTURY_PIVOT, 2000).otherwise(1900),
    )
    hour, minute, second = (
        F.zeroifnull(F.col(name).try_cast("int"))
        for name in ("hour", "minute", "second")
    )
    am_pm = F.lower("half")
    hour = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + F.when(am_pm == "pm", 12).otherwise(0)
    )
    month = F.coalesce(month.try_cast("int"), month_number(month).cast("int"))
    return F.try_make_timestamp_ntz(
        full_year, month, day.try_cast("int"), hour, minute, second
    )


def recover_dates(raw_changes: DataFrame, max_delay_days: int = 31) -> DataFrame:
    """Return one row per date string that no known format can parse, with its most likely timestamp.

    `layout` and `field_order` describe the inferred format. `support` is the fraction of that layout's rows
    whose parsed date is at most `max_delay_days` before receipt. `action_ts` is null for strings that are
    not dates, and for dates that are invalid in the format inferred for their layout.
    """
    date_text = F.col("action_date_raw")
    feed = add_columns_with_pushdown_barrier(
        deduplicate_feed_rows(raw_changes, "action_date_raw", "received_at"),
        "action_date_raw",
    )
    unparsed = feed.where(date_text.isNotNull() & lenient_timestamp(date_text).isNull())

    candidate_timestamps = F.posexplode(
        F.array(*map(_parse_with_field_order, FIELD_ORDERS))
    ).alias("order_no", "action_ts")
    delay_days = F.datediff(
        F.col("received_at").cast("date"), F.col("action_ts").cast("date")
    )
    candidates = checkpoint(
        _extract_date_fields(unparsed)
        .select(date_text, "layout", "received_at", candidate_timestamps)
        .groupBy(date_text, "layout", "order_no", "action_ts")
        .agg(
            F.count("*").alias("row_count"),
            F.count("action_ts").alias("possible"),
            F.count_if(delay_days.between(-1, max_delay_days)).alias("plausible"),
        )
    )
    votes = candidates.groupBy("layout", "order_no").agg(
        (F.sum("plausible") / F.sum("row_count")).alias("support"),
        F.sum("possible").alias("possible"),
    )
    best_formats = votes.groupBy("layout").agg(
        F.expr("max_by(order_no, struct(support, possible, -order_no))").alias(
            "order_no"
        ),
        F.max("support").alias("support"),
        F.max("possible").alias("ever_possible"),
    )
    is_inferred = F.col("ever_possible") > 0
    return join_on(candidates, best_formats, ["layout", "order_no"]).select(
        date_text,
        "layout",
        F.when(is_inferred, F.lit(list(FIELD_ORDERS))[F.col("order_no")]).alias(
            "field_order"
        ),
        F.when(is_inferred, F.col("support")).alias("support"),
        "action_ts",
        "row_count",
    )
