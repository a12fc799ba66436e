"""Edit activity metrics by owner, user, quote and field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.aggregates import most_frequent
from changetrail.functions.dates import epoch_seconds, seconds_between, week_of
from changetrail.operators.cooccurrence import find_frequent_pairs
from changetrail.operators.joins import join_on
from changetrail.operators.rows import top_n_per_key
from changetrail.schemas import QUOTE_KEY
from changetrail.storage.scratch import materialize


def weekly_activity_by_owner(history: DataFrame) -> DataFrame:
    """Aggregate the change history by owner and week, with a rolling edit count over four calendar weeks."""
    weekly_counts = history.groupBy(
        "owner", week_of(F.col("action_ts")).alias("week")
    ).agg(
        F.count("*").alias("edit_count"),
        F.count_distinct(F.struct(*QUOTE_KEY)).alias("quote_count"),
        F.count_if(F.col("new_num") > F.col("original_num")).alias("raised_count"),
        F.count_if(F.col("new_num") < F.col("original_num")).alias("lowered_count"),
    )
    rolling_sum = F.sum("edit_count").over(
        Window.partitionBy("owner").orderBy(F.unix_date("week")).rangeBetween(-21, 0)
    )
    return weekly_counts.withColumn(
        "four_week_edits", F.when(F.col("week").isNotNull(), rolling_sum)
    )


def rank_most_edited_quotes(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each owner's `top_n` quotes by edit count across versions, with each quote's most edited field."""
    field_counts = (
        history.where("quote_number IS NOT NULL")
        .groupBy("owner", "quote_number", "attribute")
        .agg(F.count("*").alias("edits"), F.max("action_ts").alias("action_ts"))
    )
    quote_counts = field_counts.groupBy("owner", "quote_number").agg(
        F.sum("edits").alias("edit_count"),
        most_frequent("attribute", "edits").alias("top_attribute"),
        F.max("action_ts").alias("last_edit_ts"),
    )
    ranked = top_n_per_key(
        quote_counts, ["owner"], [F.desc("edit_count"), "quote_number"], top_n
    )
    return ranked.select(
        "owner", "rank", "quote_number", "edit_count", "top_attribute", "last_edit_ts"
    )


def sessionize_edits(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's edits into sessions, splitting on inactivity longer than `gap_minutes`.

    Edits are pre-aggregated into time buckets as wide as the gap, so a bucket never spans two sessions. The
    window therefore processes one row per bucket, even for accounts that make bulk updates.
    """
    gap_seconds = gap_minutes * 60
    bucket = F.floor(epoch_seconds(F.col("action_ts")) / max(gap_seconds, 1)).alias(
        "slot"
    )
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    bucketed_edits = materialize(
        edits.where("action_ts IS NOT NULL AND action_user IS NOT NULL")
        .withColumns(
            dict.fromkeys(["session_start", "session_end"], F.col("action_ts"))
        )
        .groupBy("action_user", bucket, "transaction_id")
        .agg(*bounds, F.count("*").alias("edits"))
    )

    user_window = Window.partitionBy("action_user").orderBy("slot")
    idle_seconds = seconds_between(
        F.lag("session_end").over(user_window), F.col("session_start")
    )
    buckets = (
        bucketed_edits.groupBy("action_user", "slot")
        .agg(*bounds)
        .withColumn("opens", idle_seconds > gap_seconds)
    )
    session_ids = buckets.select(
        "action_user", "slot", F.count_if("opens").over(user_window).alias("session")
    )
    return (
        join_on(bucketed_edits, session_ids, ["action_user", "slot"])
        .groupBy("action_user", "session")
        .agg(
            *bounds,
            F.sum("edits").alias("edit_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
        )
        .drop("session")
    )


def find_co_edited_fields(edits: DataFrame, min_saves: int = 1) -> DataFrame:
    """Find pairs of fields edited in the same save. A high `lift` suggests a field derived by the portal."""
    saves = edits.where("attribute IS NOT NULL").select(
        F.struct("transaction_id", "action_seq"), "attribute"
    )
    pairs = find_frequent_pairs(saves, min_saves)
    return pairs.toDF(
        "attribute_a", "attribute_b", "together", "saves_a", "saves_b", "lift"
    )
