"""Streams over the raw audit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.analytics.feed_quality import daily_counts
from changetrail.analytics.field_history import (
    EDIT_ORDER,
    FIELD_KEY,
    filter_dated_edits,
)
from changetrail.functions.aggregates import multiset_hash
from changetrail.operators.cleaning import (
    EDIT_DEDUP_KEY,
    ROW_KEY,
    clean_feed,
    filter_meaningful_edits,
    with_action_time,
)
from changetrail.operators.keys import enrich
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS, TABLE_SCHEMAS
from changetrail.settings import Cleaning
from changetrail.storage.derived import Derivation
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store
from changetrail.streaming.ledger import register_new_keys, build_time_locator
from changetrail.streaming.runner import Stream

_FEED_SCHEMA = TABLE_SCHEMAS["raw_changes"]


def history_stream(
    lookup_df: DataFrame, store: Store, config: Cleaning = Cleaning()
) -> Stream:
    """Build a stream that cleans, enriches and deduplicates the feed, appending new edits to `history`.

    Raw input is stored in `feed`. If the settings or lookup have changed, the history is rebuilt from it on startup.
    """
    lookup_df, dedup_key = materialize(lookup_df), [*EDIT_DEDUP_KEY, *QUOTE_COLUMNS]
    (digest,) = lookup_df.select(
        multiset_hash(F.to_json(F.struct("transaction_id", *QUOTE_COLUMNS))).cast(
            "string"
        )
    ).first()

    def publish(feed_df: DataFrame) -> None:
        edits_df = enrich(
            filter_meaningful_edits(clean_feed(feed_df, config), config), lookup_df
        ).select(dedup_key)
        locator = build_time_locator(F.col("action_ts"), undated=F.col("quote_number"))
        new_edits_df = register_new_keys(
            store, "seen_edits", with_action_time(edits_df), dedup_key, locator
        )
        store.append("history", new_edits_df.select(*HISTORY_COLUMNS))

    settings = {**config.rules, "lookup_digest": digest}
    return Stream.deriving(
        Derivation(store, "feed", ["history", "seen_edits"], settings, publish),
        _FEED_SCHEMA,
    )


def daily_counts_stream(store: Store, late_after_hours: int = 24) -> Stream:
    """Build a stream that updates the small `daily_counts` table. Late rows count toward their own day, however old."""

    def publish(feed_df: DataFrame) -> None:
        locator = build_time_locator(
            F.col("received_at"), undated=F.col("transaction_id")
        )
        new_rows_df = register_new_keys(store, "seen_rows", feed_df, ROW_KEY, locator)
        counts_df = daily_counts(new_rows_df, late_after_hours)
        if "daily_counts" in store:
            counts_df = counts_df.unionByName(store.read("daily_counts"))
        agg_fns = {"row_count": F.sum, "late_count": F.sum, "last_received_at": F.max}
        merged_df = counts_df.groupBy("day", "attribute").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )
        store.replace("daily_counts", merged_df)

    return Stream(store, _FEED_SCHEMA, publish)


def _get_latest_per_field(values_df: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct(*values_df.drop(*FIELD_KEY).columns), F.struct(*EDIT_ORDER)
    ).alias("latest")
    return values_df.groupBy(*FIELD_KEY).agg(latest).select(*FIELD_KEY, "latest.*")


def current_values_stream(store: Store, config: Cleaning = Cleaning()) -> Stream:
    """Build a stream that upserts each field's latest value into `current_values`; read it with `read_current_values`.

    A batch updates few of the stored fields, so the table is merge-on-read: each batch appends its own rows, and
    reads select the latest edit per field. Periodic compaction removes superseded rows. Raw input is stored in
    `feed`. If the settings have changed, the table is rebuilt from it on startup.
    """

    def upsert(feed_df: DataFrame) -> None:
        edits_df = filter_dated_edits(
            with_action_time(
                filter_meaningful_edits(clean_feed(feed_df, config), config)
            )
        )
        values_df = edits_df.selectExpr(
            *FIELD_KEY,
            "new_num AS value_num",
            "new_text AS value_text",
            *EDIT_ORDER,
            "action_user",
        )
        store.append("current_values", _get_latest_per_field(values_df))
        if store.is_fragmented("current_values"):
            store.replace("current_values", read_current_values(store))

    return Stream.deriving(
        Derivation(store, "feed", ["current_values"], config.cell_rules, upsert),
        _FEED_SCHEMA,
    )


def read_current_values(store: Store) -> DataFrame:
    """Return the latest value by action time for each transaction and field."""
    return _get_latest_per_field(store.read("current_values"))
