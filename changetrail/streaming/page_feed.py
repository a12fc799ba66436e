"""Streams over refetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.jobs.page_refresh import upsert_refetched_pages
from changetrail.operators.pages import PAGE_VERSION_KEY, PAGE_EDIT_COLUMNS, parse_pages
from changetrail.schemas import TABLE_SCHEMAS
from changetrail.settings import Cleaning
from changetrail.storage.store import Store
from changetrail.streaming.ledger import register_new_keys
from changetrail.streaming.runner import Stream


def refetch_stream(store: Store, config: Cleaning = Cleaning()) -> Stream:
    """Build a stream that upserts refetched pages into a store populated by `changetrail.jobs.page_refresh.load_pages`."""
    return Stream(
        store,
        TABLE_SCHEMAS["page_refetches"],
        lambda fetches_df: upsert_refetched_pages(fetches_df, store, config),
    )


def _register_new_edits(edits_df: DataFrame, store: Store) -> DataFrame:
    return register_new_keys(
        store, "seen_edits", edits_df, PAGE_EDIT_COLUMNS, F.col("file_name")
    )


def new_edits_stream(saved_pages_df: DataFrame, store: Store) -> Stream:
    """Build a stream that appends fetched edits to `new_edits`, skipping those in the saved page or an earlier fetch.

    The saved pages are parsed once, during the first batch. Fetches must arrive in `fetch_id` order, since a
    published edit's `first_fetch_id` is never updated.
    """

    def publish(fetches_df: DataFrame) -> None:
        if "seen_edits" not in store:
            _register_new_edits(
                parse_pages(saved_pages_df).select(*PAGE_EDIT_COLUMNS), store
            )
        first_fetch_aggs = F.min("fetch_id").alias("first_fetch_id"), F.min_by(
            "saved_at", "fetch_id"
        ).alias("saved_at")
        edits_df = (
            parse_pages(fetches_df, page=PAGE_VERSION_KEY)
            .groupBy(*PAGE_EDIT_COLUMNS)
            .agg(*first_fetch_aggs)
        )
        store.append("new_edits", _register_new_edits(edits_df, store))

    return Stream(store, TABLE_SCHEMAS["page_refetches"], publish)
