"""Incrementally update the change history from refetched pages without reparsing the other pages.

The `copies` table lists the stored page versions and the load that ingested each one. `outlines` holds their parsed,
config-independent content, and `edits` holds the edits derived from it under the current config. A config change can
therefore be applied to old pages without storing or reparsing any HTML.

Identical edits from different pages are deduplicated only in the published `history`, so an edit shared by two pages
is retained as long as either page contains it.

`copies` is sorted by file name and `edits` by transaction, so lookups of a few pages or quotes can skip unrelated data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.text import file_stem
from changetrail.operators.cleaning import EDIT_DEDUP_KEY, filter_meaningful_edits
from changetrail.operators.joins import (
    join_on,
    build_membership_filter,
    prefilter_by_keys,
)
from changetrail.operators.pages import (
    PAGE_VERSION_KEY,
    get_latest_page_versions,
    read_edits,
)
from changetrail.operators.skipping import filter_by_covering_ranges
from changetrail.settings import Cleaning
from changetrail.sources.html_tables import decode_pages, only_pages
from changetrail.storage.derived import Derivation
from changetrail.storage.scratch import materialize, scratch_scope
from changetrail.storage.store import Store

LOADS_METADATA_KEY = "page_loads"
# Superseded versions are retained until they exceed this fraction of all versions, so loads rarely rewrite other pages.
MAX_REPLACED_SHARE = 1 / 3

_SORT_COLUMNS = {
    "outlines": [],
    "edits": ["transaction_id", *EDIT_DEDUP_KEY],
    "copies": ["file_name"],
}


def _build_edits_derivation(store: Store, cleaning: Cleaning) -> Derivation:
    def append_edits(outlines: DataFrame) -> None:
        edits = filter_meaningful_edits(
            read_edits(outlines, page=PAGE_VERSION_KEY, cleaning=cleaning), cleaning
        )
        # A sort scans its input twice, first to sample range bounds. Materialize to avoid extracting the edits twice.
        with scratch_scope():
            materialized_edits = materialize(
                edits.select(*PAGE_VERSION_KEY, "transaction_id", *EDIT_DEDUP_KEY)
            )
            store.append("edits", materialized_edits, sorted_by=_SORT_COLUMNS["edits"])

    return Derivation(store, "outlines", ["edits"], cleaning.cell_rules, append_edits)


def apply_cleaning(store: Store, cleaning: Cleaning) -> None:
    """Rebuild the edits of the stored pages if the cleaning rules have changed."""
    _build_edits_derivation(store, cleaning).adopt_settings()


def _filter_to_latest_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    return join_on(rows, get_latest_page_versions(copies), PAGE_VERSION_KEY, "semi")


def read_current_edits(
    store: Store, transactions: DataFrame | None = None
) -> DataFrame:
    """Return the stored edits for the latest version of each page.

    If `transactions` is given, only the ranges covering its `transaction_id` values are read, and nearly all edits of
    other transactions are filtered out before any shuffle.
    """
    edits = store.read("edits")
    copies = store.read("copies")
    if transactions is None:
        # Superseded versions are a small fraction, so they can still be broadcast when the latest ones are too large.
        superseded = materialize(
            join_on(
                copies.select(*PAGE_VERSION_KEY),
                get_latest_page_versions(copies),
                PAGE_VERSION_KEY,
                "anti",
            )
        )
        return join_on(edits, superseded, PAGE_VERSION_KEY, "anti")
    transaction_ids = transactions.select("transaction_id")
    membership_filter = build_membership_filter(transaction_ids)
    edits = membership_filter(
        filter_by_covering_ranges(edits, transaction_ids), ["transaction_id"]
    )
    return _filter_to_latest_copies(
        edits, membership_filter(copies, [file_stem(F.col("file_name"))])
    )


def transactions_loaded_after(store: Store, load_no: int) -> DataFrame:
    """Return the `transaction_id` of every page inserted or updated after load `load_no`."""
    newer_copies = store.read("copies").where(F.col("load_no") > load_no)
    return newer_copies.select(file_stem(F.col("file_name")).alias("transaction_id"))


def _compact_page_tables(store: Store) -> None:
    """Compact the page tables, or rewrite them without superseded versions once those exceed `MAX_REPLACED_SHARE`."""
    copies = store.read("copies")
    needs_rewrite = (
        get_latest_page_versions(copies).count()
        < (1 - MAX_REPLACED_SHARE) * copies.count()
    )
    for table, sort_columns in _SORT_COLUMNS.items():
        if needs_rewrite:
            latest_rows = _filter_to_latest_copies(store.read(table), copies)
            store.drop(table)
            store.append(table, latest_rows, sorted_by=sort_columns)
        else:
            store.compact(table)


def load_pages(pages: DataFrame, store: Store, cleaning: Cleaning = Cleaning()) -> None:
    """Run `upsert_refetched_pages` on saved pages, which have no `fetch_id`. Already stored pages are not read."""
    upsert_refetched_pages(
        pages.withColumn("fetch_id", F.lit(None).cast("bigint")), store, cleaning
    )


def upsert_refetched_pages(
    refetches: DataFrame, store: Store, cleaning: Cleaning = Cleaning()
) -> None:
    """Upsert pages and apply `cleaning`. A newer version supersedes the stored one even if it yields no edits.

    Versions are compared by name and time only. Just the latest ones are parsed, and no HTML is shuffled.
    """
    refetches = only_pages(refetches)
    versions_to_load = materialize(get_latest_page_versions(refetches))
    with store.transaction():
        apply_cleaning(store, cleaning)
        if "copies" in store:
            file_names = versions_to_load.select("file_name")
            stored_versions = (
                filter_by_covering_ranges(store.read("copies"), file_names)
                .select(*PAGE_VERSION_KEY)
                .join(file_names, "file_name", "semi")
            )
            versions_to_load = materialize(
                join_on(
                    get_latest_page_versions(
                        versions_to_load.unionByName(stored_versions)
                    ),
                    stored_versions,
                    PAGE_VERSION_KEY,
                    "anti",
                )
            )
            if versions_to_load.isEmpty():
                return
        load_no = store.notes[LOADS_METADATA_KEY] = (
            store.notes.get(LOADS_METADATA_KEY, 0) + 1
        )
        _build_edits_derivation(store, cleaning).add(
            decode_pages(
                prefilter_by_keys(refetches, PAGE_VERSION_KEY, versions_to_load).select(
                    *PAGE_VERSION_KEY, "content"
                )
            )
        )
        store.append(
            "copies",
            versions_to_load.withColumn("load_no", F.lit(load_no)),
            sorted_by=_SORT_COLUMNS["copies"],
        )
        if store.is_fragmented("copies"):
            _compact_page_tables(store)
