"""Build the change history from saved pages or the audit feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changetrail.analytics import feed_quality
from changetrail.jobs.reporting import report_problems
from changetrail.operators import sheets
from changetrail.operators.cleaning import build_history, clean_feed, sort_history
from changetrail.operators.history_layouts import TYPED, apply_layout
from changetrail.operators.keys import build_lookup, skip_unkeyed_pages
from changetrail.operators.pages import parse_pages
from changetrail.schemas import KEY_HEADERS
from changetrail.settings import Cleaning
from changetrail.sources.workbooks import decode_workbooks
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store


def page_history(
    pages: DataFrame,
    lookup: DataFrame,
    cleaning: Cleaning,
    per: Sequence[str] = (),
    merge: bool = True,
) -> DataFrame:
    """Build the unsorted change history from saved pages; see `build_history`."""
    lookup = materialize(lookup)
    changes = parse_pages(skip_unkeyed_pages(pages, lookup), cleaning=cleaning)
    return build_history(changes, lookup, per, cleaning, merge)


def feed_history(
    raw_changes: DataFrame, lookup: DataFrame, cleaning: Cleaning, merge: bool = True
) -> DataFrame:
    """Build the unsorted change history from pre-extracted audit rows; see `build_history`."""
    return build_history(
        clean_feed(raw_changes, cleaning), lookup, cleaning=cleaning, merge=merge
    )


def write_page_history(
    pages: DataFrame,
    lookup: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
    layout: str = TYPED,
) -> None:
    """Parse, enrich and clean the pages, then write the `history` CSV table chronologically in the given `layout`."""
    store.replace(
        "history",
        apply_layout(sort_history(page_history(pages, lookup, cleaning)), layout),
        file_format="csv",
    )


def write_site_histories(
    downloads: DataFrame,
    pages: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
    layout: str = TYPED,
) -> None:
    """Like `write_page_history`, but partitioned by site and using each site's latest key workbook as its lookup.

    Sites whose latest workbook is invalid are skipped and listed in `unusable_sites`. There is no fallback
    to an older report, because that would silently omit the latest quotes.
    """
    latest_workbooks = materialize(sheets.get_latest_workbooks(downloads))
    decoded = materialize(
        decode_workbooks(
            downloads.join(latest_workbooks, list(sheets.FILE_KEY), "semi")
        )
    )
    required_headers = list(KEY_HEADERS.values())
    lookup = build_lookup(
        sheets.key_rows(
            sheets.filter_by_required_headers(decoded, required_headers), "site"
        ),
        ["site"],
        cleaning,
    )
    with store.transaction():
        report_problems(
            store,
            "unusable_sites",
            sheets.get_invalid_workbooks(
                sheets.build_workbook_manifest(decoded, required_headers)
            ),
        )
        histories = sort_history(
            page_history(pages, lookup, cleaning, ["site"]), ["site"]
        )
        store.replace(
            "history",
            apply_layout(histories, layout),
            partition_by="site",
            file_format="csv",
        )


def write_feed_history(
    raw_changes: DataFrame,
    lookup: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
    file_format: str = "parquet",
) -> None:
    """Clean and enrich pre-extracted audit rows, then write them to `history` in chronological order."""
    store.replace(
        "history",
        sort_history(feed_history(raw_changes, lookup, cleaning)),
        file_format=file_format,
    )


def write_quarantine(raw_changes: DataFrame, store: Store) -> None:
    """Write rows rejected during cleaning to `quarantine`, and outcome counts for all rows to `funnel`."""
    outcomes = materialize(feed_quality.classify_cleaning_outcomes(raw_changes))
    with store.transaction():
        store.replace("quarantine", feed_quality.get_rejected_rows(outcomes))
        store.replace("funnel", feed_quality.funnel_counts(outcomes))
