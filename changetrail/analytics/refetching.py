"""Identify pages to refetch and detect edits lost between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.text import file_stem
from changetrail.operators.joins import join_on, prefilter_by_keys
from changetrail.operators.pages import (
    ACTION,
    PAGE_VERSION_KEY,
    PAGE_EDIT_COLUMNS,
    classify_tables,
    get_latest_page_versions,
    parse_pages,
)
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import CLOSED_STATUSES, QUOTE_COLUMNS, QUOTE_KEY
from changetrail.sources.html_tables import only_pages
from changetrail.storage.scratch import materialize


def _closed_quotes(snapshots: Snapshots) -> DataFrame:
    """Return quote versions whose latest known status is closed, with `closed_at` set to when they entered it."""
    previous_status = F.lag("status").over(
        Window.partitionBy(*QUOTE_KEY).orderBy("snapshot_no")
    )
    states = (
        snapshots.states("status")
        .where("status IS NOT NULL")
        .withColumn("previous", previous_status)
    )
    return (
        snapshots.annotate(
            states.where("status IS DISTINCT FROM previous"),
            "snapshot_no",
            closed_at="captured_at",
        )
        .groupBy(*QUOTE_KEY)
        .agg(
            *(
                F.max_by(name, "snapshot_no").alias(name)
                for name in ("status", "closed_at")
            )
        )
        .where(F.col("status").isin(*CLOSED_STATUSES))
    )


def build_fetch_list(
    lookup: DataFrame,
    page_versions: DataFrame,
    raw_changes: DataFrame,
    snapshots: Snapshots,
) -> DataFrame:
    """Return Sales transactions that are missing from the audit feed and need their page fetched.

    Only the latest version of each page, saved or refetched, is evaluated. The `reason` column is one of:

    - 'never_saved': no page exists.
    - 'no_history': no saved page contains any actions, e.g. an empty file or a sign-in page.
    - 'may_have_changed': the page was saved before the snapshots showed the quote in its final closed status.

    A page is final if its quote was closed when the page was saved and the status has not changed since.
    """
    saved_pages = (
        classify_tables(page_versions.select(*PAGE_VERSION_KEY, "content"))
        .groupBy("file_name")
        .agg(
            F.max(
                F.struct(
                    "saved_at",
                    "fetch_id",
                    (F.col("kind") == ACTION).alias("has_actions"),
                )
            ).alias("newest")
        )
        .groupBy(file_stem(F.col("file_name")).alias("transaction_id"))
        .agg(
            F.expr("true AS is_saved"),
            F.expr(
                "max(newest.saved_at) FILTER (WHERE newest.has_actions) AS saved_at"
            ),
        )
    )
    is_final = F.col("saved_at") >= F.col("closed_at")
    reason = (
        F.when(F.col("is_saved").isNull(), "never_saved")
        .when(F.col("saved_at").isNull(), "no_history")
        .when(~is_final.eqNullSafe(True), "may_have_changed")
    )
    missing_from_feed = lookup.join(
        raw_changes.select("transaction_id").distinct(), "transaction_id", "anti"
    )
    return (
        join_on(
            missing_from_feed.join(saved_pages, "transaction_id", "left"),
            _closed_quotes(snapshots),
            QUOTE_KEY,
            "left",
        )
        .select("transaction_id", *QUOTE_COLUMNS, reason.alias("reason"), "saved_at")
        .where("reason IS NOT NULL")
    )


def find_lost_edits(saved_pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """Return edits that appear in an earlier version of a page but are missing from the latest version.

    Audit trails are append-only, so each row indicates a truncated download or history deleted at the source.
    `last_shown_at` is the save time of the last version containing the edit; `missing_at` is that of the latest version.
    """
    refetches = only_pages(refetches)
    original_pages = prefilter_by_keys(
        saved_pages,
        ["file_name"],
        materialize(refetches.select("file_name").distinct()),
    )
    page_versions = refetches.unionByName(original_pages, allowMissingColumns=True)
    version = F.struct("saved_at", "fetch_id")
    edits = (
        parse_pages(page_versions, page=PAGE_VERSION_KEY)
        .groupBy(*PAGE_EDIT_COLUMNS)
        .agg(F.max(version).alias("last_shown"))
    )
    return join_on(
        edits,
        get_latest_page_versions(page_versions),
        ["file_name"],
        also=F.col("last_shown") < version,
    ).select(
        *PAGE_EDIT_COLUMNS,
        F.col("last_shown.saved_at").alias("last_shown_at"),
        F.col("saved_at").alias("missing_at"),
    )
