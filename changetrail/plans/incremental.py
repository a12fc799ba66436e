"""Incremental queries that update the result stored in `output` and are safe to rerun.

Queries with a `landing` argument run as streams. When it is set, they ingest the Parquet files added to
that directory since their last run. Otherwise they backfill from the table in the data directory, in
arrival order, using `<output>/_landing` as the landing directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.jobs import (
    archive,
    audit_runs,
    current_state,
    page_refresh,
    restating,
    stored_history,
)
from changetrail.operators.cleaning import ROW_KEY
from changetrail.operators.sheets import FILE_KEY
from changetrail.plans.feed import EXTENDED_CLEANING
from changetrail.plans.inputs import Inputs, open_store
from changetrail.settings import Cleaning
from changetrail.streaming import audit_feed, page_feed, snapshot_feed
from changetrail.streaming.runner import Stream

# Key columns and arrival-order column for each source.
_EXPORT_ARRIVAL_SPEC = ["snapshot_id"], "arrived_at"
_FETCH_ARRIVAL_SPEC = ["fetch_id"], "fetch_id"
_FEED_ARRIVAL_SPEC = ROW_KEY, "received_at"
_WORKBOOK_ARRIVAL_SPEC = FILE_KEY, "created_at"

# Timestamps of the audit runs that preceded the latest downloads.
EARLIER_AUDIT_RUNS = ("2024-06-04 00:00:00", "2024-06-18 00:00:00")


def _run_stream(
    stream: Stream,
    landing: str | None,
    read_source: Callable[[], DataFrame],
    arrival_spec: tuple,
) -> None:
    if landing:
        stream.catch_up(landing)
    else:
        stream.backfill(read_source(), *arrival_spec, f"{stream.store.root}/_landing")


def archive_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each new export under its label and report the previously archived snapshot."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    archive.archive_exports(inputs.exports(), inputs.lines(), store)
    return archive.read_archive_log(store)


def upsert_quote_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert key reports into the transaction lookup, retaining IDs that are no longer reported."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    current_state.merge_key_reports(
        inputs.table("key_reports"), inputs.table("key_report_rows"), store
    )
    return store.read("quote_keys")


def restate_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Restate the stored change history for each new key report, and count the inserted and retracted rows."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    with store.transaction():
        page_refresh.load_pages(inputs.pages(), store, cleaning)
        restating.apply_key_reports(
            inputs.table("key_reports"),
            inputs.table("key_report_rows"),
            store,
            cleaning,
        )
    return store.read("restatements")


def _in_time_range(time_column: str, start: str | None, end: str | None) -> Column:
    """Return a predicate for `start <= time_column < end`. A bound of None leaves that side unbounded."""
    start_ts, end_ts = (F.lit(bound).cast("timestamp_ntz") for bound in (start, end))
    return (start_ts.isNull() | (F.col(time_column) >= start_ts)) & (
        end_ts.isNull() | (F.col(time_column) < end_ts)
    )


def recurring_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_runs: Sequence[str] = EARLIER_AUDIT_RUNS,
    cleaning: Cleaning = EXTENDED_CLEANING,
) -> DataFrame:
    """Maintain one history across audit runs as reports, pages and config change, and return row validity intervals.

    Runs once per timestamp in `earlier_runs` and once more for the present, each time on data new since the previous
    run. The first run uses the default cleaning config. Earlier runs already recorded in `output` are skipped.
    """
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    reports = inputs.table("key_reports")
    report_rows = inputs.table("key_report_rows")
    page_versions = inputs.pages().unionByName(
        inputs.refetches(), allowMissingColumns=True
    )
    num_completed_runs = min(
        len(store.notes.get(audit_runs.RUNS_METADATA_KEY, [])), len(earlier_runs)
    )
    for period in list(pairwise([None, *earlier_runs, None]))[num_completed_runs:]:
        new_reports = reports.where(_in_time_range("created_at", *period))
        new_versions = page_versions.where(_in_time_range("saved_at", *period))
        audit_runs.run_audit(
            new_reports,
            report_rows,
            new_versions,
            store,
            cleaning if period[0] else Cleaning(),
        )
    return audit_runs.read_validity_intervals(store)


def incremental_changelog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update the changelog incrementally as exports arrive, including late and replayed ones."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    # A run only ingests exports completed before it started, so the line files only need to be listed once.
    _run_stream(
        snapshot_feed.changelog_stream(cache(inputs.lines), store),
        landing,
        inputs.exports,
        _EXPORT_ARRIVAL_SPEC,
    )
    return store.read("changelog")


def merge_current_quotes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Merge incoming exports into the latest state of each quote version, soft-deleting those no longer present."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    stream = snapshot_feed.current_quotes_stream(
        lambda: inputs.table("snapshot_lines"), store
    )
    _run_stream(stream, landing, inputs.exports, _EXPORT_ARRIVAL_SPEC)
    return store.read("current_quotes")


def refresh_change_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Update a stored change history from refetched pages without reparsing the other pages."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    page_refresh.load_pages(inputs.pages(), store, cleaning)
    _run_stream(
        page_feed.refetch_stream(store, cleaning),
        landing,
        inputs.refetches,
        _FETCH_ARRIVAL_SPEC,
    )
    stored_history.publish_history(inputs.lookup(), store)
    return stored_history.read_history(store)


def stream_new_page_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Emit each edit on a refetched page once, when it is first seen."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    _run_stream(
        page_feed.new_edits_stream(inputs.table("history_pages"), store),
        landing,
        inputs.refetches,
        _FETCH_ARRIVAL_SPEC,
    )
    return store.read("new_edits")


def stream_change_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Enrich, filter and deduplicate audit rows as they arrive."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    _run_stream(
        audit_feed.history_stream(inputs.lookup(), store, cleaning),
        landing,
        inputs.feed,
        _FEED_ARRIVAL_SPEC,
    )
    return store.read("history")


def stream_current_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Maintain the latest value per transaction and field from the audit feed."""
    inputs = Inputs(spark, data_dir, cleaning)
    store = open_store(spark, output)
    _run_stream(
        audit_feed.current_values_stream(store, cleaning),
        landing,
        inputs.feed,
        _FEED_ARRIVAL_SPEC,
    )
    return audit_feed.read_current_values(store)


def stream_daily_edit_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    late_hours: int = 24,
) -> DataFrame:
    """Count total and late-arriving audit feed rows per action date and field."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    _run_stream(
        audit_feed.daily_counts_stream(store, late_hours),
        landing,
        inputs.feed,
        _FEED_ARRIVAL_SPEC,
    )
    return store.read("daily_counts")


def stream_workbook_headers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Detect schema drift in incoming workbooks: columns added or removed between exports."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    _run_stream(
        snapshot_feed.workbook_stream(store),
        landing,
        inputs.archive_files,
        _WORKBOOK_ARRIVAL_SPEC,
    )
    return snapshot_feed.read_header_changes(store)
