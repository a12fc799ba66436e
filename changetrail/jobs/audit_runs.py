"""Incremental audit job that supports point-in-time reads of any earlier run.

Alongside the current `history`, the store keeps `run_changes`, an append-only log of the history rows whose occurrence
count changed in each run. It stores only deltas, from which any earlier version of the history can be reconstructed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from changetrail.jobs.key_archive import archive_key_reports, read_archived_lookup
from changetrail.jobs.page_refresh import upsert_refetched_pages
from changetrail.jobs.reporting import logger
from changetrail.jobs.stored_history import publish_history
from changetrail.schemas import HISTORY_COLUMNS
from changetrail.settings import Cleaning
from changetrail.storage.scratch import scratch_scope
from changetrail.storage.store import Store

RUNS_METADATA_KEY = "runs"


def _log_changes(
    store: Store, changes: DataFrame | None, run_number: int
) -> tuple[int, int]:
    """Append a run's changes to the log and return the added and removed row counts, observed during the write."""
    if changes is None:
        return 0, 0
    count_delta = F.col("new_count") - F.col("old_count")
    observation = Observation()
    rows_added, rows_removed = (
        F.sum(F.greatest(delta, F.lit(0))) for delta in (count_delta, -count_delta)
    )
    run_changes = changes.withColumn("run", F.lit(run_number)).observe(
        observation, rows_added.alias("gained"), rows_removed.alias("lost")
    )
    store.append("run_changes", run_changes)
    return observation.get["gained"] or 0, observation.get["lost"] or 0


def run_audit(
    reports: DataFrame,
    report_rows: DataFrame,
    page_versions: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
) -> dict:
    """Apply new key reports, page versions and cleaning settings in a single commit, and return a run summary.

    The resulting `history` reflects the latest version of every ingested page, the latest key report and these
    settings. A page is included as long as that report lists it, regardless of which arrived first. The summary holds the
    `run` number, its `settings` and the `gained` and `lost` row counts, and is also appended to `store.notes['runs']`.

    If nothing has changed, nothing is written and the previous run's summary is returned.
    """
    with scratch_scope(), store.transaction():
        upsert_refetched_pages(page_versions, store, cleaning)
        report_names, _ = archive_key_reports(reports, report_rows, store, cleaning)
        if store.has_changes():
            run_number = len(store.notes.setdefault(RUNS_METADATA_KEY, [])) + 1
            rows_added, rows_removed = _log_changes(
                store,
                publish_history(read_archived_lookup(store, report_names), store),
                run_number,
            )
            store.notes[RUNS_METADATA_KEY].append(
                {
                    "run": run_number,
                    "settings": cleaning.rules,
                    "gained": rows_added,
                    "lost": rows_removed,
                }
            )
            logger.info(
                "Run %s gained %s and lost %s history rows",
                run_number,
                rows_added,
                rows_removed,
            )
    return store.notes[RUNS_METADATA_KEY][-1]


def read_validity_intervals(store: Store) -> DataFrame:
    """Return the maximal run intervals in which each distinct history row had a constant occurrence count (`copies`).

    `from_run` is inclusive and `until_run` is exclusive. `until_run` is null for intervals that are still open.
    """
    until_run = (
        F.lead("run")
        .over(Window.partitionBy(*HISTORY_COLUMNS).orderBy("run"))
        .alias("until_run")
    )
    intervals = store.read("run_changes").select(
        *HISTORY_COLUMNS,
        F.col("new_count").alias("copies"),
        F.col("run").alias("from_run"),
        until_run,
    )
    return intervals.where("copies > 0")


def read_history_as_of_run(store: Store, run_number: int) -> DataFrame:
    """Return the distinct history rows as of a run, with occurrence counts in `copies`. Later runs are not read."""
    changes_as_of_run = store.read("run_changes").where(F.col("run") <= run_number)
    return (
        changes_as_of_run.groupBy(*HISTORY_COLUMNS)
        .agg(F.max_by("new_count", "run").alias("copies"))
        .where("copies > 0")
    )
