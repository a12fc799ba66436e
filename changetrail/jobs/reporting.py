"""Report input that a job skipped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from changetrail.errors import NoValidSnapshotError
from changetrail.storage.store import Store

logger = logging.getLogger("changetrail")

MAX_LOGGED_PROBLEMS = 5


def report_problems(store: Store, table_name: str, problems: DataFrame) -> None:
    """Overwrite `table_name` with all problems and log the first few."""
    store.replace(table_name, problems)
    if sample_rows := store.read(table_name).take(MAX_LOGGED_PROBLEMS):
        logger.warning(
            "%s, all listed in %s: %s",
            table_name,
            store.folders(table_name)[0],
            [row.asDict() for row in sample_rows],
        )


def require_valid_snapshot(
    store: Store, valid_snapshots: DataFrame, skipped_snapshots: DataFrame
) -> None:
    """Report the skipped snapshots, or raise `NoValidSnapshotError` if there are no valid ones."""
    if valid_snapshots.isEmpty():
        raise NoValidSnapshotError(
            f"No valid snapshot; among those skipped are {skipped_snapshots.take(MAX_LOGGED_PROBLEMS)}"
        )
    report_problems(store, "skipped", skipped_snapshots)
