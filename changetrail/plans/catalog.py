"""Registry of named queries, used by the CLI and other callers that look up a query by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from changetrail.plans import (
    edits,
    feed,
    forecasts,
    history_steps,
    incremental,
    keys,
    pages,
    parts,
    snapshot_steps,
    snapshots,
    statuses,
    workbooks,
)

_REPORT_MODULES = (
    pages,
    feed,
    keys,
    edits,
    snapshots,
    workbooks,
    parts,
    statuses,
    forecasts,
    incremental,
)
_STEP_MODULES = (history_steps, snapshot_steps)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_REPORT_MODULES, *_STEP_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
