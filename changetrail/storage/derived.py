"""Derived tables that record the settings used to build them and are rebuilt when those settings change.

Cleaning drops rows and characters, so a cleaned table cannot be migrated to different rules. The source data is
therefore stored alongside it, in a settings-independent form, and replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from changetrail.storage.store import Store

SETTINGS_METADATA_KEY = "settings"


@dataclass(frozen=True)
class Derivation:
    """A set of `tables` in a store that `publish` derives from the `source` table using `settings`.

    `publish` applies a batch of source rows to the tables, and must produce the same result regardless of batch
    boundaries. `settings` holds all other inputs to that result as plain JSON values. It is committed together with
    the rows, so the tables never mix two sets of rules and an interrupted replay has no effect.
    """

    store: Store
    source: str
    tables: Sequence[str]
    settings: dict[str, Any]
    publish: Callable[[DataFrame], object]

    def adopt_settings(self) -> None:
        """Rebuild the tables from the full source if the settings have changed."""
        if (
            self.source in self.store
            and self.store.notes[SETTINGS_METADATA_KEY][self.source] != self.settings
        ):
            with self.store.transaction():
                for table in self.tables:
                    self.store.drop(table)
                self._publish(self.store.read(self.source))

    def add(self, df: DataFrame) -> None:
        """Append new rows to the source table and publish them, evaluating `df` only once."""
        with self.store.transaction():
            self.adopt_settings()
            self.store.append(self.source, df)
            self._publish(self.store.read_last_append(self.source))

    def _publish(self, df: DataFrame) -> None:
        self.publish(df)
        self.store.notes.setdefault(SETTINGS_METADATA_KEY, {})[
            self.source
        ] = self.settings
