"""Incrementally sync the published change history with the stored pages and a lookup, per quote.

The store tracks the lineage of `history`: the lookup, the last page load, and the cleaning rules. An update joins and
deduplicates edits only for quotes affected by a change to one of these. The history is partitioned by month, and
`quote_months` indexes the partitions that contain each quote. Only those partitions are read, and only the ones in
which the quotes gain or lose a row are sorted and rewritten.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.jobs.page_refresh import (
    LOADS_METADATA_KEY,
    read_current_edits,
    transactions_loaded_after,
)
from changetrail.operators.cleaning import deduplicate_edits, sort_history
from changetrail.operators.deltas import (
    union_old_and_new,
    count_copies,
    find_regrouped_quotes,
)
from changetrail.operators.joins import join_on, prefilter_by_keys
from changetrail.operators.keys import enrich
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS
from changetrail.storage.derived import SETTINGS_METADATA_KEY
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store

_LINEAGE_METADATA_KEY = "made_from"


@dataclass(frozen=True)
class SourceState:
    """Tracks the state of the stored edits from which table `name` was last built."""

    store: Store
    name: str

    def is_void(self) -> bool:
        """Return whether the table needs a full rebuild because it is missing or was built with different rules."""
        return self._recorded().get("rules") != self._current()["rules"]

    def new_transactions(self) -> DataFrame | None:
        """Return the transactions whose pages changed since the last build, or None if there are none."""
        load_no = self._recorded()["load_no"]
        return (
            transactions_loaded_after(self.store, load_no)
            if load_no < self._current()["load_no"]
            else None
        )

    def record(self) -> None:
        """Mark the table as up to date in the current transaction."""
        self.store.notes.setdefault(_LINEAGE_METADATA_KEY, {})[
            self.name
        ] = self._current()

    def _recorded(self) -> dict:
        return self.store.notes.get(_LINEAGE_METADATA_KEY, {}).get(self.name, {})

    def _current(self) -> dict:
        return {
            "rules": dict(self.store.notes[SETTINGS_METADATA_KEY]),
            "load_no": self.store.notes[LOADS_METADATA_KEY],
        }


def _find_stale_quotes(
    store: Store, lookup: DataFrame, source_state: SourceState
) -> DataFrame:
    quotes = find_regrouped_quotes(
        union_old_and_new(store.read("history_lookup"), lookup)
    )
    if (transactions := source_state.new_transactions()) is not None:
        quotes = quotes.union(
            lookup.join(transactions, "transaction_id", "semi").select(*QUOTE_COLUMNS)
        )
    return materialize(quotes.distinct())


def _month_partition() -> Column:
    """Return an edit's month as 'yyyy-MM', or 'undated', so that partition values sort in history order."""
    return F.coalesce(
        F.substring(F.col("action_ts").cast("string"), 1, 7), F.lit("undated")
    )


def _quote_hash() -> Column:
    """Hash the quote columns. At worst, a collision causes an unnecessary partition read."""
    return F.xxhash64(*QUOTE_COLUMNS).alias("quote_hash")


def _collect_distinct_months(df: DataFrame, month_col: Column | str) -> set[str]:
    return {month for (month,) in df.select(month_col).distinct().collect()}


def _overwrite_month_partitions(
    store: Store, history: DataFrame, months: Collection[str] | None = None
) -> None:
    """Overwrite the given month partitions with `history`, or the whole table if `months` is None."""
    if months is None:
        store.drop("history")
        store.drop("quote_months")
    store.append(
        "history",
        sort_history(history.withColumn("month", _month_partition()), ["month"]),
        "month",
        months or (),
    )
    quote_months = (
        store.read("history", months).select(_quote_hash(), "month").distinct()
    )
    store.append(
        "quote_months", quote_months.hint("rebalance", "month"), "month", months or ()
    )


def _diff_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return count_copies(union_old_and_new(old_rows, new_rows)).where(
        "old_count != new_count"
    )


def read_history(store: Store, months: Collection[str] | None = None) -> DataFrame:
    """Read the published history, optionally pruned to `months` such as '2024-01'. Other partitions are not listed."""
    return store.read("history", months).select(*HISTORY_COLUMNS)


def read_quotes(store: Store, quotes: DataFrame) -> DataFrame:
    """Read history rows matching the materialized `quotes` on `QUOTE_COLUMNS`, scanning only their month partitions."""
    quote_months = store.read("quote_months").join(
        quotes.select(_quote_hash()), "quote_hash", "semi"
    )
    history = read_history(store, _collect_distinct_months(quote_months, "month"))
    return join_on(
        prefilter_by_keys(history, QUOTE_COLUMNS, quotes.select(*QUOTE_COLUMNS)),
        quotes,
        QUOTE_COLUMNS,
        "semi",
    )


def _rebuild_history(store: Store) -> DataFrame:
    history = deduplicate_edits(
        enrich(read_current_edits(store), store.read("history_lookup"))
    )
    old_history = read_history(store) if "history" in store else history.limit(0)
    _overwrite_month_partitions(store, history)
    return _diff_rows(old_history, read_history(store))


def _update_history_incrementally(store: Store, stale_quotes: DataFrame) -> DataFrame:
    affected_lookup = materialize(
        join_on(store.read("history_lookup"), stale_quotes, QUOTE_COLUMNS, "semi")
    )
    recomputed = materialize(
        deduplicate_edits(
            enrich(read_current_edits(store, affected_lookup), affected_lookup)
        )
    )
    differences = materialize(_diff_rows(read_quotes(store, stale_quotes), recomputed))
    if months := _collect_distinct_months(differences, _month_partition()):
        unchanged = join_on(
            read_history(store, months), stale_quotes, QUOTE_COLUMNS, "anti"
        )
        _overwrite_month_partitions(
            store,
            unchanged.unionByName(recomputed.where(_month_partition().isin(months))),
            months,
        )
    return differences


def publish_history(lookup: DataFrame, store: Store) -> DataFrame | None:
    """Publish `history` from the stored pages and `lookup`, chronological when ordered by `month` and file name.

    Returns the distinct rows whose occurrence count changed, with their `old_count` and `new_count`. If no quotes are
    stale, no table is written and the result is None.
    """
    source_state = SourceState(store, "history")
    lookup = lookup.select("transaction_id", *QUOTE_COLUMNS)
    with store.transaction():
        stale_quotes = (
            None
            if source_state.is_void() or "quote_months" not in store
            else _find_stale_quotes(store, lookup, source_state)
        )
        source_state.record()
        if stale_quotes is not None and stale_quotes.isEmpty():
            return None
        store.replace("history_lookup", lookup)
        return (
            _rebuild_history(store)
            if stale_quotes is None
            else _update_history_incrementally(store, stale_quotes)
        )
