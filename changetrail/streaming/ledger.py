"""Deduplicate rows across batches using a ledger table of previously seen keys.

Late rows must never be dropped, so keys never expire. Unlike streaming state, the ledger is not tied to a fixed
partition count. Its files are sorted by a locator: a string, such as a page name or edit timestamp, that is identical
for equal keys. Each batch scans only the ranges that cover its own locators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.skipping import PREFIX_LENGTH, filter_by_covering_ranges
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store


def build_time_locator(timestamp: Column, undated: Column) -> Column:
    """Build a locator from `timestamp` truncated to seconds. Null timestamps sort last, ordered by `undated`."""
    return F.coalesce(
        F.left(timestamp.cast("string"), F.lit(19)), F.concat(F.lit("~"), undated)
    )


def register_new_keys(
    store: Store, ledger_table: str, df: DataFrame, keys: Sequence[str], locator: Column
) -> DataFrame:
    """Append unseen values of `keys` to `ledger_table` and return one row for each.

    `locator` must be identical for equal keys, and should cluster keys that tend to arrive together. Scanned ledger
    rows are first semi-joined to the batch's keys, so no stored data is shuffled when the batch is small enough to
    broadcast. Call this in the transaction that publishes the rows.
    """
    locator = F.left(
        F.make_valid_utf8(F.coalesce(locator, F.lit(""))), F.lit(PREFIX_LENGTH)
    )
    df = materialize(df.dropDuplicates(list(keys)).withColumn("locator", locator))
    if ledger_table in store:
        candidate_keys_df = filter_by_covering_ranges(
            store.read(ledger_table), df.select("locator")
        ).select(*keys)
        df = materialize(
            join_on(
                df,
                join_on(candidate_keys_df, df.select(*keys), keys, "semi"),
                keys,
                "anti",
            )
        )
    store.append(
        ledger_table, df.select("locator", *keys), sorted_by=["locator", *keys]
    )
    return df.drop("locator")
