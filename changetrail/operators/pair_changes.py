"""Build the changelog for selected snapshot pairs, for incremental jobs.

Each snapshot is aggregated once into a small state table holding the status and a parts digest per quote version.
Pairs are compared on these states first, since most quotes do not change between exports. Only quotes whose
digests differ have their lines compared part by part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.aggregates import multiset_hash, first_non_null
from changetrail.operators.changelog import ADDED, REMOVED, combine_into_changelog
from changetrail.operators.joins import join_on, prefilter_by_keys
from changetrail.schemas import QUOTE_KEY
from changetrail.storage.scratch import materialize


def quote_states(lines: DataFrame, key: Sequence[str] = QUOTE_KEY) -> DataFrame:
    """Aggregate cleaned lines to one row per `snapshot_id` and `key`, with `status` and `parts_digest`.

    Equal digests imply equal part sets. Digests can also differ when only a part's number of occurrences changes.
    """
    digest = multiset_hash(F.col("part_number")).alias("parts_digest")
    return lines.groupBy("snapshot_id", *key).agg(first_non_null("status"), digest)


def _join_pair_sides(
    df: DataFrame, pairs: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return the rows of both snapshots in each pair, flagging the newer snapshot's rows with `is_new`."""
    sides = pairs.select("*", F.explode(F.lit([False, True])).alias("is_new"))
    return df.join(
        sides.withColumn("snapshot_id", F.expr("if(is_new, ts2, ts1)")),
        [*series, "snapshot_id"],
    )


def find_changed_quotes(
    pairs: DataFrame, states: DataFrame, series: Sequence[str], quote_key: Sequence[str]
) -> DataFrame:
    """Return each pair's quote versions where `status_changed` or `digests_differ`, with the old and new status."""

    def get_side_value(name: str, is_new: bool) -> Column:
        return F.max(F.when(F.col("is_new") == is_new, F.col(name)))

    old_status = get_side_value("status", False)
    new_status = get_side_value("status", True)
    comparisons = (
        _join_pair_sides(states, pairs, series)
        .groupBy(*series, "ts1", "ts2", *quote_key)
        .agg(
            old_status.alias("old_status"),
            new_status.alias("new_status"),
            (F.bool_and("has_status") & ~old_status.eqNullSafe(new_status)).alias(
                "status_changed"
            ),
            (
                ~get_side_value("parts_digest", False).eqNullSafe(
                    get_side_value("parts_digest", True)
                )
            ).alias("digests_differ"),
        )
    )
    return comparisons.where("status_changed OR digests_differ")


def compare_pairs(
    pairs: DataFrame,
    states: DataFrame,
    lines: DataFrame,
    series: Sequence[str] = (),
    quote_key: Sequence[str] = QUOTE_KEY,
) -> DataFrame:
    """Compute the `build_changelog` rows for these pairs from `quote_states` output and cleaned lines.

    `pairs` has the `series` columns, `ts1`, `ts2` and `has_status` (true if both snapshots have a status column).
    Parts are shuffled by quote and part to avoid skew: even a quote with a third of all lines spreads over the cluster.
    """
    change_key = [*series, "ts2", *quote_key]
    changed_quotes = materialize(find_changed_quotes(pairs, states, series, quote_key))
    lines = _join_pair_sides(
        lines.select(*series, "snapshot_id", *quote_key, "part_number"), pairs, series
    )
    part_changes = (
        prefilter_by_keys(
            lines,
            change_key,
            changed_quotes.where("digests_differ").select(*change_key),
        )
        .where(F.col("part_number").isNotNull())
        .groupBy(*change_key, "part_number")
        .agg(
            F.when(F.bool_and("is_new"), ADDED)
            .when(~F.bool_or("is_new"), REMOVED)
            .alias("change_type")
        )
        .where(F.col("change_type").isNotNull())
    )
    return combine_into_changelog(
        join_on(part_changes, changed_quotes, change_key),
        changed_quotes,
        series,
        quote_key,
    )
