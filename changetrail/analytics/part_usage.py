"""Part usage across quotes: quote counts, churn, replacements and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.aggregates import most_frequent
from changetrail.functions.dates import month_start
from changetrail.operators.changelog import ADDED, REMOVED, align, part_events
from changetrail.operators.cooccurrence import find_frequent_pairs
from changetrail.operators.graphs import resolve_chains
from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import Snapshots
from changetrail.storage.scratch import checkpoint


def estimate_quotes_per_part(snapshots: Snapshots) -> DataFrame:
    """Estimate the number of distinct quote versions containing each part, per month and overall (null `month`).

    Each HyperLogLog sketch is at most 4 KB, with a standard error of 1.6%, regardless of cardinality.
    The overall estimate comes from the union of the monthly sketches.
    """
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different positions.
    quote_hash = F.xxhash64(
        *snapshots.key, *[F.col(name).isNull() for name in snapshots.key]
    )
    return (
        snapshots.annotate(
            snapshots.part_lines(), "snapshot_no", captured_at="captured_at"
        )
        .groupBy("part_number", month_start(F.col("captured_at")).alias("month"))
        .agg(F.hll_sketch_agg(quote_hash).alias("sketch"))
        .withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("part_number", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("quote_count"))
    )


def compute_part_churn(snapshots: Snapshots) -> DataFrame:
    """Count each part's additions and removals for quotes present in both snapshots of a comparison."""
    join_keys = [*snapshots.key, "snapshot_no"]
    matched_quotes = align(snapshots.states(), snapshots.key).where(
        "old IS NOT NULL AND new IS NOT NULL"
    )
    events = join_on(
        part_events(snapshots),
        matched_quotes.select(*join_keys, F.lit(True).alias("counts")),
        join_keys,
        "left",
    )
    is_added = F.col("change_type") == ADDED
    removed_count = F.count_if(F.col("counts") & ~is_added)
    # A part in n consecutive snapshots is retained in n - 1 comparisons; a removal adds one more to `held_count`.
    retained_count = F.sum(F.when(is_added, F.col("stay_length") - 1))
    return (
        events.groupBy("part_number")
        .agg(
            (retained_count + removed_count).alias("held_count"),
            removed_count.alias("removed_count"),
            F.count_if(F.col("counts") & is_added).alias("added_count"),
            F.count_distinct(F.when(F.col("counts"), F.struct(*snapshots.key))).alias(
                "quotes_affected"
            ),
        )
        .where("held_count > 0 OR added_count > 0")
        .withColumn("removal_rate", F.try_divide("removed_count", "held_count"))
    )


def count_swaps(snapshots: Snapshots) -> DataFrame:
    """Count how often `new_part` was the only part added to a quote while `old_part` was the only one removed."""
    is_removed = F.col("change_type") == REMOVED
    part = F.col("part_number")
    return (
        part_events(snapshots)
        .groupBy(*snapshots.key, "snapshot_no")
        .agg(
            ((F.count_if(is_removed) == 1) & (F.count("*") == 2)).alias("is_swap"),
            F.max(F.when(is_removed, part)).alias("old_part"),
            F.max(F.when(~is_removed, part)).alias("new_part"),
        )
        .where("is_swap")
        .transform(snapshots.with_pair)
        .groupBy("old_part", "new_part")
        .agg(F.count("*").alias("swap_count"), F.max("ts2").alias("last_snapshot"))
    )


def compute_swap_shares(snapshots: Snapshots) -> DataFrame:
    """Return the result of `count_swaps` with each replacement's `share` of all swaps of the old part."""
    counts = checkpoint(count_swaps(snapshots))
    totals = counts.groupBy("old_part").agg(F.sum("swap_count").alias("total"))
    return join_on(counts, totals, ["old_part"]).selectExpr(
        "old_part",
        "new_part",
        "swap_count",
        "swap_count / total AS share",
        "last_snapshot",
    )


def resolve_replacement_chains(snapshots: Snapshots) -> DataFrame:
    """Resolve every replaced part to its final successor by following each part's most frequent replacement."""
    edges = (
        count_swaps(snapshots)
        .groupBy("old_part")
        .agg(most_frequent("new_part", "swap_count"))
    )
    chains = resolve_chains(edges).toDF(
        "part_number", "next_part", "final_part", "hops"
    )
    return chains.withColumn("in_loop", F.col("hops").isNull())


def find_frequent_part_pairs(snapshots: Snapshots, min_baskets: int = 3) -> DataFrame:
    """Find part pairs that co-occur in the latest state of at least `min_baskets` quote versions, with their lift."""
    lines = snapshots.last_lines(snapshots.key).where("part_number IS NOT NULL")
    pairs = find_frequent_pairs(
        lines.select(F.struct(*snapshots.key), "part_number"), min_baskets
    )
    return pairs.toDF("part_a", "part_b", "together", "baskets_a", "baskets_b", "lift")
