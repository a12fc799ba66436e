"""Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments contains at most l * d / m differing bits. For the first
few segments that threshold is below one, so they must match exactly and serve as a join key. Longer chains then
prune the candidate pairs, and the full distance is computed only for the pairs that remain.

Buckets above a fixed size are split instead of self-joined. Their members already match on the key bits, so the
same principle is applied recursively to the remaining bits. Each level fixes more bits, so buckets of distinct
fingerprints shrink quickly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.llm.documents import checkpoint_to_folder, staged_result
from changetrail.llm.lookups import salted_lookup
from changetrail.operators.rows import create_local_df

BITS = 64


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for linking fingerprints that differ in at most `max_distance` bits.

    The other settings affect only the query plan. More `segments` give longer join keys but more rows; the default
    gives a two-segment key. Buckets with more than `max_bucket` fingerprints are split further.
    """

    max_distance: int = 2
    segments: int | None = None
    max_bucket: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.size <= BITS or self.max_bucket < 1:
            raise ValueError(
                "A ring needs more segments than max_distance, at most 64, and a max_bucket of 1 or more"
            )

    @property
    def size(self) -> int:
        return 2 * self.max_distance + 1 if self.segments is None else self.segments

    @property
    def budgets(self) -> list[int]:
        """Maximum differing bits allowed in a chain of 1, 2, ... segments. The last entry is `max_distance`."""
        return [
            length * self.max_distance // self.size
            for length in range(1, self.size + 1)
        ]

    def chains(self, matched_mask: int) -> Iterator[list[int]]:
        """Segment the bits outside `matched_mask` and yield each start segment's chain masks, shortest first."""
        free_bits = [
            _to_signed_long(1 << bit)
            for bit in range(BITS)
            if not matched_mask >> bit & 1
        ]
        boundaries = [len(free_bits) * i // self.size for i in range(self.size + 1)]
        segments = [
            sum(free_bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        for start in range(self.size):
            yield [
                matched_mask | chain
                for chain in accumulate(segments[start:] + segments[:start])
            ]


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _build_chain_table(
    spark: SparkSession, config: PigeonringConfig, matched_masks: Collection[int]
) -> DataFrame:
    """Build a broadcast table of numbered chains for each mask. Its size is bounded by the config, not the data."""
    key_index = config.budgets.count(0) - 1
    chains = [
        (matched, *chain)
        for matched in matched_masks
        for chain in enumerate(config.chains(matched))
    ]
    rows = [
        (chain_id, matched, start, masks[key_index], masks)
        for chain_id, (matched, start, masks) in enumerate(chains)
    ]
    return F.broadcast(
        create_local_df(
            spark,
            rows,
            "chain int, agreed long, start int, key_mask long, masks array<long>",
        )
    )


def _within_budgets(config: PigeonringConfig) -> Column:
    """Build a predicate for `fingerprint` < `other` pairs within every nonzero budget, shortest chain first."""
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    checks = [
        F.bit_count(differing_bits.bitwiseAND(F.col("masks")[index])) <= budget
        for index, budget in enumerate(config.budgets)
        if budget
    ]
    return reduce(
        lambda acc, check: acc & check, checks, F.col("fingerprint") < F.col("other")
    )


def _iter_links_by_depth(
    fingerprints: DataFrame, config: PigeonringConfig
) -> Iterator[DataFrame]:
    bucket_cols = ["chain", "key"]
    pending_df = fingerprints.withColumn("agreed", F.lit(0).cast("long"))
    matched_masks = [0]
    while matched_masks:
        chains_df = _build_chain_table(pending_df.sparkSession, config, matched_masks)
        join_key = F.col("fingerprint").bitwiseAND(F.col("key_mask")).alias("key")
        exploded_df = pending_df.withColumn(
            "start", F.explode(F.lit(list(range(config.size))))
        )
        bucketed_df = exploded_df.join(chains_df, ["agreed", "start"]).select(
            "fingerprint", "chain", join_key
        )
        counts_df = checkpoint_to_folder(
            bucketed_df.groupBy(*bucket_cols).count().where("count > 1")
        )
        candidates_df = checkpoint_to_folder(
            salted_lookup(bucketed_df, counts_df, bucket_cols, F.col("fingerprint"))
        ).join(chains_df, "chain")

        should_split = (F.col("count") > config.max_bucket) & (
            BITS - F.bit_count("key_mask") >= config.size
        )
        left_df = candidates_df.where(~should_split)
        right_df = left_df.select(*bucket_cols, F.col("fingerprint").alias("other"))
        yield left_df.join(right_df, bucket_cols).where(_within_budgets(config)).select(
            "fingerprint", "other"
        )

        oversized_df = candidates_df.where(should_split).select(
            "fingerprint", F.col("key_mask").alias("agreed")
        )
        pending_df = oversized_df.distinct()
        matched_masks = [
            mask for (mask,) in oversized_df.select("agreed").distinct().collect()
        ]


def find_hamming_links(
    fingerprints: DataFrame, config: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return the distinct pairs `fingerprint` < `other` within `config.max_distance` bits of each other.

    The input must be a single column of distinct longs.
    """
    links_by_depth = _iter_links_by_depth(fingerprints.toDF("fingerprint"), config)
    return staged_result(
        fingerprints.sparkSession,
        lambda: reduce(DataFrame.union, links_by_depth).distinct(),
    )
