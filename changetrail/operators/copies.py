"""Deduplicate rows that were loaded more than once, without shuffling the unique rows.

Exports contain few duplicates, but `dropDuplicates` sorts and shuffles every full row. Instead, a first pass reads
only the row positions and shuffles one small row per 64 input rows to find the duplicated positions. Only the rows
at those positions are then shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.functions.aggregates import BLOCK_ROWS, row_bit, row_block
from changetrail.operators.joins import MAX_BROADCAST_BYTES, build_membership_filter
from changetrail.storage.scratch import materialize

# Maximum number of duplicates of one row to send to a single task without partial deduplication.
_MAX_DUPLICATES = 100_000
_HASH_COLUMN = "_position_hash"


def find_duplicate_positions(
    df: DataFrame, keys: Sequence[str], counted: bool = False
) -> DataFrame:
    """Return duplicated (`keys`, `row_seq`) positions. If one occurs more than twice, its whole block is returned.

    A parity bitmap identifies the positions that occur twice in a block, and the block's row count shows whether
    there are further duplicates. If `counted` is true, that row count is included as `_block_size`.
    """
    bit = F.coalesce(row_bit(), F.lit(1))
    present_mask, count = F.bit_or(bit), F.count("*")
    even_mask = present_mask.bitwiseXOR(F.bit_xor(bit))
    duplicate_mask = F.when(
        F.bit_count(present_mask) + F.bit_count(even_mask) == count, even_mask
    ).otherwise(present_mask)
    blocks = df.groupBy(*keys, row_block()).agg(
        duplicate_mask.alias("_repeated"), count.alias("_block_size")
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK_ROWS - 1)),
        lambda offset: F.bit_get("_repeated", offset) == 1,
    )
    positions = F.transform(
        offsets, lambda offset: F.col("row_block") * BLOCK_ROWS + offset
    )
    duplicates = blocks.where("_repeated != 0").select(
        *keys, F.explode(positions).alias("row_seq"), "_block_size"
    )
    return duplicates if counted else duplicates.drop("_block_size")


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Keep one row per `keys` and `row_seq`, treating nulls as equal.

    At most `max_bytes` are broadcast. If the duplicated positions do not fit, a growing share of the unique rows is
    also shuffled, without changing the result. `df` is read more than once, so it should come from a scan.

    By default `dropDuplicates` sorts before the shuffle, so a task reading exports that were loaded twice would buffer
    its entire input. Repartitioning first limits each sort to one shuffle partition.
    """
    dedup_key = [*keys, "row_seq"]
    duplicate_positions = materialize(find_duplicate_positions(df, keys, counted=True))
    filter_candidates = build_membership_filter(
        duplicate_positions.select(*dedup_key), max_bytes
    )
    is_skewed = not duplicate_positions.where(
        F.col("_block_size") > _MAX_DUPLICATES
    ).isEmpty()
    # Partition by a hash: Spark drops constant grouping keys, so partitioning by the keys could add another shuffle.
    candidates = filter_candidates(df, dedup_key).withColumn(
        _HASH_COLUMN, F.hash(*dedup_key)
    )
    # On skew, salt with the input partition id to partially deduplicate hot keys, at the cost of a second shuffle.
    repartitioned = (
        candidates.repartition(_HASH_COLUMN, F.spark_partition_id())
        if is_skewed
        else candidates.repartition(_HASH_COLUMN)
    )
    deduplicated = repartitioned.dropDuplicates([*dedup_key, _HASH_COLUMN]).drop(
        _HASH_COLUMN
    )
    return filter_candidates(df, dedup_key, passing=False).unionByName(deduplicated)
