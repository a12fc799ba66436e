"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.operators.bloom import BLOCK_BYTES, BloomFilter

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 32


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, which have the same names on both sides.

    Also use this for skewed join keys. Adaptive query execution splits a skewed partition only if both sides
    come directly from a shuffle. In a plain join, a side just aggregated by the same keys skips its shuffle,
    which prevents the split; a null-safe join always shuffles it.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def build_membership_filter(
    keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[..., DataFrame]:
    """Return a function that keeps rows whose keys are in `keys_df`, plus a few false positives, without a shuffle.

    At most `max_bytes` are broadcast: the key hashes if they fit, otherwise a Bloom filter of them. The default fits
    2 million hashes. A Bloom filter of that size rejects 98% of non-matching rows with 45 million keys, and 80% with
    125 million. Key types must match `keys_df`, and nulls compare equal. With `passing=False` the function returns
    exactly the rows that it would otherwise drop.
    """
    if max_bytes < BLOCK_BYTES:
        return lambda df, keys, passing=True: df if passing else df.limit(0)
    hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_wanted"))
    key_count = keys_df.count()
    if key_count * _BYTES_PER_ROW <= max_bytes:
        filter_df, matches = hashes, lambda key_hash: key_hash == F.col("_wanted")
    else:
        bloom = BloomFilter.sized(key_count, max_bytes)
        filter_df, matches = bloom.build(hashes), bloom.matches

    def apply_filter(
        df: DataFrame, keys: Sequence[Column | str], passing: bool = True
    ) -> DataFrame:
        return df.join(
            F.broadcast(filter_df),
            matches(F.xxhash64(*keys)),
            "semi" if passing else "anti",
        )

    return apply_filter


def prefilter_by_keys(
    df: DataFrame,
    keys: Sequence[Column | str],
    keys_df: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Filter rows with `build_membership_filter`. The caller must handle false positives, usually by an exact join."""
    return build_membership_filter(keys_df, max_bytes)(df, keys)
