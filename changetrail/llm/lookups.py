"""Salted lookup joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to `lookup`, salting the join keys to spread hot keys across tasks.

    Each key's rows are hashed into `NUM_SALTS` buckets by `salt_source`. Lookup rows are replicated only for the
    (key, salt) pairs that occur in `df`, so a rare key costs one extra row and no unused copies are made.
    `lookup` must have one row per key, and keys must not be null.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_source), F.lit(NUM_SALTS)).cast("short")
    )
    salted_entries = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_entries, [*keys, "_salt"], how).drop("_salt")
