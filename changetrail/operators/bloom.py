"""A Bloom filter over 64-bit hashes, built and probed with built-in Spark functions.

All bits of a key are in one 64-bit word, so a probe is a single comparison. The words are stored as a table of
fixed-size blocks. The table is built by an aggregation, and its size is bounded regardless of the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 64
_BLOCK_WORDS = 64
# Number of hash bits used to index a word in a block, or a bit in a word.
_CHOICE_BITS = 6
# Gives a false positive rate of about 0.5%; more bits are not worth the space.
_AMPLE_BITS_PER_KEY = 16
_MAX_PROBES = 6

# Size of a block's words plus its row and hash table entry overhead.
BLOCK_BYTES = _BLOCK_WORDS * 8 + 96


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter parameters: the number of `blocks` and the number of bits set per key (`probes`)."""

    blocks: int
    probes: int

    @classmethod
    def sized(cls, key_count: int, max_bytes: int) -> BloomFilter:
        """Return the best filter for `key_count` keys within `max_bytes`, which must fit at least one block."""
        block_bits = _BLOCK_WORDS * _WORD_BITS
        num_keys = max(key_count, 1)
        blocks = min(
            max_bytes // BLOCK_BYTES, ceil(num_keys * _AMPLE_BITS_PER_KEY / block_bits)
        )
        return cls(
            blocks,
            min(max(round(0.6 * blocks * block_bits / num_keys), 1), _MAX_PROBES),
        )

    def build(self, hashes: DataFrame) -> DataFrame:
        """Build the non-empty blocks, as `_block` and `_words`, from a single-column DataFrame of hashes."""
        block, word, mask = self._place(F.col(hashes.columns[0]))
        words = hashes.groupBy(block.alias("_block"), word.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        blocks = words.groupBy("_block").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")
        )
        dense_words = F.transform(
            F.lit(list(range(_BLOCK_WORDS))),
            lambda i: F.coalesce(F.col("set")[i], F.lit(0)),
        )
        return blocks.select("_block", dense_words.alias("_words"))

    def matches(self, key_hash: Column) -> Column:
        """Return a join condition against the blocks that is true if the filter might contain `key_hash`."""
        block, word, mask = self._place(key_hash)
        return (block == F.col("_block")) & (
            F.get("_words", word).bitwiseAND(mask) == mask
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        word, *bit_offsets = (
            F.shiftrightunsigned(key_hash, _CHOICE_BITS * i)
            .bitwiseAND(2**_CHOICE_BITS - 1)
            .cast("int")
            for i in range(self.probes + 1)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in bit_offsets
        ]
        return (
            F.pmod(F.xxhash64(key_hash), F.lit(self.blocks)),
            word,
            reduce(lambda a, b: a.bitwiseOR(b), masks),
        )
