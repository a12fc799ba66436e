"""Exact item co-occurrence counts that avoid generating all pairs of a very large basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.rows import top_n_per_key
from changetrail.storage.scratch import checkpoint, materialize

BLOCK_SIZE = 128


def _count_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs by tile. Each basket is hashed into blocks, and a tile covers at most two blocks."""
    num_blocks = F.ceil(F.col("basket.size") / block_size)
    tiles = (
        basket_items.select(
            "basket", "item", F.pmod(F.xxhash64("item"), num_blocks).alias("block")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            "basket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(F.collect_list(F.struct("item", "block")).alias("entries"))
    )
    return (
        tiles.select("low", "high", "entries", F.explode("entries").alias("a"))
        .select("low", "high", "a", F.explode("entries").alias("b"))
        .where("a.item < b.item AND (low = high OR a.block != b.block)")
        .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg(F.count("*").alias("together"))
    )


def _count_with_lookups(
    basket_items: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count pairs, deferring each item's `min_support` - 1 largest oversized baskets to a lookup.

    Deferred baskets alone cannot make a pair frequent, so every frequent pair is still generated from a smaller
    basket, although it may be undercounted. A shared basket is missed if either item deferred it. Both items
    rank baskets in the same order, so every missed basket was deferred by the item whose smallest deferred
    basket ranks lower. Looking up the other item in those few baskets completes the count.
    """
    oversized = basket_items.where(F.col("basket.size") > block_size)
    deferred = materialize(
        top_n_per_key(oversized, ["item"], [F.desc("basket")], min_support - 1)
    )
    pairs = _count_in_blocks(
        basket_items.join(deferred, ["basket", "item"], "anti"), block_size
    )

    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        pairs = join_on(
            pairs,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            [f"item_{side}"],
            "left",
        )
    min_a = F.array_min("aside_a")
    min_b = F.array_min("aside_b")
    baskets_to_check = F.when(min_a <= min_b, F.col("aside_a")).when(
        min_b < min_a, F.col("aside_b")
    )
    lookups = (
        pairs.withColumn(
            "item", F.when(min_a <= min_b, F.col("item_b")).otherwise(F.col("item_a"))
        )
        .where(
            F.col("together") + F.zeroifnull(F.array_size(baskets_to_check))
            >= min_support
        )
        .select(
            "item_a",
            "item_b",
            "together",
            "item",
            F.explode_outer(baskets_to_check).alias("basket"),
        )
    )
    return (
        join_on(
            lookups,
            oversized.withColumn("found", F.lit(True)),
            ["basket", "item"],
            "left",
        )
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + F.count("found")).alias("together"))
        .where(F.col("together") >= min_support)
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_support` baskets, given (basket, item) rows.

    Returns `item_a` < `item_b`, the co-occurrence count `together`, the per-item basket counts `count_a` and
    `count_b`, and `lift`. Infrequent items are pruned before pairs are generated.
    """
    basket_items = materialize(basket_items.toDF("basket", "item").distinct())
    sizes = checkpoint(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    item_counts = materialize(
        basket_items.groupBy("item").count().where(F.col("count") >= min_support)
    )

    # Only oversized baskets need their exact size, and there are few of them.
    with_size = join_on(
        basket_items,
        materialize(sizes.where(F.col("size") > block_size)),
        ["basket"],
        "left",
    )
    with_size = with_size.fillna({"size": block_size}).select(
        F.struct("size", "basket").alias("basket"), "item"
    )
    if min_support > 1:
        pairs = _count_with_lookups(
            join_on(with_size, item_counts, ["item"], "semi"), min_support, block_size
        )
    else:
        pairs = _count_in_blocks(with_size, block_size)

    for side in "ab":
        pairs = join_on(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), [f"item_{side}"]
        )
    expected = F.col("count_a").cast("double") * F.col("count_b")
    return pairs.withColumn(
        "lift",
        F.col("together").cast("double")
        * sizes.select(F.count("*")).scalar()
        / expected,
    )
