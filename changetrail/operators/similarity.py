"""Approximate Jaccard nearest neighbours without all-pairs comparison. Every set that has a match gets one.

1. Identical sets are detected by fingerprint, matched to each other and deduplicated to one representative.
2. Each set is bucketed by its rarest items only. Two sufficiently similar sets must share
   one of these items (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
3. Within each bucket, every set is compared with two representative sets. Among many near-duplicates, this finds a
   good match in linear time.
4. A hot bucket, where many sets could still find a significantly better match, is split by the next shared item
   and step 3 is repeated, as long as splitting reduces the work.
5. Those sets then search their buckets. Whole classes are pruned by size and item position before pairs are
   generated (Xiao, Wang, Lin and Yu, 2008), and most pairs by a bitmap filter (Sandes, Teodoro and Melo, 2020).

A bucket entry has the bucket's `signature`, the set's `id`, `size` and `bitmap`, the `position` of the
signature's last item in the set, and its `reach`: an upper bound on its overlap with any set whose rarest
shared items form that signature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_row_number
from changetrail.storage.scratch import materialize

HOT_BUCKET_SIZE = 500

_BITMAP_WORDS = 2
_MIN_SAVING = 0.1
_EPSILON = 1e-9
_PARTNER_ALIASES = ("id AS partner", "size AS partner_size", "bitmap AS partner_bitmap")


def _summarize_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's `size` and `bitmap`, and the `first` and `last` id among identical sets."""
    fingerprint = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    )
    word_index = F.pmod(F.xxhash64("item"), _BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, hash(item) & 63)")
    bitmap = F.array(
        *[
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_BITMAP_WORDS)
        ]
    )
    sets = (
        members.groupBy("id")
        .agg(
            F.count("*").alias("size"),
            fingerprint.alias("fingerprint"),
            bitmap.alias("bitmap"),
        )
        .where(F.col("size") >= min_size)
    )
    groups = sets.groupBy("size", "fingerprint").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    return join_on(sets, groups, ["size", "fingerprint"]).drop("fingerprint")


def _rank_items(members: DataFrame) -> DataFrame:
    """Assign each item a `position` in its set by ascending frequency, then keep items shared by multiple sets."""
    with_counts = materialize(
        join_on(members, members.groupBy("item").count(), ["item"])
    )
    return (
        with_row_number(with_counts, ["id"], ["count", "item"], "position")
        .where("count > 1")
        .drop("count")
    )


def _passes_bitmap_filter(similarity: Column | float) -> Column:
    """Reject only pairs below `similarity`: bitmap Hamming distance is a lower bound on the symmetric difference."""
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap[{i}] ^ partner_bitmap[{i}])")
        for i in range(_BITMAP_WORDS)
    )
    return hamming_distance * (1 + similarity) <= F.expr("size + partner_size") * (
        1 - similarity
    )


def _generate_initial_candidates(entries: DataFrame, threshold: float) -> DataFrame:
    """Pair each entry with two sets in its bucket: the one with the lowest fraction of rarer items, and the smallest.

    The smallest set matches at least as well as any set that shares only the signature and would be lost in a split.
    """
    partner = F.struct(*map(F.expr, _PARTNER_ALIASES))
    most_typical = F.min_by(partner, F.expr("struct(-reach / size, size, id)"))
    smallest = F.min_by(partner, F.struct("size", "id"))
    representatives = entries.groupBy("signature").agg(
        F.inline(F.array_distinct(F.array(most_typical, smallest)))
    )
    return join_on(
        entries,
        representatives,
        ["signature"],
        also=_passes_bitmap_filter(threshold - _EPSILON),
    )


def _with_target_similarity(
    entries: DataFrame, matches: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Add `goal`, the lowest similarity that must not be missed, and `seeks`, whether it is reachable in the bucket."""
    target = F.coalesce(F.col("similarity") + tolerance, F.lit(threshold)) - _EPSILON
    return (
        join_on(entries, matches.select("id", "similarity"), ["id"], "left")
        .withColumns(
            {"goal": target, "seeks": F.col("reach") >= target * F.col("size")}
        )
        .drop("similarity")
    )


def _split_hot_buckets(
    entries: DataFrame, ranked: DataFrame, threshold: float, crowd_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries of unsplit buckets and of the new sub-buckets. The latter is None if no bucket is hot."""
    pair_count = F.expr("count(*) * double(count_if(seeks))").alias("pairs")
    buckets = entries.groupBy("signature").agg(
        pair_count, F.count_if("seeks").alias("seekers")
    )
    hot_buckets = materialize(buckets.where(F.col("seekers") > crowd_size))
    if hot_buckets.isEmpty():
        return entries, None

    max_skipped = F.floor(F.col("reach") - F.col("size") * (threshold - _EPSILON))
    next_positions = (
        join_on(entries, hot_buckets, ["signature"], "semi")
        .withColumn("skipped", F.explode(F.sequence(F.lit(0), max_skipped)))
        .withColumns(
            {
                "position": F.expr("position + skipped + 1"),
                "reach": F.expr("reach - skipped"),
            }
        )
        .withColumn("seeks", F.expr("reach >= goal * size"))
    )
    sub_entries = materialize(
        join_on(
            next_positions, ranked.select("id", "position", "item"), ["id", "position"]
        )
    )

    sub_buckets = sub_entries.groupBy("signature", "item").agg(pair_count)
    remaining_pairs = sub_buckets.groupBy("signature").agg(
        F.sum("pairs").alias("remaining")
    )
    reduces_pairs = F.zeroifnull("remaining") <= F.col("pairs") * (1 - _MIN_SAVING)
    split_buckets = materialize(
        hot_buckets.join(remaining_pairs, "signature", "left").where(reduces_pairs)
    )
    sub_entries = join_on(sub_entries, split_buckets, ["signature"], "semi").withColumn(
        "signature", F.xxhash64("signature", "item")
    )
    return join_on(entries, split_buckets, ["signature"], "anti"), sub_entries.select(
        entries.columns
    )


def _generate_remaining_candidates(entries: DataFrame) -> DataFrame:
    """Generate all pairs within a bucket that could reach the first set's `goal` similarity."""
    partners = entries.selectExpr(
        "signature", *_PARTNER_ALIASES, "reach AS partner_reach"
    )
    class_key = ["signature", "partner_size", "partner_reach"]
    max_overlap = F.least("reach", "partner_reach")
    can_meet_target = max_overlap >= F.col("goal") * (
        F.expr("size + partner_size") - max_overlap
    )
    classes = join_on(
        entries.where("seeks"),
        partners.select(class_key).distinct(),
        ["signature"],
        also=can_meet_target,
    )
    return join_on(
        classes, partners, class_key, also=_passes_bitmap_filter(F.col("goal"))
    )


def _update_best_matches(
    matches: DataFrame, candidates: DataFrame, ranked: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's best match among existing `matches` and candidates whose exact similarity meets `threshold`."""
    pair_key = ["id", "size", "partner", "partner_size"]
    items = ranked.select("id", "item")
    pairs = candidates.where("id != partner").select(pair_key).distinct()
    passes_size_filter = (
        F.least("size", "partner_size") / F.greatest("size", "partner_size")
        >= threshold
    )
    left_items = join_on(pairs.where(passes_size_filter), items, ["id"])
    verified_pairs = (
        join_on(left_items, items.toDF("partner", "item"), ["partner", "item"], "semi")
        .groupBy(pair_key)
        .agg(F.expr("count(*) / (size + partner_size - count(*))").alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .selectExpr("stack(2, id, partner, partner, id) AS (id, partner)", "similarity")
    )
    best_match = F.min_by("partner", F.struct(-F.col("similarity"), "partner"))
    return (
        matches.union(verified_pairs)
        .groupBy("id")
        .agg(best_match.alias("partner"), F.max("similarity").alias("similarity"))
    )


def find_nearest_sets(
    members: DataFrame,
    threshold: float,
    tolerance: float,
    min_size: int = 1,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Find each set's nearest match from (set id, item) rows, returning `id`, `size`, `partner` and exact `similarity`.

    Every set with a match at or above `threshold` gets one whose similarity is within `tolerance` of its best match.
    """
    members = materialize(members.toDF("id", "item").distinct())
    sets = materialize(_summarize_sets(members, min_size))
    matches = sets.where("first != last").selectExpr(
        "id", "if(id = first, last, first) AS partner", "1D AS similarity"
    )

    distinct_sets = sets.where("id = first").select("id", "size", "bitmap")
    ranked = materialize(_rank_items(join_on(members, distinct_sets, ["id"])))
    entries = ranked.selectExpr(
        "xxhash64(item) AS signature",
        "id",
        "size",
        "bitmap",
        "position",
        "size - position + 1 AS reach",
    ).where(F.col("reach") >= F.col("size") * (threshold - _EPSILON))

    final_entries = []
    while entries is not None:
        matches = materialize(
            _update_best_matches(
                matches,
                _generate_initial_candidates(entries, threshold),
                ranked,
                threshold,
            )
        )
        unsplit, entries = _split_hot_buckets(
            _with_target_similarity(entries, matches, threshold, tolerance),
            ranked,
            threshold,
            crowd_size,
        )
        final_entries.append(unsplit)

    candidates = _generate_remaining_candidates(
        _with_target_similarity(
            reduce(DataFrame.union, final_entries), matches, threshold, tolerance
        )
    )
    best_matches = _update_best_matches(matches, candidates, ranked, threshold)
    return best_matches.join(sets, "id").select("id", "size", "partner", "similarity")
