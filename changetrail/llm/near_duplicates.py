"""Near-duplicate document clustering using BagMinHash signatures of word shingles.

Texts whose signatures match on a band share an LSH bucket. Any two texts in a bucket that meet the similarity
threshold end up in the same cluster, without materialising all pairs in the bucket:

1. Compare each text with one leader per bucket. This resolves a group of near duplicates in linear time.
2. In buckets that still contain multiple clusters, prune texts with too many unique shingles to match any other
   text. This removes the many candidates that only share boilerplate.
3. Compare the remaining texts exactly in tiles of bounded size, emitting only the edges needed to merge clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.llm.batches import list_array, struct_array, make_text_udf
from changetrail.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    key_columns,
    select_keyed_texts,
    pack_columns,
    checkpoint_to_folder,
    unpack_columns,
)
from changetrail.llm.recurring import Occurrences, find_recurring_keys
from changetrail.llm.shingle_bags import ShingleBags
from changetrail.operators.graphs import connected_components
from changetrail.operators.joins import join_on

_TEXT_OVERHEAD_SHINGLES = 200
_ROUNDING_TOLERANCE = 1e-9
# Use a sort-merge join when a side grows in proportion to the corpus and so should not be broadcast.
_LARGE_TABLE_JOIN_HINT = "merge"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair exactly at the default threshold has a false negative rate of 1 in 14,000.
    `tile_shingles`, the size of one side of a tile, affects only the execution plan.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 5
    tile_shingles: int = 150_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.tile_shingles)
            < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def _sign(texts: pa.Array, matching: NearDuplicateConfig) -> pa.StructArray:
    bags = ShingleBags(texts, matching.shingle_words)
    non_empty = np.flatnonzero(bags.weights)
    band_keys = pa.array(
        bags.band_keys(matching.bands, matching.band_size)[non_empty].ravel()
    )
    return struct_array(
        weight=bags.weights,
        buckets=list_array(band_keys, np.repeat(non_empty, matching.bands), len(texts)),
    )


def _similarity(left: pa.Array, right: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        ShingleBags(left, shingle_words).similarity_to(
            ShingleBags(right, shingle_words)
        )
    )


def _extract_shingle_occurrences(
    texts: pa.Array, shingle_words: int
) -> Iterator[Occurrences]:
    bags = ShingleBags(texts, shingle_words)
    yield bags.owners, {"key": bags.occurrences()}


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one text, along with each bucket's `leader`.

    The leader is the member with the largest total size across its shared buckets.
    """
    members = signatures.select("node", "weight", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    shared = checkpoint_to_folder(
        join_on(members, bucket_sizes, ["bucket"]).select(
            "bucket", "node", "weight", total_bucket_size.alias("company")
        )
    )
    leaders = shared.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("leader")
    )
    return checkpoint_to_folder(join_on(shared.drop("company"), leaders, ["bucket"]))


def _link_to_leaders(
    non_leaders: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    pairs = join_on(non_leaders.select("node", "leader").distinct(), texts, ["node"])
    pairs = join_on(pairs, texts.toDF("leader", "leader_text"), ["leader"])
    similarity_udf = make_text_udf(
        _similarity, "double", shingle_words=matching.shingle_words
    )
    return checkpoint_to_folder(
        pairs.select(
            "node", "leader", similarity_udf("text", "leader_text").alias("similarity")
        )
    )


def _find_multi_class_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple clusters.

    Buckets with the same minimum cluster label form one comparison group, identified by the `arena` column.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.min("label").alias("arena"),
        F.max("label").alias("last"),
        F.min("weight").alias("least_weight"),
    )
    unresolved_buckets = bucket_stats.where("arena != last").drop("last")
    return checkpoint_to_folder(
        join_on(
            members.select("bucket", "node", "weight", "label"),
            unresolved_buckets,
            ["bucket"],
        )
    )


def _filter_candidates(
    members: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Keep the unresolved members that have enough shared shingles to possibly match a text in their bucket."""
    member_texts = join_on(
        texts, members.select("node").distinct(), ["node"], "left_semi"
    )
    shared_shingles = find_recurring_keys(
        member_texts,
        ["node"],
        partial(_extract_shingle_occurrences, shingle_words=matching.shingle_words),
    )
    min_match_weight = F.greatest("least_weight", F.col("weight") * matching.threshold)
    min_overlap = (F.col("weight") + min_match_weight) * (
        matching.threshold / (1 + matching.threshold) - _ROUNDING_TOLERANCE
    )
    return join_on(members, shared_shingles.groupBy("node").count(), ["node"]).where(
        F.col("count") >= min_overlap
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each comparison group into blocks and assign its texts to one `tile` per pair of blocks.

    The largest cluster gets dedicated blocks, which do not need to be compared with each other.
    """
    cost = (F.col("weight") + _TEXT_OVERHEAD_SHINGLES).alias("cost")
    node_costs = members.select("arena", "label", "node", cost).distinct()
    cluster_costs = node_costs.groupBy("arena", "label").agg(
        F.sum("cost").alias("cost")
    )
    block_counts = cluster_costs.groupBy("arena").agg(
        F.max(F.struct("cost", "label"))["label"].alias("major"),
        F.ceil(F.max("cost") / tile_shingles).alias("major_blocks"),
        F.ceil((F.sum("cost") - F.max("cost")) / tile_shingles).alias("minor_blocks"),
    )
    is_major = F.col("label") == F.col("major")
    node_hash = F.xxhash64("node")
    minor_blocks = F.col("minor_blocks")
    block_id = F.when(
        is_major, minor_blocks + F.pmod(node_hash, "major_blocks")
    ).otherwise(F.pmod(node_hash, minor_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        minor_blocks + F.when(is_major, 0).otherwise(F.col("major_blocks")) - 1,
    )
    assignments = join_on(node_costs, block_counts, ["arena"]).select(
        "*", block_id.alias("block"), F.explode(paired_blocks).alias("partner")
    )
    tile_id = F.xxhash64(
        "arena", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select(tile_id.alias("tile"), "label", "node")


def _link_within_tiles(tiles: DataFrame, matching: NearDuplicateConfig) -> DataFrame:
    """Return edges between cluster labels: for each tile, a spanning forest of the clusters linked by similar texts."""

    def merge_clusters(tile: pa.Table) -> pa.Table:
        bags = ShingleBags(tile["text"].combine_chunks(), matching.shingle_words)
        is_similar = bags.similarities() >= matching.threshold
        labels = tile["label"].combine_chunks().dictionary_encode()
        cluster_ids = labels.indices.to_numpy()
        roots = np.arange(len(labels.dictionary))
        for row in np.flatnonzero(
            (is_similar & (cluster_ids[:, None] != cluster_ids)).any(axis=1)
        ):
            roots[np.isin(roots, roots[cluster_ids[is_similar[row]]])] = roots[
                cluster_ids[row]
            ]
        merged_ids = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "label": labels.dictionary.take(merged_ids),
                "other": labels.dictionary.take(roots[merged_ids]),
            }
        )

    return checkpoint_to_folder(
        tiles.groupBy("tile")
        .applyInArrow(merge_clusters, "label binary, other binary")
        .distinct()
    )


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace each `label` that appears as a node in `label_mapping` with that node's cluster label."""
    joined = join_on(df, label_mapping.toDF("label", "new_label"), ["label"], "left")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _iter_label_mappings(
    signatures: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> Iterator[DataFrame]:
    """Yield `node` to `label` mappings that, applied in order, give all texts in a cluster the same label."""
    members = _find_shared_buckets(signatures)
    candidates = members.select("node").distinct().hint(_LARGE_TABLE_JOIN_HINT)
    texts = checkpoint_to_folder(
        join_on(texts, candidates, ["node"], "left_semi").dropDuplicates(["node"])
    )
    non_leaders = members.where("node != leader")
    edges = _link_to_leaders(non_leaders, texts, matching).where(
        F.col("similarity") >= matching.threshold
    )
    label_mapping = checkpoint_to_folder(
        connected_components(edges.select("node", "leader"))
    )
    yield label_mapping

    unresolved = _find_multi_class_members(
        _relabel(non_leaders.withColumn("label", F.col("node")), label_mapping)
    )
    if unresolved.isEmpty():
        return
    tiles = _assign_tiles(
        _find_multi_class_members(
            checkpoint_to_folder(_filter_candidates(unresolved, texts, matching))
        ),
        matching.tile_shingles,
    )
    edges = _link_within_tiles(join_on(tiles, texts, ["node"]), matching)
    if not edges.isEmpty():
        yield checkpoint_to_folder(connected_components(edges))


def _cluster_documents(docs: DataFrame, matching: NearDuplicateConfig) -> DataFrame:
    """Return the cluster's `first` document and `class_size` for each document in a cluster with multiple rows."""
    # Exact duplicates hash to a single node, so the number of copies does not affect later stages.
    node = F.unhex(F.sha2("text", 256)).substr(1, 16).alias("node")
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, node, F.make_valid_utf8("text").alias("text")
    )
    signature_udf = make_text_udf(
        _sign, "weight long, buckets array<long>", matching=matching
    )
    signatures = checkpoint_to_folder(
        texts.select(
            *DOCUMENT_KEY, "node", signature_udf("text").alias("signed")
        ).select(*DOCUMENT_KEY, "node", "signed.*")
    )

    labelled = signatures.groupBy(*DOCUMENT_KEY, F.col("node").alias("label")).count()
    for label_mapping in _iter_label_mappings(
        signatures.drop(*DOCUMENT_KEY).distinct(), texts.drop(*DOCUMENT_KEY), matching
    ):
        labelled = _relabel(labelled, label_mapping)
    labelled = checkpoint_to_folder(labelled)
    clusters = labelled.groupBy("label").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
        F.sum("count").alias("class_size"),
    )
    return checkpoint_to_folder(
        join_on(labelled, clusters.where("class_size > 1"), ["label"]).select(
            *DOCUMENT_KEY, "first", "class_size"
        )
    )


def _flag_duplicates(docs: DataFrame, matching: NearDuplicateConfig) -> DataFrame:
    clustered = pack_columns(docs, *key_columns()).join(
        _cluster_documents(docs, matching).hint(_LARGE_TABLE_JOIN_HINT),
        DOCUMENT_KEY,
        "left",
    )
    first_key = F.coalesce("first", F.struct(*DOCUMENT_KEY))
    return clustered.withColumns(
        {"first": first_key, "is_first": first_key == F.struct(*DOCUMENT_KEY)}
    )


def find_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster documents into the connected components of the text similarity graph.

    Similarity is the Jaccard index of lower-cased word shingles, weighted by occurrence count. Every edge is
    verified on the full texts. A text shorter than the shingle size is treated as a single shingle. Texts without
    words match only exact duplicates, so null and empty texts form one cluster.

    Adds `class_id`, the cluster's minimum `doc_id`, null only if all its ids are null; `class_size`, its row count;
    and `is_first`, which flags its earliest document. Ties, duplicate rows, other columns and empty inputs follow
    the package conventions.
    """
    return unpack_columns(
        _flag_duplicates(docs, matching),
        class_id=doc_id_from_key("first.doc_key"),
        class_size=F.coalesce("class_size", F.lit(1)),
        is_first=F.col("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster: its earliest document, with only the input columns."""
    return unpack_columns(
        _flag_duplicates(docs, matching).where("is_first").dropDuplicates(DOCUMENT_KEY)
    )
