"""Cluster near-duplicate documents by 64-bit SimHash fingerprints (Charikar, 2002).

Texts are hashed map-side, and the search shuffles only fingerprints. Each distinct fingerprint is a single graph
node, so exact duplicates add nothing to the cost of the search.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.llm.batches import make_text_udf
from changetrail.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    key_columns,
    select_keyed_texts,
    pack_columns,
    checkpoint_to_folder,
    unpack_columns,
)
from changetrail.llm.lookups import salted_lookup
from changetrail.llm.pigeonring import BITS, PigeonringConfig, find_hamming_links
from changetrail.operators.graphs import connected_components

SHINGLE_WORDS = 3
# Matches the seed of Spark's built-in `xxhash64`, so both produce the same hash for a shingle.
SEED = 42

# The largest batch that cannot overflow the 16-bit counters.
_SHINGLES_PER_BATCH = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch_hashes = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, n_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch_hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
            ),
            "<i8",
        )
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long. A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle is `shingle_words` consecutive words joined by
    spaces, and every occurrence counts. A shorter text forms one shingle; null text or text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_text_udf(_fingerprints, "long", shingle_words=shingle_words)(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def _assign_components(nodes_df: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Replace each fingerprint's `first` and `component_size` with aggregates over its connected component."""
    labels_df = connected_components(
        find_hamming_links(nodes_df.select("fingerprint"), config)
    ).toDF("fingerprint", "label")
    linked_df = checkpoint_to_folder(nodes_df.join(labels_df, "fingerprint"))
    component_stats_df = linked_df.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("component_size").alias("component_size")
    )
    merged_df = salted_lookup(
        linked_df.select("fingerprint", "label"),
        component_stats_df,
        ["label"],
        F.col("fingerprint"),
    )
    return nodes_df.join(linked_df, "fingerprint", "anti").unionByName(
        merged_df.drop("label")
    )


def _flag_duplicates(
    docs: DataFrame, config: PigeonringConfig, shingle_words: int
) -> DataFrame:
    hashed_df = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    hashed_df = checkpoint_to_folder(
        hashed_df.groupBy(*DOCUMENT_KEY, "fingerprint").count()
    )
    agg_exprs = F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.sum("count").alias(
        "component_size"
    )
    components_df = checkpoint_to_folder(
        _assign_components(
            checkpoint_to_folder(hashed_df.groupBy("fingerprint").agg(*agg_exprs)),
            config,
        ).where("component_size > 1")
    )
    flagged_df = salted_lookup(
        hashed_df.drop("count"),
        components_df,
        ["fingerprint"],
        F.struct(*DOCUMENT_KEY),
        "left",
    )
    first_key = F.coalesce("first", F.struct(*DOCUMENT_KEY))
    flagged_df = checkpoint_to_folder(
        flagged_df.withColumns(
            {"first": first_key, "is_first": first_key == F.struct(*DOCUMENT_KEY)}
        )
    )
    return pack_columns(docs, *key_columns()).join(flagged_df, DOCUMENT_KEY)


def find_simhash_duplicates(
    docs: DataFrame,
    config: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `config.max_distance` bits.

    The search is exact: no link is missed, however many documents are similar. Adds `fingerprint`, the `simhash` of
    the full text as 16 hexadecimal digits; `component_id`, the component's minimum `doc_id` (null only if all its ids
    are null); `component_size`, its row count; and `is_first`, which flags its earliest document.

    Null, empty and blank texts have fingerprint 0, which links like any other. A tied bit vote resolves to 0.
    Duplicate ids, duplicate rows, extra columns and empty tables follow the package conventions.
    """
    return unpack_columns(
        _flag_duplicates(docs, config, shingle_words),
        fingerprint=F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")),
        component_id=doc_id_from_key("first.doc_key"),
        component_size=F.coalesce("component_size", F.lit(1)),
        is_first=F.col("is_first"),
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    config: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per `find_simhash_duplicates` component: its earliest document, with only the input columns."""
    return unpack_columns(
        _flag_duplicates(docs, config, shingle_words)
        .where("is_first")
        .dropDuplicates(DOCUMENT_KEY)
    )
