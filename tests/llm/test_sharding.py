"""Tests that shards are balanced, contiguous and free of gaps."""

from __future__ import annotations

import zlib
from bisect import bisect
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from changetrail.llm import queries
from changetrail.llm.sharding import assign_shards, shard_as_stored, write_shards
from tests.llm.corpus import documents, generate_text, records


def validate_and_sort_rows(rows):
    """Validate sizes, checksums and slots, and return the rows sorted by shard and slot."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter()
    for row in rows:
        data = (row["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["slot"]) == (
            len(data) + 1,
            zlib.crc32(data),
            counts[row["shard"]],
        )
        counts[row["shard"]] += 1
    return rows


def assert_balanced(rows, n_shards, tolerance):
    target_size = sum(row["size"] for row in rows) / n_shards
    for shard in range(n_shards + 1):
        offset = sum(row["size"] for row in rows if row["shard"] < shard)
        assert abs(offset - shard * target_size) <= max(
            tolerance * target_size, max(row["size"] for row in rows) / 2
        )


def test_colocates_small_groups_and_splits_hot_group(spark, many_partitions):
    hot_text = generate_text("hot", 10)
    rows = [(i, generate_text(i // 3, 5 + i // 3 % 10)) for i in range(3_000)] + [
        (5_000 + i, hot_text) for i in range(1_500)
    ]
    rows += [rows[0], (None, None), (None, ""), (1, "é😀")]
    actual = validate_and_sort_rows(
        records(assign_shards(documents(spark, rows)), replaced=["Size"])
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_balanced(actual, 8, 0.02)
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        hot_text
    ]


def test_shard_boundaries_match_prefix_sums_nearest_to_even_split(spark, tmp_path):
    texts = [generate_text(i, 1 + i * 7 % 90) for i in range(300)]
    documents(spark, list(enumerate(texts))).orderBy("doc_id").write.parquet(
        str(tmp_path / "in")
    )
    offsets = list(accumulate((len(text.encode()) + 1 for text in texts), initial=0))
    boundaries = [
        min(
            range(len(offsets)), key=lambda i: abs(offsets[i] - offsets[-1] * shard / 7)
        )
        for shard in range(1, 7)
    ]
    actual = records(
        shard_as_stored(spark.read.parquet(str(tmp_path / "in")), 7), replaced=["Size"]
    )
    assert {row["doc_id"]: row["shard"] for row in actual} == {
        i: bisect(boundaries, i) for i in range(len(texts))
    }


def test_sharding_and_writing_preserve_stored_order(spark, tmp_path, many_partitions):
    docs = documents(spark, [(i, generate_text(i, 1 + i % 40)) for i in range(500)])
    docs.orderBy("text").write.parquet(str(tmp_path / "in"))
    sharded_df = shard_as_stored(spark.read.parquet(str(tmp_path / "in")), 5)
    actual = validate_and_sort_rows(records(sharded_df, replaced=["Size"]))
    assert [row["text"] for row in actual] == sorted(row["text"] for row in actual)
    assert_balanced(actual, 5, 0)

    write_shards(sharded_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out")).orderBy(
        "shard", "_metadata.file_name", "_metadata.row_index"
    )
    assert [row["doc_id"] for row in written_df.collect()] == [
        row["doc_id"] for row in actual
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a"), (2, generate_text(2, 300_000)), (3, "c")]]
)
def test_fewer_rows_than_shards(spark, rows):
    actual = validate_and_sort_rows(
        records(shard_as_stored(documents(spark, rows)), replaced=["Size"])
    )
    assert len(actual) == len(rows) and all(0 <= row["shard"] < 8 for row in actual)


def test_shards_are_balanced_on_sample_data(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    actual = validate_and_sort_rows(
        queries.balanced_shards(spark, sample_dir)
        .join(docs, "doc_id", "right")
        .toArrow()
        .to_pylist()
    )
    assert_balanced(actual, 8, 0.02)
