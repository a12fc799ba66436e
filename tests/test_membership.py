"""Tests for prefiltering rows by key with a size-bounded broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from changetrail.jobs import history
from changetrail.operators.bloom import BLOCK_BYTES, BloomFilter
from changetrail.operators.joins import prefilter_by_keys
from changetrail.operators.keys import skip_unkeyed_pages
from changetrail.plans.inputs import Inputs
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows
from tests.support.expected import get_expected_rows

KEY_COUNT = 100_000


def make_pages_and_lookup(spark):
    lookup_df = spark.range(0, 2 * KEY_COUNT, 2).selectExpr(
        "string(id) AS transaction_id"
    )
    return (
        spark.range(2 * KEY_COUNT).selectExpr(
            "id", "id || '.htm' AS file_name", "binary(string(id)) AS content"
        ),
        lookup_df,
    )


@pytest.mark.parametrize(
    ("bytes_per_key", "most_passing"), [(32, 0), (3, 0.006), (1.5, 0.02), (0.54, 0.2)]
)
def test_prefilter_has_no_false_negatives_and_bounded_false_positives(
    spark, bytes_per_key, most_passing
):
    filtered_df = skip_unkeyed_pages(
        *make_pages_and_lookup(spark), int(bytes_per_key * KEY_COUNT)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == KEY_COUNT and false_positives <= most_passing * KEY_COUNT


def test_bloom_filter_size_is_capped_regardless_of_key_count(spark):
    bloom = BloomFilter.sized(KEY_COUNT, max_bytes=10 * BLOCK_BYTES)
    block_sizes = (
        bloom.build(spark.range(KEY_COUNT).select(F.xxhash64("id").alias("hash")))
        .select(F.size("_words"))
        .collect()
    )
    assert block_sizes == [(64,)] * 10 and BloomFilter.sized(
        10**12, 10 * BLOCK_BYTES
    ) == BloomFilter(10, 1)


def test_page_content_is_not_shuffled(spark, many_partitions, capsys):
    skip_unkeyed_pages(*make_pages_and_lookup(spark), max_bytes=KEY_COUNT).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )


def test_prefilter_supports_composite_and_null_keys(spark):
    rows = [("a", 1), ("a", None), (None, None), ("b", 1)]
    schema = "name string, version bigint"
    filtered_df = prefilter_by_keys(
        make_df(spark, schema, rows),
        ["name", "version"],
        make_df(spark, schema, rows[1:3]),
    )
    assert_same_rows(filtered_df, rows[1:3])


def test_prefilter_false_positives_do_not_affect_history(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        history,
        "skip_unkeyed_pages",
        lambda *args: skip_unkeyed_pages(*args, BLOCK_BYTES),
    )
    assert_same_rows(
        Inputs(spark, sample_dir).page_history(),
        get_expected_rows(sample_dir, "change_history"),
    )
