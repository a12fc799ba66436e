"""Tests for the seen-keys ledger: deduplication across batches and bytes read per batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from changetrail.session import temporary_settings
from changetrail.storage import store as store_module
from changetrail.storage.filesystem import Location
from changetrail.storage.store import Store
from changetrail.streaming.ledger import register_new_keys
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

EDGE_CASE_NAMES = [
    None,
    "",
    "a",
    "ab",
    'it\'s \\ "odd"\n',
    "é",
    "📦",
    "x" * 30,
    "x" * 30 + "y",
]


def ingest_unseen_rows(store, df):
    return register_new_keys(store, "seen", df, ["name", "edit"], F.col("name"))


def test_deduplicates_keys_within_and_across_batches(spark, store):
    keys = [
        (name, edit)
        for name in [*EDGE_CASE_NAMES, *map(str, range(300))]
        for edit in (None, "a")
    ]
    seen = set()
    for batch in (keys[::3], [], keys[:12] * 2, keys):
        assert_same_rows(
            ingest_unseen_rows(
                store, make_df(spark, "name string, edit string", batch)
            ),
            set(batch) - seen,
        )
        seen |= set(batch)


def test_bytes_read_per_batch_stay_roughly_constant_as_ledger_grows(
    spark, tmp_path, monkeypatch, bytes_read
):
    def make_edits_df(ids_df):
        return ids_df.selectExpr(
            "(4000000000 + id div 20) || '.htm' AS name", "md5(string(id)) AS edit"
        )

    def measure_lookup(num_rows):
        """Return a compacted ledger's size in bytes and the bytes read to look up ten evenly spaced pages."""
        store = Store(spark, f"{tmp_path}/{num_rows}")
        for offset in range(2):
            edits_df = make_edits_df(spark.range(offset, num_rows, 2)).withColumn(
                "locator", F.col("name")
            )
            store.append("seen", edits_df, sorted_by=["locator", "name", "edit"])
        store.compact("seen")
        (folder,) = store.folders("seen")
        batch_df = make_edits_df(
            spark.range(200).selectExpr(f"id div 20 * {num_rows // 10} + id % 20 AS id")
        )
        bytes_before = bytes_read()
        assert ingest_unseen_rows(store, batch_df).isEmpty()
        return Location(spark, folder).size(), bytes_read() - bytes_before

    monkeypatch.setattr(store_module, "MAX_APPENDS", 1)
    # Make AQE coalesce by target size in bytes, as it does once files outnumber cores.
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        (small_size, small_bytes_read), (large_size, large_bytes_read) = measure_lookup(
            100_000
        ), measure_lookup(1_000_000)
    assert (
        large_size > 9 * small_size
        and small_bytes_read < small_size / 4
        and large_bytes_read < 1.5 * small_bytes_read
    )
