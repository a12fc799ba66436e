"""Tests that archive tasks write export lines incrementally instead of buffering them all in memory."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from changetrail.jobs import archive
from changetrail.plans import snapshot_steps
from changetrail.plans.inputs import Inputs
from changetrail.session import temporary_settings, with_session_settings
from tests.support.builders import NOON, make_df
from tests.support.compare import assert_same_rows

LINE_COUNT = 120_000


def exports(spark, count):
    return make_df(
        spark, "snapshot_files", [(f"s{i:02d}", NOON, NOON, []) for i in range(count)]
    )


def make_instrumented_lines(store, export_count):
    """Build a single-partition DataFrame of interleaved lines from several exports.

    The `files` column records how many output files each line's snapshot had when the line was read.
    """
    root = store.root

    @F.arrow_udf("string")
    def count_output_files(snapshot_ids):
        partition_dirs = [file.parent.name for file in Path(root).rglob("part-*")]
        # Pad the output to keep the Python worker from running far ahead of the Spark task.
        return pa.array(
            [
                f"{partition_dirs.count(f'snapshot_id={snapshot_id}'):>400}"
                for snapshot_id in snapshot_ids.to_pylist()
            ]
        )

    snapshot_id = F.format_string("s%02d", F.col("id") % export_count)
    lines_df = (
        store.spark.range(LINE_COUNT, numPartitions=1)
        .select(snapshot_id, "id")
        .toDF("snapshot_id", "row_seq")
    )
    return lines_df.withColumn("files", count_output_files("snapshot_id").cast("int"))


def test_archive_starts_writing_each_snapshot_before_reading_its_last_line(
    spark, store
):
    archive.archive_exports(exports(spark, 3), make_instrumented_lines(store, 3), store)
    actual_df = (
        store.read("lines").groupBy("snapshot_id").agg(F.count("*"), F.max("files"))
    )
    assert_same_rows(
        actual_df,
        [(snapshot_id, LINE_COUNT // 3, 1) for snapshot_id in ("s00", "s01", "s02")],
    )


def test_previous_snapshot_is_written_incrementally_with_multiple_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(archive, "SNAPSHOTS_PER_WRITE", 2)
    monkeypatch.setattr(Inputs, "exports", lambda _: exports(spark, 4))
    monkeypatch.setattr(Inputs, "lines", lambda _: make_instrumented_lines(store, 4))
    previous_df = snapshot_steps.previous_snapshot(spark, "unused", store.root)
    actual_df = previous_df.groupBy("snapshot_id").agg(F.count("*"), F.max("files"))
    assert_same_rows(actual_df, [("s02", LINE_COUNT // 4, 1)])


def test_with_session_settings_does_not_modify_original_session(spark):
    inherited_key = "spark.sql.parquet.compression.codec"
    overridden_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_settings(spark, {inherited_key: "gzip"}):
        df = with_session_settings(spark.range(2), {overridden_key: "1"})
    assert [
        df.sparkSession.conf.get(key) for key in (inherited_key, overridden_key)
    ] == ["gzip", "1"]
    assert spark.conf.get(overridden_key) == "0"
    assert_same_rows(df, [(0,), (1,)])
