"""Tests for streaming queries with late data, duplicate input and interrupted commits."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changetrail.plans import incremental
from changetrail.storage import store as store_module
from changetrail.storage.filesystem import Location
from changetrail.streaming import audit_feed, snapshot_feed
from tests.support.builders import (
    make_arrow_table,
    make_export_row,
    make_feed_row,
    make_df,
    key_tables,
    read_rows,
    snapshot_lines,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.worked_archive import CHANGELOG, EXPORTS, LINES

STREAMS = {
    "incremental_changelog": "snapshot_files",
    "refresh_change_history": "page_refetches",
    "stream_new_page_changes": "page_refetches",
    "stream_change_history": "raw_changes",
    "merge_current_quotes": "snapshot_files",
    "stream_daily_edit_counts": "raw_changes",
    "stream_current_values": "raw_changes",
    "stream_workbook_headers": "archive_files",
}


def write_landing_file(landing_dir: Path, table: str, rows: list[tuple]) -> Path:
    """Atomically write one Parquet file to a landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), landing_dir / "_draft")
    return (landing_dir / "_draft").rename(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, messy_dir, tmp_path_factory):
    """Return a future per stream with its output after recovering from injected failures.

    Each stream runs with no input, fails just after a commit, fails just before one, then runs to completion.
    """
    original_create_text = Location.create_text
    pending_failures = {}

    def create_text_with_failure(location: Location, text: str) -> None:
        failure_point = next(
            (
                pending_failures.pop(output_dir)
                for output_dir in list(pending_failures)
                if output_dir in location.uri()
            ),
            None,
        )
        if failure_point != "before":
            original_create_text(location, text)
        if failure_point:
            raise OSError("stopped by the test")

    def run_with_failures(name: str, base_dir: Path) -> list[tuple]:
        query = getattr(incremental, name)
        table = STREAMS[name]
        landing_dir = base_dir / "landing"
        output_dir = f"{base_dir}/output"
        rows = read_rows(messy_dir, table)
        rows = sorted(rows) if table == "page_refetches" else rows[1::2] + rows[::2]
        midpoint = len(rows) // 2
        landing_dir.mkdir()
        query(spark, messy_dir, output_dir, str(landing_dir))
        for batch, failure_point in [
            (rows[:midpoint], "after"),
            (rows[midpoint // 2 :], "before"),
        ]:
            write_landing_file(landing_dir, table, batch)
            pending_failures[output_dir] = failure_point
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                query(spark, messy_dir, output_dir, str(landing_dir))
        return collect_rows(query(spark, messy_dir, output_dir, str(landing_dir)))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Location, "create_text", create_text_with_failure)
        return {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


def test_late_snapshot_rewrites_only_own_and_successor_partitions(spark, store):
    lines_df = make_df(spark, "snapshot_lines", LINES)

    def ingest_exports(*exports):
        snapshot_feed.update_changelog(
            make_df(spark, "snapshot_files", exports), lines_df, store
        )
        return set(store.folders("changelog"))

    partitions_before = ingest_exports(EXPORTS[0], *EXPORTS[2:])
    partitions_after = ingest_exports(EXPORTS[1])
    assert sorted(
        path.rpartition("=")[2] for path in partitions_after - partitions_before
    ) == ["s2", "s4"]
    assert_same_rows(store.read("changelog"), CHANGELOG)
    assert collect_rows(store.read("skipped")) == [("s3", ["Part Number"])]
    assert ingest_exports(*EXPORTS) == partitions_after


def test_late_snapshot_clears_changes_of_identical_successor(spark, store):
    listings = [(1, "Q1", "A", None), (2, "Q1", "AB", None), (3, "Q1", "AB", None)]
    lines_df = make_df(spark, "snapshot_lines", snapshot_lines(*listings))
    for exports in ([make_export_row(1), make_export_row(3)], [make_export_row(2)]):
        snapshot_feed.update_changelog(
            make_df(spark, "snapshot_files", exports), lines_df, store
        )
    assert collect_rows(store.read("changelog"), "ts1", "ts2", "part_number") == [
        ("s1", "s2", "B")
    ]


def test_running_stream_ingests_old_files_without_overwriting_newer_values(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 1)
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    write_landing_file(
        landing_dir,
        "raw_changes",
        [make_feed_row(1, "Price", "2", "3", date="2024-02-01 09:00")],
    )
    query = audit_feed.current_values_stream(store).start(
        str(landing_dir), every="100 milliseconds", files_per_batch=1
    )
    try:
        query.processAllAvailable()
        older_edits = [
            make_feed_row(2, "Price", "1", "2"),
            make_feed_row(3, "Tax", "1", "7"),
        ]
        late_file = write_landing_file(
            tmp_path / "elsewhere", "raw_changes", older_edits
        )
        os.utime(late_file, (0, time.time() - 90 * 86_400))
        late_file.rename(landing_dir / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert len(store.folders("current_values")) == 1
    assert_same_rows(
        store.read("current_values").select("attribute", "value_num"),
        [("Price", 3.0), ("Tax", 7.0)],
    )
    assert spark.conf.getAll == original_conf


def test_backfill_is_idempotent_and_resumes_incrementally(spark, tmp_path):
    first_edit = make_feed_row(1, "Price", "1", "2")
    second_edit = make_feed_row(2, "Tax", "1", "7")
    data_dir = write_tables(
        tmp_path / "tables", {**key_tables("1"), "raw_changes": [first_edit]}
    )
    output_dir = tmp_path / "output"
    for _ in range(2):
        assert collect_rows(
            incremental.stream_change_history(spark, data_dir, str(output_dir)),
            "attribute",
        ) == [("Price",)]
    assert spark.read.parquet(f"{output_dir}/_landing").count() == 1

    write_landing_file(
        output_dir / "_landing", "raw_changes", [first_edit, second_edit]
    )
    history_df = incremental.stream_change_history(
        spark, data_dir, str(output_dir), f"{output_dir}/_landing"
    )
    assert_same_rows(history_df.select("attribute"), [("Price",), ("Tax",)])
