"""Tests for reading pages and downloads from the filesystem."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from changetrail.errors import MissingInputError
from changetrail.operators.keys import skip_unkeyed_pages
from changetrail.sources import files as files_module
from changetrail.sources.files import read_named_files, read_pages, read_site_files
from tests.support.builders import make_df, write_files, write_tables
from tests.support.compare import assert_same_rows, collect_rows


def test_reads_all_top_level_pages_and_ignores_other_files(spark, tmp_path):
    pages = {
        "1.htm": b"a",
        "2.html": b"b",
        "empty.htm": b"",
        "_3.htm": b"c",
        ".4.htm": b"d",
        "a b%41 [1].htm": b"e",
    }
    ignored_files = {
        "5.HTM": b"x",
        "6.htm.tmp": b"x",
        "older/7.htm": b"x",
        "older/empty.htm": b"",
    }
    input_dir = write_files(tmp_path / "saved pages (1) [a]%20", pages | ignored_files)
    assert_same_rows(
        read_pages(spark, input_dir + "/").select("file_name", "content"), pages.items()
    )


def test_reads_hidden_pages_in_parallel_and_skips_other_hidden_files(spark, tmp_path):
    pages = {f"_{number}.htm": b"a" for number in range(40)}
    input_dir = write_files(tmp_path, pages | {".cache": b""})
    # Create a sparse file that is too large to fit in a row.
    os.truncate(f"{input_dir}/.cache", 3 << 30)
    rows = collect_rows(
        read_pages(spark, input_dir).select("file_name", F.spark_partition_id())
    )
    assert sorted(name for name, _ in rows) == sorted(pages)
    assert len({partition_id for _, partition_id in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_raises_when_no_pages_are_found(spark, tmp_path):
    no_pages_dir = write_files(
        tmp_path / "strays", {"notes.txt": b"x", "older/1.htm": b"x"}
    )
    empty_table_path = write_tables(tmp_path / "tables", {}) + "/history_pages.parquet"
    for path in (str(tmp_path / "missing"), no_pages_dir, empty_table_path):
        with pytest.raises(MissingInputError):
            read_pages(spark, path)


def test_derives_site_from_directory_name(spark, tmp_path):
    files = {
        "north/a.xlsx": b"a",
        "north/empty.xlsx": b"",
        "007/a.xlsx": b"b",
        "_x/a.xlsx": b"c",
    }
    input_dir = write_files(tmp_path, files | {"007/too deep/b.xlsx": b"x"})
    north_rows = [("north", "a.xlsx", b"a"), ("north", "empty.xlsx", b"")]
    other_rows = [("007", "a.xlsx", b"b"), ("_x", "a.xlsx", b"c")]

    assert_same_rows(
        read_site_files(spark, input_dir).drop("created_at"), north_rows + other_rows
    )
    assert_same_rows(
        read_site_files(spark, f"{input_dir}/north").drop("created_at"), north_rows
    )
    assert_same_rows(
        read_site_files(spark, f"{input_dir}/_x").drop("created_at"), other_rows[1:]
    )


def test_created_at_is_file_modification_time(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"north/full.xlsx": b"a", "north/empty.xlsx": b""}
    )
    os.utime(f"{input_dir}/north/full.xlsx", (0, 1_700_000_000))
    os.utime(f"{input_dir}/north/empty.xlsx", (0, 1_700_000_060))
    created_at = dict(
        collect_rows(read_site_files(spark, input_dir), "file_name", "created_at")
    )
    assert created_at["empty.xlsx"] - created_at["full.xlsx"] == timedelta(minutes=1)


def test_named_files_must_all_exist(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.zip": b"a", "b.zip": b"b", "empty.zip": b"", "_c.zip": b"c"}
    )
    files_df = read_named_files(
        spark, [f"{input_dir}/{name}" for name in ("a.zip", "empty.zip", "_c.zip")]
    )
    assert_same_rows(
        files_df.select("file_name", "content"),
        [("a.zip", b"a"), ("empty.zip", b""), ("_c.zip", b"c")],
    )
    with pytest.raises(MissingInputError, match="gone.zip"):
        read_named_files(spark, [f"{input_dir}/a.zip", f"{input_dir}/gone.zip"])


def test_reads_pages_from_manifest_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    pages = {f"{number}.htm": b"a" for number in range(40)} | {
        "empty.htm": b"",
        "_a b%41 [1].html": b"b",
    }
    root = tmp_path / "saved (1) [a]%20"
    input_dir = write_files(root / "pages", pages | {"notes.txt": b"x"})
    expected = collect_rows(read_pages(spark, input_dir))

    manifest_lines = [f"pages/{name}" for name in [*pages, "notes.txt"]] + [
        "",
        "./pages/1.htm",
        f"{input_dir}/2.htm",
    ]
    write_files(
        root,
        {
            "all.manifest": "\r\n".join(
                [*manifest_lines, f"file:{input_dir}/3.htm"]
            ).encode(),
            "pages/other.htm": b"x",
        },
    )
    for function_name in ("_scan", "_list_overlooked"):
        monkeypatch.delattr(files_module, function_name)
    rows = collect_rows(
        read_pages(spark, f"{root}/all.manifest").withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len({row[-1] for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 1 << 10], ids=["exact", "bloom"])
def test_opens_only_manifest_pages_matching_lookup(spark, tmp_path, max_bytes):
    pages_df = read_pages(
        spark,
        write_files(tmp_path, {"1.htm": b"a", "a.manifest": b"1.htm\ngone.htm"})
        + "/a.manifest",
    )
    lookup_df = make_df(
        spark, "transaction_id string", [(str(number),) for number in range(50)]
    )
    assert collect_rows(
        skip_unkeyed_pages(pages_df, lookup_df, max_bytes), "content"
    ) == [(b"a",)]


def test_missing_file_listed_in_manifest_raises_on_read(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "north/a.xlsx": b"a",
            "x.manifest/1": b"north/a.xlsx",
            "x.manifest/2": b"south/gone.xlsx",
        },
    )
    files_df = read_site_files(spark, f"{tmp_path}/x.manifest")
    assert collect_rows(files_df.where("site = 'north'"), "file_name", "content") == [
        ("a.xlsx", b"a")
    ]
    with pytest.raises(Exception, match="gone.xlsx"):
        files_df.collect()
