"""Read saved pages and downloads from a folder, a manifest or a Parquet table.

A location ending in '.parquet' is a table with one row per file. One ending in '.manifest' is a text file, or a folder
of text files, with one file path per line. Any other location is treated as a folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from math import ceil
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from changetrail.errors import MissingInputError
from changetrail.schemas import TABLE_SCHEMAS
from changetrail.sources.decoding import decode_column, build_fetch_column
from changetrail.sources.html_tables import only_pages
from changetrail.sources.tables import repartition_small_scan
from changetrail.storage.filesystem import resolve_existing_uri
from changetrail.storage.scratch import materialize

_TABLE_SUFFIX = ".parquet"
_MANIFEST_SUFFIX = ".manifest"
_FILES_PER_TASK = 2_000
_URI_ROOT = re.compile(r"[a-zA-Z][\w+.-]*:(?://[^/]*)?(?=/)")
_FOLDER_SCHEMA = "uri string, is_hidden boolean"
_FILE_SCHEMA = "path string, modificationTime timestamp"
_HIDDEN_PREFIXES = ("_", ".")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _get_modification_time(file: fs.FileInfo) -> datetime:
    """Return the modification time truncated to milliseconds, matching Spark's file source."""
    return file.mtime.replace(microsecond=file.mtime.microsecond // 1000 * 1000)


class _FileOpener:
    """Opens files by URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def content(self, uri: str) -> bytes:
        file_system, path = self._resolve(uri)
        with file_system.open_input_file(path) as stream:
            return stream.read()

    def written_at(self, uri: str) -> datetime:
        file_system, path = self._resolve(uri)
        info = file_system.get_file_info(path)
        if not info.is_file:
            raise FileNotFoundError(f"No such file: {uri}")
        return _get_modification_time(info)

    def _resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        root_uri = _URI_ROOT.match(uri).group()
        if root_uri not in self._roots:
            self._roots[root_uri] = _resolve_filesystem(f"{root_uri}/")
        file_system, root_path = self._roots[root_uri]
        return file_system, root_path.rstrip("/") + uri.removeprefix(root_uri)


def _list_entries(uri: str) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the URI and file info of each entry in a folder, or of the file itself if `uri` is a file."""
    file_system, path = _resolve_filesystem(uri)
    info = file_system.get_file_info(path)
    if info.is_file:
        yield uri, info
    else:
        for entry in file_system.get_file_info(fs.FileSelector(path)):
            yield f"{uri}/{entry.base_name}", entry


def _list_folders(uri: str) -> Iterator[tuple]:
    """Yield the folder and its direct subfolders, flagging those that Spark treats as hidden."""
    yield uri, False
    for path, entry in _list_entries(uri):
        if not entry.is_file:
            yield path, entry.base_name.startswith(_HIDDEN_PREFIXES)


def _list_skipped_files(folder: dict) -> Iterator[tuple]:
    """Yield the empty and hidden files that Spark's file source skips."""
    for path, entry in _list_entries(folder["uri"]):
        if entry.is_file and (
            entry.size == 0
            or folder["is_hidden"]
            or entry.base_name.startswith(_HIDDEN_PREFIXES)
        ):
            yield path, _get_modification_time(entry)


def _with_content(df: DataFrame) -> DataFrame:
    """Replace `path` with the file's `content`. A file is opened only if its content is used."""
    return df.withColumn(
        "content",
        build_fetch_column(_FileOpener().content, F.col("path"), BinaryType()),
    ).drop("path")


def _list_overlooked(
    spark: SparkSession, uris: Sequence[str], with_subfolders: bool
) -> DataFrame:
    """List the files that `_scan` skips, since failed downloads are often empty. Runs once, on the executors."""
    folders_df = spark.createDataFrame([(uri, False) for uri in uris], _FOLDER_SCHEMA)
    if with_subfolders:
        folders_df = decode_column(
            folders_df.select("uri"), "uri", _list_folders, _FOLDER_SCHEMA
        )
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "uri"
        )
    folders_df = folders_df.select(F.struct("*").alias("folder"))
    return materialize(
        decode_column(folders_df, "folder", _list_skipped_files, _FILE_SCHEMA)
    )


def _escape_glob(uri: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", uri)


def _scan(spark: SparkSession, uris: Sequence[str], with_subfolders: bool) -> DataFrame:
    depths = range(3 if with_subfolders else 2)
    ancestors = F.array(
        *[F.regexp_replace("path", rf"(/[^/]+){{{depth}}}\z", "") for depth in depths]
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(_escape_glob, uris)))
    )
    return files_df.where(
        F.arrays_overlap(ancestors, F.lit(list(uris))) & (F.col("length") > 0)
    ).drop("length")


def _select_file_metadata(files_df: DataFrame, extra_column: str) -> DataFrame:
    """Select `site` (the parent folder name), `file_name`, `created_at` and `extra_column`."""
    path_segments = F.split("path", "/")
    return files_df.select(
        F.element_at(path_segments, -2).alias("site"),
        F.element_at(path_segments, -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"),
        extra_column,
    )


def _read_files(
    spark: SparkSession,
    uris: Sequence[str],
    with_subfolders: bool = False,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read files at or directly in `uris`, optionally one level deeper. Only files selected by `choose` are opened."""
    skipped_df = choose(
        _select_file_metadata(_list_overlooked(spark, uris, with_subfolders), "path")
    )
    skipped_df = skipped_df.repartition(spark.sparkContext.defaultParallelism, "path")
    scanned_df = choose(
        _select_file_metadata(_scan(spark, uris, with_subfolders), "content")
    )
    return scanned_df.unionByName(_with_content(skipped_df))


def _read_manifest_files(spark: SparkSession, manifest: str) -> DataFrame:
    """Read the distinct files listed in a manifest in parallel, without any directory listing.

    Each line is a URI or a path on the manifest's file system. Paths that do not start with '/' are relative to
    the manifest's parent folder. A missing file fails the job only when it is accessed.
    """
    line = F.col("value")
    path = (
        F.when(line.rlike(rf"\A{_URI_ROOT.pattern}"), line)
        .when(
            line.startswith("/"),
            F.concat(F.lit(_URI_ROOT.match(manifest).group()), line),
        )
        .otherwise(
            F.concat(
                F.lit(manifest.rpartition("/")[0] + "/"),
                F.regexp_replace(line, r"\A\./", ""),
            )
        )
    )
    paths_df = (
        spark.read.text(_escape_glob(manifest))
        .where(F.trim(line) != "")
        .select(path.alias("path"))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(paths_df.count() / _FILES_PER_TASK)
    )
    modified_at = build_fetch_column(
        _FileOpener().written_at, F.col("path"), TimestampType()
    )
    files_df = (
        paths_df.repartition(num_partitions, "path")
        .distinct()
        .withColumn("modificationTime", modified_at)
    )
    return _with_content(_select_file_metadata(files_df, "path"))


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read `file_name`, `saved_at` and `content` for the pages at a location, excluding subfolders.

    Raises `MissingInputError` if there are no pages, so a failed download cannot replace the history with an empty one.
    """
    uri = resolve_existing_uri(spark, location)
    is_table = uri.endswith(_TABLE_SUFFIX)
    if is_table:
        pages_df = only_pages(
            spark.read.schema(TABLE_SCHEMAS["history_pages"]).parquet(uri)
        )
    else:
        is_manifest = uri.endswith(_MANIFEST_SUFFIX)
        files_df = (
            _read_manifest_files(spark, uri)
            if is_manifest
            else _read_files(spark, [uri], choose=only_pages)
        )
        pages_df = (
            only_pages(files_df)
            .drop("site")
            .withColumnRenamed("created_at", "saved_at")
        )
    if pages_df.isEmpty():
        raise MissingInputError(f"No .htm or .html page in {location}")
    return repartition_small_scan(pages_df) if is_table else pages_df


def read_site_files(spark: SparkSession, location: str) -> DataFrame:
    """Read `site`, `file_name`, `created_at` and `content` for the files at `<location>/<site>/<file_name>`.

    The location may also be the folder of a single site.
    """
    uri = resolve_existing_uri(spark, location)
    if uri.endswith(_TABLE_SUFFIX):
        return repartition_small_scan(
            spark.read.schema(TABLE_SCHEMAS["archive_files"]).parquet(uri)
        )
    if uri.endswith(_MANIFEST_SUFFIX):
        return _read_manifest_files(spark, uri)
    return _read_files(spark, [uri], with_subfolders=True)


def read_named_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read individual files or site folders with the same schema as `read_site_files`. All paths must exist."""
    return _read_files(spark, [resolve_existing_uri(spark, path) for path in paths])
