"""A transactional store for a job's output: named tables that are committed together atomically.

Spark's overwrite mode deletes the old output before writing the new one, so an interrupted run loses
both. Here each write goes to a new folder, `<root>/<table>/write=<id>`, and a small manifest in
`<root>/_commits` then lists the folders that make up each table. Readers use the latest commit and
never see a partial write. Nothing is deleted: `Store.obsolete_folders` lists what a retention
policy may remove. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetrail.errors import MissingInputError
from changetrail.functions.text import quoted
from changetrail.storage.filesystem import Location

# Standard CSV that preserves whitespace, quotes, backslashes and line breaks, all of which Spark's defaults alter.
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# With a null sentinel that never occurs, only unquoted empty fields read as null and "" stays an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "nullValue": uuid.uuid4().hex},
}

# Small row groups and pages without dictionary encoding let lookups in a sorted table skip most of the data.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1_000,
    "parquet.enable.dictionary": False,
}

MAX_APPENDS = 32
# Folders of at least this size are never compacted.
FULL_FOLDER_BYTES = 1 << 30

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.rpartition("=")[2])
    return "" if value == _EMPTY_PARTITION else value


@dataclass
class _TableEntry:
    """A table's entry in a commit manifest. Its `folders` are relative to `<root>/<table>`."""

    folders: list[str]
    fields: list[dict] = field(default_factory=list)
    file_format: str = "parquet"
    partition_by: str | None = None
    sorted_by: list[str] = field(default_factory=list)


class Store:
    """The tables under `root` as of the latest commit. Partition columns are non-null strings.

    Each change is committed separately unless it is made inside a `transaction`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._in_transaction = False
        self._load()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the folders containing the table's current data files."""
        if name not in self:
            raise MissingInputError(f"No table {name!r} in {self.root}")
        return [f"{self.root}/{name}/{folder}" for folder in self._tables[name].folders]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given appended `partitions`. Other partitions are pruned before file listing."""
        folders = self.folders(name)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read(name, folders)

    def read_last_append(self, name: str) -> DataFrame:
        """Read the most recently appended rows of an unpartitioned table."""
        return self._read(name, self.folders(name)[:1])

    def has_changes(self) -> bool:
        """Return whether the current transaction has changed any table or the `notes` metadata."""
        return self._state() != self._committed

    def is_fragmented(self, name: str) -> bool:
        """Return whether the table has accumulated enough appends to be worth compacting."""
        return len(self.folders(name)) > MAX_APPENDS

    def obsolete_folders(self) -> list[str]:
        """List the folders of replaced, dropped and uncommitted writes. Call only while no job is writing."""
        active_writes = {
            (name, folder.split("/")[0])
            for name, table in self._tables.items()
            for folder in table.folders
        }
        return [
            f"{self.root}/{name}/{write_folder}"
            for name in self._list("")
            for write_folder in self._list(name)
            if write_folder.startswith("write=")
            and (name, write_folder) not in active_writes
        ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit table changes and `notes` when the outermost block exits, or roll back if it raises."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            if self.has_changes():
                self._commit()
        except BaseException:
            self._load()
            raise
        finally:
            self._in_transaction = False

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with `rows`. Sort order is preserved across files, in file name order."""
        with self.transaction():
            self._tables[name] = self._write(name, rows, partition_by, file_format)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Append to a Parquet table, merging new columns into its schema and overwriting the partitions in `replacing`.

        With `sorted_by`, the new files are sorted to enable data skipping for filters on the first sort column.
        """
        table = self._write_addition(name, rows, partition_by, sorted_by)
        if existing := self._tables.get(name):
            table.folders += [
                folder
                for folder in existing.folders
                if _parse_partition_value(folder) not in replacing
            ]
            table.fields += [
                column
                for column in existing.fields
                if column["name"] not in rows.columns
            ]
        with self.transaction():
            self._tables[name] = table

    def compact(self, name: str) -> None:
        """Merge the small folders of a table, or of each partition, into one when there are too many."""
        table = self._tables[name]
        folders_by_partition = defaultdict(list)
        for folder in table.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        fragments = [
            folder
            for folders in folders_by_partition.values()
            for folder in self._fragments(name, folders)
        ]
        if fragments:
            df = self._read(
                name, [f"{self.root}/{name}/{folder}" for folder in fragments]
            )
            if not table.sorted_by:
                df = df.hint("rebalance", *filter(None, [table.partition_by]))
            compacted = self._write_addition(
                name, df, table.partition_by, table.sorted_by
            )
            with self.transaction():
                table.folders = compacted.folders + [
                    folder for folder in table.folders if folder not in fragments
                ]

    def save(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Replace `name` with a new folder populated by `write_fn`, for example to save a model."""
        folder = self._fresh_folder()
        write_fn(f"{self.root}/{name}/{folder}")
        with self.transaction():
            self._tables[name] = _TableEntry([folder])

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists."""
        with self.transaction():
            self._tables.pop(name, None)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson({"fields": table.fields})
        reader = (
            self.spark.read.format(table.file_format)
            .schema(schema)
            .options(**_READ_OPTIONS[table.file_format])
        )
        df = reader.option("basePath", f"{self.root}/{name}").load(folders)
        if table.partition_by:
            df = df.withColumn(
                table.partition_by, F.coalesce(table.partition_by, F.lit(""))
            )
        return df.selectExpr(*map(quoted, schema.names))

    def _fragments(self, name: str, folders: list[str]) -> list[str]:
        if len(folders) > MAX_APPENDS:
            sizes = {
                folder: Location(self.spark, f"{self.root}/{name}/{folder}").size()
                for folder in folders
            }
            folders = [
                folder for folder in folders if sizes[folder] < FULL_FOLDER_BYTES
            ]
        return folders if len(folders) > MAX_APPENDS else []

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        file_format: str,
        **options: Any,
    ) -> _TableEntry:
        folder = self._fresh_folder()
        writer = rows.write.format(file_format).options(
            **_WRITE_OPTIONS[file_format], **options
        )
        writer.save(f"{self.root}/{name}/{folder}", partitionBy=partition_by)
        return _TableEntry(
            [folder], rows.schema.jsonValue()["fields"], file_format, partition_by
        )

    def _write_addition(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        sorted_by: Sequence[str],
    ) -> _TableEntry:
        """Write Parquet and track each partition's folder separately, so it can be read or replaced independently."""
        if sorted_by:
            table = self._write(
                name,
                rows.orderBy(*sorted_by),
                partition_by,
                "parquet",
                **_DATA_SKIPPING_OPTIONS,
            )
        else:
            table = self._write(name, rows, partition_by, "parquet")
        table.sorted_by = list(sorted_by)
        if partition_by:
            (write_folder,) = table.folders
            partitions = [
                entry
                for entry in self._list(f"{name}/{write_folder}")
                if entry.startswith(f"{partition_by}=")
            ]
            table.folders = [f"{write_folder}/{partition}" for partition in partitions]
        return table

    def _fresh_folder(self) -> str:
        return f"write={self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _list(self, folder: str) -> list[str]:
        return Location(self.spark, f"{self.root}/{folder}").names()

    def _load(self) -> None:
        commits = [name for name in self._list("_commits") if name.endswith(".json")]
        manifest = (
            json.loads(
                Location(self.spark, f"{self.root}/_commits/{commits[-1]}").read_text()
            )
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._committed = self._state()

    def _state(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps(
            {"version": self.version, "notes": self.notes, "tables": tables}, indent=1
        )

    def _commit(self) -> None:
        self.version += 1
        self._committed = self._state()
        Location(
            self.spark, f"{self.root}/_commits/{self.version:010d}.json"
        ).create_text(self._committed)
