"""Decode zipped CSV exports into rows of string cells, using the same layout as decoded workbooks."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.sources.decoding import decode_column
from changetrail.sources.workbooks import ZIP_ERRORS

ZIP_SUFFIX = ".zip"

_RECORD_SCHEMA = "member string, row_seq bigint, header array<string>, cells array<string>, error string"
_MAX_FIELD_LENGTH = 2**31 - 1
_CHUNK_BYTES = 1 << 20


def _list_validated_members(archive: zipfile.ZipFile) -> list[str]:
    """List the CSV members, reading each in full so that corruption raises before any row is emitted."""
    members = [
        name for name in dict.fromkeys(archive.namelist()) if name.endswith(".csv")
    ]
    for member in members:
        with archive.open(member) as stream:
            while stream.read(_CHUNK_BYTES):
                pass
    return members


def _parse_zip_records(content: bytes) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = _list_validated_members(archive)
    except ZIP_ERRORS as error:
        yield None, 0, None, None, ascii(error)
        return
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    for member in members:
        with io.TextIOWrapper(
            archive.open(member), encoding="utf-8-sig", errors="ignore", newline=""
        ) as stream:
            reader = csv.reader(stream)
            header = next(reader, [])
            for row_seq, record in enumerate(filter(any, reader), start=1):
                yield member, row_seq, header, [field or None for field in record], None


def decode_zipped_csv(files_df: DataFrame) -> DataFrame:
    """Decode the non-empty CSV records of each zip file in `files_df`, streaming one member at a time.

    An unreadable zip file produces a single row with `row_seq` 0 and the `error`.
    """
    zip_files_df = files_df.where(F.col("file_name").endswith(ZIP_SUFFIX))
    return decode_column(zip_files_df, "content", _parse_zip_records, _RECORD_SCHEMA)
