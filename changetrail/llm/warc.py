"""Write web pages to WARC archives and read them back, splitting long records into segments.

A record's segments may be out of order and spread across files. Only segments are shuffled, keyed by their origin
record id; unsegmented records are decoded by the task that reads their file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.llm.documents import checkpoint_to_folder, text_or_empty
from changetrail.llm.warc_records import (
    RESPONSE_HEAD,
    MalformedRecordError,
    format_record,
    format_response,
    parse_records,
    parse_response,
    parse_int64,
)
from changetrail.operators.joins import join_on
from changetrail.sources.decoding import decode_column
from changetrail.storage.filesystem import Location

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 16 << 10

_CHUNK_BYTES = 4 << 10
_READ_BYTES = 128 << 10
_GZIP_MAGIC = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, stated_digest string,"
    " n_segments int, payload binary, problem string"
)
_READ_ERRORS = (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    page: Mapping, date: str, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a revisit record if the payload is null, otherwise a response record and any continuation records."""
    origin_id = _record_id(date, page["serial"], page["page_id"], page["digest"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
    }
    origin_fields = {
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["payload"] is None:
        yield format_record(
            {"WARC-Type": "revisit", **origin_fields, "WARC-Profile": _REVISIT_PROFILE},
            RESPONSE_HEAD,
        )
        return
    block = format_response(page["payload"], _CHUNK_BYTES)
    first_segment, *continuations = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield format_record(
        {
            "WARC-Type": "response",
            **origin_fields,
            "WARC-Segment-Number": 1 if continuations else None,
        },
        first_segment,
    )
    for segment_number, segment in enumerate(continuations, 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(origin_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield format_record(fields, segment)


def _gzip_record(record: bytes) -> bytes:
    """Compress a record as a gzip member, minus the trailing zero byte that the text writer restores as `lineSep`."""
    member = zlib.compress(record, level=1, wbits=31)
    # The last byte is the high byte of the uncompressed size. If a large record makes it nonzero, add an empty member.
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    records_per_file: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to `*.warc.gz` files in a new folder.

    The payload is the UTF-8 HTML with chunked transfer encoding. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the lowest id is stored as a response and the others as revisits. A response longer
    than `segment_bytes` is split using continuation records. Each record is a gzip member, timestamped with
    `captured_at` (default: the current time).

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and null ids sort last. Rows tied
    for the lowest id, including duplicate rows, are all stored as responses. Other columns are ignored. An empty
    DataFrame produces an archive with no records.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be at least 1")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    is_response = F.col("original").isNull() | F.col("original").eqNullSafe(
        F.col("page_id")
    )
    stored_payload = F.when(is_response, F.col("payload")).alias("payload")
    page = F.struct(
        "page_id",
        "url",
        "digest",
        stored_payload,
        F.monotonically_increasing_id().alias("serial"),
    )
    df = join_on(df, checkpoint_to_folder(originals), ["digest"], "left").select(
        page.alias("page")
    )

    def encode(page: Mapping) -> Iterator[tuple[bytes]]:
        return (
            (_gzip_record(record),)
            for record in _build_page_records(page, date, segment_bytes)
        )

    # Spark's built-in writer supports any file system and discards partial output from failed tasks.
    lines = decode_column(df, "page", encode, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    for name in Location(pages.sparkSession, folder).names():
        if name.endswith(".txt"):
            Location(pages.sparkSession, f"{folder}/{name}").rename(
                name.removesuffix(".txt") + ".warc.gz"
            )


def _read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        return parse_records(
            io.BufferedReader(gzip.GzipFile(fileobj=stream), _READ_BYTES)
        )
    return parse_records(stream)


def _is_segment(fields: Mapping[str, str]) -> bool:
    return "warc-segment-number" in fields or fields.get("warc-type") == "continuation"


def _extract_payload(fields: Mapping[str, str], block: bytes) -> bytes | None:
    if fields.get("warc-type") == "revisit":
        return None
    payload = (
        parse_response(block)
        if fields.get("content-type", "").lower().startswith("application/http")
        else block
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if (
        algorithm == "sha256"
        and len(digest) == 64
        and hashlib.sha256(payload).hexdigest() != digest
    ):
        raise MalformedRecordError("payload differs from its digest")
    return payload


def _build_capture(
    fields: Mapping[str, str], blocks: Sequence[bytes], error: str | None = None
) -> tuple:
    try:
        payload = None if error else _extract_payload(fields, b"".join(blocks))
    except MalformedRecordError as exc:
        payload, error = None, str(exc)
    record_id = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
    page = parse_int64(fields.get("page-id"), signed=True), fields.get(
        "warc-target-uri"
    )
    return (
        record_id,
        fields.get("warc-type"),
        *page,
        fields.get("warc-payload-digest"),
        len(blocks),
        payload,
        error,
    )


def _read_unsegmented_captures(content: bytes) -> Iterator[tuple]:
    try:
        yield from (
            _build_capture(fields, [block])
            for fields, block in _read_records(content)
            if not _is_segment(fields)
        )
    except _READ_ERRORS as exc:
        yield _build_capture({}, [], f"rest of file unreadable: {exc}")


def _read_segments(content: bytes) -> Iterator[tuple]:
    try:
        for fields, block in _read_records(content):
            if _is_segment(fields):
                origin_id = fields.get(
                    "warc-segment-origin-id", fields.get("warc-record-id")
                ) or _record_id(fields)
                yield origin_id, parse_int64(fields.get("warc-segment-number")), list(
                    fields.items()
                ), block
    except _READ_ERRORS:
        # Read errors are reported by `_read_unsegmented_captures`.
        return


def _reassemble_segments(segments: Sequence[Mapping]) -> Iterator[tuple]:
    """Reassemble a record's sorted, deduplicated segments into a single capture."""
    first_fields = dict(segments[0]["fields"])
    last_fields = dict(segments[-1]["fields"])
    blocks = [segment["block"] for segment in segments]
    total_length = parse_int64(last_fields.get("warc-segment-total-length"))
    if total_length is None or [segment["number"] for segment in segments] != list(
        range(1, len(segments) + 1)
    ):
        yield _build_capture(first_fields, blocks, "segments missing or in conflict")
    else:
        length_matches = total_length == sum(map(len, blocks))
        yield _build_capture(
            first_fields,
            blocks,
            None if length_matches else "segments differ from their total length",
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `*.warc` and `*.warc.gz` files into one row per record, reassembling segmented records.

    Returns `path`, `record_id`, `record_type`, `page_id`, `url`, `stated_digest`, `n_segments`, `payload` and
    `problem`. The payload has its HTTP framing removed and is null for revisits. Segments are deduplicated.
    A record with missing segments, a total length mismatch, malformed chunks or a SHA-256 digest mismatch has a
    `problem` instead of a payload. A truncated file yields the records read so far plus one such error row.

    Each file is read by a single task and must fit in that task's memory in compressed form.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = files.select("path", "content")
    segment_schema = (
        "origin string, number long, fields array<array<string>>, block binary"
    )
    segments = (
        decode_column(files, "content", _read_segments, segment_schema)
        .repartition("origin")
        .groupBy("origin")
    )
    sorted_segments = F.sort_array(F.collect_set(F.struct("number", "fields", "block")))
    segmented = segments.agg(
        F.min("path").alias("path"), sorted_segments.alias("segments")
    ).drop("origin")
    unsegmented = decode_column(
        files, "content", _read_unsegmented_captures, _CAPTURE_SCHEMA
    )
    return unsegmented.unionByName(
        decode_column(segmented, "segments", _reassemble_segments, _CAPTURE_SCHEMA)
    )


def index_captures(captures: DataFrame) -> DataFrame:
    """Replace `payload` in the output of `read_archives` with `payload_bytes` and a hex SHA-256 `payload_digest`.

    A revisit inherits both from the response with the same stated digest and the lowest page id, which is recorded
    in `refers_to`. A revisit with no matching response gets a `problem`.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    index = checkpoint_to_folder(captures.withColumns(payload_stats).drop("payload"))
    responses = index.where(
        "record_type = 'response' AND problem IS NULL AND stated_digest IS NOT NULL"
    )
    original = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", *payload_stats)
    ).alias("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = responses.groupBy("stated_digest").agg(original)
    revisits = join_on(index.where(is_revisit), originals, ["stated_digest"], "left")
    resolved = {name: F.col("original")[name] for name in payload_stats}
    resolved["problem"] = F.coalesce(
        "problem", F.when(F.col("original").isNull(), "no response to revisit")
    )
    revisits = revisits.withColumns(
        resolved | {"refers_to": F.col("original.page_id")}
    ).drop("original")
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
