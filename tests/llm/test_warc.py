"""Tests for WARC archives: lossless round trips, segments split across files, and corrupt records."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changetrail.llm import queries, warc
from changetrail.llm.warc_records import (
    MalformedRecordError,
    format_record,
    format_response,
    parse_response,
)
from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows, collect_rows

CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: test\r\n\r\n"
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["payload", "digest", "page", "original"], F.lit(1))
    )


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunk_framing_round_trip(payload, chunk_bytes):
    assert parse_response(format_response(payload, chunk_bytes)) == payload


def test_payload_excludes_chunk_extensions_and_trailers():
    assert (
        parse_response(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=y\r\n0123456789\r\n1\r\n\n\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789\n"
    )
    assert parse_response(b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n") == b"1\r\na\r\n"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"-1\r\n\r\n", b"1\r\na\r\n"]
)
def test_rejects_malformed_chunks(body):
    # These bodies are intentionally malformed.
    with pytest.raises(MalformedRecordError):
        parse_response(CHUNKED_RESPONSE_HEADERS + body)


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    long_html = generate_text(1, 200_000)
    rows = [
        (7, "http://example.com/a", duplicate_html),
        (-3, "http://example.com/b\r\nWARC-Type: revisit", duplicate_html),
        (-3, None, duplicate_html),
        (None, "", duplicate_html),
        (8, "http://example.com/ü", "x" * 99),
        (9, "http://example.com/d", "x" * 99),
        (10, "http://example.com/e", None),
        (11, "http://example.com/f", "\0\r\n\r\nWARC/1.1\r\n0\r\n\r\n"),
        (12, "http://example.com/g", long_html),
        (12, "http://example.com/g", long_html),
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(pages(spark, rows), str(archive_dir), records_per_file=40)
    captures = warc.read_archives(spark, str(archive_dir))
    revisits = {7: ("revisit", -3), None: ("revisit", -3)}
    expected_captures = [
        (page_id, None if page_id in revisits else (html or "").encode(), None)
        for page_id, _, html in rows
    ]
    assert_same_rows(
        captures.select("page_id", "payload", "problem"), expected_captures
    )

    index = warc.index_captures(captures)
    expected_index = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, data in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    assert_same_rows(
        index.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected_index,
    )
    assert index.agg(F.max("n_segments")).first()[0] > 40
    contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
        if content
    )


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    # All records are synthetic, and most are intentionally corrupt.
    def make_first_segment(record_id, block, **headers):
        default_headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Segment-Number": 1,
        }
        return format_record(default_headers | headers, block)

    def make_continuation(origin_id, segment_number, block, total_length=None):
        headers = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        }
        return format_record({"WARC-Type": "continuation"} | headers, block)

    valid_segments = [
        make_first_segment("sound", b"a"),
        *(make_continuation("sound", n, b"%x" % n) for n in range(2, 12)),
        make_continuation("sound", 12, b"z", 12),
    ]
    bad_digest_headers = {
        "WARC-Segment-Number": None,
        "WARC-Payload-Digest": "sha256:" + "0" * 64,
    }
    corrupt_records = [
        *(make_first_segment("gap", b"a"), make_continuation("gap", 3, b"c", 3)),
        *(make_first_segment("short", b"a"), make_continuation("short", 2, b"b", 5)),
        *(
            make_first_segment("unfinished", b"a"),
            make_continuation("headless", 2, b"b", 2),
            make_first_segment("forged", b"a", **bad_digest_headers),
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(valid_segments[:4:-1] + corrupt_records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join(valid_segments[:7]) + make_first_segment("cut", b"abcdefgh")[:-8]
        )
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "payload", "problem"
        ),
        [
            ("sound", b"a23456789abz", None),
            *(
                (record_id, None, "segments missing or in conflict")
                for record_id in ("gap", "unfinished", "headless")
            ),
            ("short", None, "segments differ from their total length"),
            ("forged", None, "payload differs from its digest"),
            (None, None, "rest of file unreadable: record cut off"),
        ],
    )


def test_empty_table(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "archives"))
    assert warc.index_captures(
        warc.read_archives(spark, str(tmp_path / "archives"))
    ).isEmpty()


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        collect_rows(
            queries.read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
        )
    ):
        data = html.encode()
        original_id = (
            first_id_by_payload.setdefault(data, page_id)
            if len(data) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(data), hashlib.sha256(data).hexdigest(), *type_and_ref, None)
        )
    assert_same_rows(
        queries.archived_pages(spark, sample_dir).drop("n_segments"), expected
    )
