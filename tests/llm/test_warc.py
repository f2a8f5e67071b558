"""Tests for lossless WARC round trips and detection of deliberately corrupted records."""

import gzip
import hashlib
import random
from datetime import datetime

import pytest

from smeltery.llm import queries, statements, warc
from smeltery.llm.warc_format import format_sha1_digest, read_records, write_record
from tests.llm.support import query_duckdb, generate_text, with_conflicting_columns
from tests.support import assert_matches, to_multiset, make_df

FETCH_TIME = datetime(2026, 1, 1)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def make_gzip_member(payload: bytes) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(payload).digest())
    return write_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest}, payload, 6
    )


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(make_gzip_member(b"middle")).replace(old, new))


def test_query_matches_reference_sql(spark, small):
    assert_matches(
        queries.archived_pages(spark, small),
        query_duckdb(small, statements.ARCHIVED_PAGES),
    )


def test_edge_case_pages_round_trip_through_standard_gzip_files(
    spark, at_scale, tmp_path
):
    duplicate_html = "é" * 500
    short_html = "x" * 999
    large_html = "huge " * 3_500_000
    nested_warc = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    rows = [(n, f"http://example.com/{n}", duplicate_html) for n in range(-3, 30)]
    rows += [
        (29, None, duplicate_html),
        (None, "", duplicate_html),
        (40, "u", short_html),
        (41, "u", short_html),
        (42, "u", None),
    ]
    rows += [
        (43, "u", ""),
        (44, "http://example.com/a b\r\nWARC-Type: x", nested_warc),
        (45, "u", large_html),
    ]
    rows += [(46, "u", generate_text(1, 50_000)), (None, "u", short_html)]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, rows), str(archive_dir), FETCH_TIME, archive_bytes=2000
    )

    def make_expected_record(page_id, _, html):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        is_revisit = html == duplicate_html and page_id != 29
        return *metadata, *(
            ("revisit", 29, b"") if is_revisit else ("response", None, payload)
        )

    records_df = warc.read_archives(spark, str(archive_dir))
    result_df = records_df.select(
        warc.extract_page_id("record_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        warc.extract_page_id("refers_to"),
        "payload",
    )
    assert to_multiset(result_df) == to_multiset(
        make_expected_record(*row) for row in rows
    )
    urls = to_multiset(records_df.select("url"))
    assert (
        urls["about:blank",] == 2
        and urls["http://example.com/a%20b%0D%0AWARC-Type:%20x",] == 1
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n") == len(rows)


def test_splits_archives_by_size_regardless_of_record_count(spark, tmp_path):
    rows = [(n, "u", generate_text(n, 300 * (1 + n % 5))) for n in range(400)]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, rows).coalesce(1),
        str(archive_dir),
        FETCH_TIME,
        archive_bytes=200_000,
    )
    sizes = [file.stat().st_size for file in archive_dir.glob("*.warc.gz")]
    assert len(sizes) > 3 and 100_000 < max(sizes) <= 200_000
    result_df = warc.read_archives(spark, str(archive_dir)).select(
        warc.extract_page_id("record_id"), "payload"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, html.encode()) for n, _, html in rows
    )


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        make_pages_df(spark, []), str(tmp_path / "archives"), FETCH_TIME
    )
    assert warc.read_archives(spark, str(tmp_path / "archives")).isEmpty()


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (make_modified_member(b"middle", b"muddle"), "wrong block digest"),
        (make_modified_member(b"Length: 6", b"Length: 5"), "wrong content length"),
        (
            make_modified_member(b"Length: 6", b"Length: 999999999999"),
            "wrong content length",
        ),
        (make_modified_member(b"Length: 6", b"Length: -6"), "no content length"),
        (make_modified_member(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (make_modified_member(b"\r\n\r\n", b"\r\n"), "header without an end"),
        (
            make_modified_member(b"Payload-Digest: sha1", b"Payload-Digest: sha256"),
            "wrong payload digest",
        ),
        (
            make_modified_member(b"Payload-Digest: sha1", b"Payload-Digest: none"),
            "unreadable digest",
        ),
        (make_gzip_member(b"middle")[:-6] + b"\xff" * 6, "corrupt gzip member"),
        (b"junk\x1f\x8b\x08\xff\xffjunk", "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, fault):
    first_member = make_gzip_member(b"first")
    records = read_records(first_member + damaged + make_gzip_member(b"last"))
    assert [(record.offset, record.payload, record.fault) for record in records] == [
        (0, b"first", None),
        (len(first_member), None, fault),
        (len(first_member + damaged), b"last", None),
    ]


def test_detects_truncation_at_every_offset():
    member = make_gzip_member(random.Random(1).randbytes(100))
    assert all(
        [record.fault for record in read_records(member[:end])][0]
        for end in range(1, len(member))
    )


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"hello").hexdigest()
    header = f"WARC/1.0\r\nNote: one\r\n two\r\nWARC-Block-Digest: SHA-256:{digest}"
    (record,) = read_records(
        gzip.compress(f"{header}\r\ncontent-length:5\r\n\r\nhello\r\n\r\n".encode())
    )
    assert (record.payload, record.headers["note"], record.fault) == (
        b"hello",
        "one two",
        None,
    )


def test_strict_mode_raises_and_lenient_mode_reports_corruption(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"first") + make_modified_member(b"middle", b"muddle")
    )
    with pytest.raises(Exception, match="wrong block digest at byte"):
        warc.read_archives(spark, str(tmp_path)).count()
    (tmp_path / "b.warc.gz").write_bytes(b"junk" + make_gzip_member(b"last"))
    faults_df = warc.read_archives(spark, str(tmp_path), strict=False).select("fault")
    assert to_multiset(faults_df) == to_multiset(
        zip([None, "wrong block digest", "corrupt gzip member", None])
    )
