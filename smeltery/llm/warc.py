"""Write web pages to WARC archives and read archives record by record.

Reads and writes both use Spark's built-in file sources, so they work on any file system that Spark
supports, and a failed or re-executed task leaves no partial or duplicate archive.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_extract, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.corpus import utf8
from smeltery.llm.warc_format import (
    CorruptRecordError,
    Record,
    content_length,
    format_sha1_digest,
    parse_digest,
    read_records,
    write_record,
)
from smeltery.operators.joins import skew_join
from smeltery.session import map_concurrently
from smeltery.sources.files import Folder
from smeltery.sources.scratch import materialize

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_BATCH_BYTES = 2**22
# Spark caps rows per file but not bytes, so records are grouped into bundles of similar size.
_BUNDLES_PER_ARCHIVE = 32


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 * 2**20,
    compression_level: int = 6,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is stored as a response and the others as revisits that refer to it. Null HTML is treated as
    empty, a null URL becomes ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Every row produces a record: rows that share a response's id are also written
    as responses, and a null id ranks lowest. Other columns are ignored.

    Args:
        fetched_at: the timestamp for all records. A naive datetime is interpreted as UTC.
        archive_bytes: the maximum size of a ``.warc.gz`` file. It can be exceeded only when an
            individual record is larger than 1/32 of this size.
    """
    payloads_df = pages_df.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    content_hash = when(length("payload") >= min_revisit_bytes, sha2("payload", 256))
    duplicates_df = (
        payloads_df.groupBy(content_hash.alias("content"))
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = skew_join(
        payloads_df, materialize(duplicates_df.drop("copies")), content_hash, "content"
    )
    fetched_at_utc = fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at
    date = fetched_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_struct_array())
        members = (
            _build_page_record(date, compression_level, **page.as_py()) for page in rows
        )
        for bundle in _bundle_members(members, archive_bytes // _BUNDLES_PER_ARCHIVE):
            yield pa.record_batch({"line": [_strip_trailing_zero(bundle)]})

    lines_df = joined_df.mapInArrow(serialize_pages, "line binary").select(
        col("line").cast("string")
    )
    writer = lines_df.write.option("maxRecordsPerFile", _BUNDLES_PER_ARCHIVE)
    writer.text(output_dir, compression="none", lineSep="\0")
    _rename_archive_files(pages_df.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all gzipped archives at ``path`` as :data:`RECORDS_SCHEMA` rows, verifying digests.

    Archives are read in parallel. A task holds an archive's compressed bytes in memory (Spark
    allows up to 2 GB) and decompresses one record at a time. A revisit reports the length and
    digest of the payload it refers to. An empty archive or directory yields no records.

    Args:
        strict: fail on a corrupt record instead of returning its ``fault`` and continuing.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in read_records(memoryview(content.as_buffer())):
                    if strict and record.fault:
                        raise CorruptRecordError(
                            f"{record.fault} at byte {record.offset} of {archive}"
                        )
                    rows.append({"archive": archive} | _record_to_dict(record))
                    buffered_bytes += 1024 + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_archives, from_arrow_schema(RECORDS_SCHEMA))


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a column of record ids generated by :func:`write_archives`."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_page_record(
    date: str,
    compression_level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(payload).digest())
    is_revisit = response_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            "[\0- ]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{response_id}:{digest}>" if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return write_record(
        headers, http_header if is_revisit else http_header + payload, compression_level
    )


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Pack whole members into bundles of up to ``max_bytes``. An oversized member gets its own."""
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _strip_trailing_zero(bundle: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text sink writes back as the line separator.

    A bundle ends with the most significant byte of its last record's length. That byte is nonzero
    for records of 16 MiB or more, in which case an empty gzip member is appended first.
    """
    return (bundle + _EMPTY_MEMBER if bundle[-1] else bundle)[:-1]


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the text sink's output files to the ``.warc.gz`` extension that WARC tools expect."""
    folder = Folder(spark, output_dir)
    stems = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    map_concurrently(
        spark, lambda stem: folder.rename(f"{stem}.txt", f"{stem}.warc.gz"), stems
    )


def _record_to_dict(record: Record) -> dict:
    headers = record.headers
    payload_bytes = None if record.payload is None else len(record.payload)
    if headers.get("warc-type") == "revisit":
        payload_bytes = content_length(record.http_headers)
    digest = headers.get("warc-payload-digest")
    return {
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_bytes": payload_bytes,
        "payload_digest": digest and parse_digest(digest)[1].hex(),
        "payload": record.payload,
        "fault": record.fault,
    }
