"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass(frozen=True)
class Record:
    """The WARC record at ``offset``. Header names are lowercase; ``fault`` is set if corrupt."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a Base32 or hexadecimal digest header into its algorithm and digest bytes."""
    algorithm, _, value = digest_header.partition(":")
    try:
        algorithm = algorithm.lower().replace("-", "")
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise CorruptRecordError("unreadable digest") from None


def content_length(headers: Mapping[str, str]) -> int | None:
    """Return the Content-Length from WARC or HTTP headers, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def write_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding block length and digest and omitting None headers."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


def read_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield an archive's records in order, resuming at the next member after a corrupt record."""
    offset, resyncing = 0, False
    while offset < len(archive):
        reader = _GzipMemberReader(archive, offset)
        try:
            if not reader.is_exhausted():
                yield _read_record(reader, offset)
            offset, resyncing = reader.skip_to_end(), False
        except CorruptRecordError as error:
            next_offset = reader.skip_to_end()
            # While resynchronizing, do not report false matches of the gzip magic bytes.
            if next_offset or not resyncing:
                yield Record(offset, fault=str(error))
            offset, resyncing = (
                next_offset or _find_next_member_offset(archive, offset + 1),
                not next_offset,
            )


def _find_next_member_offset(archive: bytes | memoryview, offset: int) -> int:
    """Return the first candidate member start at or after ``offset``, or the archive length."""
    match = _GZIP_MAGIC.search(archive, offset)
    return match.start() if match else len(archive)


class _GzipMemberReader:
    """Streaming reader that decompresses a single gzip member on demand."""

    def __init__(self, archive: bytes | memoryview, offset: int):
        self._archive = memoryview(archive)
        self._position = offset
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._buffer = bytearray()

    def is_exhausted(self) -> bool:
        while not self._buffer:
            if not self._inflate():
                return True
        return False

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size and self._inflate():
            pass
        data = bytes(memoryview(self._buffer)[:size])
        del self._buffer[:size]
        return data

    def read_header(self) -> bytes:
        while (end := self._buffer.find(_BLANK_LINE)) < 0:
            if len(self._buffer) > _MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("header without an end")
        return self.read(end + len(_BLANK_LINE))

    def skip_to_end(self) -> int | None:
        """Consume this member and return the next one's offset, or None if decompression fails."""
        try:
            while self._inflate():
                self._buffer.clear()
        except CorruptRecordError:
            return None
        return self._position - len(self._inflater.unused_data)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._inflater.unconsumed_tail
        if not compressed:
            compressed = self._archive[self._position : self._position + _CHUNK_BYTES]
            self._position += len(compressed)
        try:
            decompressed = self._inflater.decompress(compressed, 16 * _CHUNK_BYTES)
        except zlib.error:
            raise CorruptRecordError("corrupt gzip member") from None
        if not (compressed or decompressed or self._inflater.eof):
            raise CorruptRecordError("truncated gzip member")
        self._buffer += decompressed
        return True


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    if reader.read(5) != b"WARC/":
        raise CorruptRecordError("not a WARC record")
    headers = _parse_fields(reader.read_header())
    if (length := content_length(headers)) is None:
        raise CorruptRecordError("no content length")
    block = reader.read(length)
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE or not reader.is_exhausted():
        raise CorruptRecordError("wrong content length")
    _verify_digest(block, headers.get("warc-block-digest"), "wrong block digest")

    http_header, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # Revisit, truncated and segmented records lack the full payload needed to verify the digest.
    partial_headers = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers.get("warc-type") != "revisit" and not partial_headers:
        _verify_digest(
            payload, headers.get("warc-payload-digest"), "wrong payload digest"
        )
    elif "warc-payload-digest" in headers:
        parse_digest(headers["warc-payload-digest"])
    return Record(offset, headers, _parse_fields(http_header), payload)


def _parse_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(
    content: bytes, digest_header: str | None, error_message: str
) -> None:
    if digest_header is not None:
        algorithm, expected_digest = parse_digest(digest_header)
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise CorruptRecordError(error_message)
