"""Line-level deduplication of boilerplate such as menus, footers and cookie notices.

Only line hashes are range-partitioned and sorted, by hash, document and position. Each task streams
its partition once and counts the distinct documents per hash. Partitioning on all three avoids
skew: a line that makes up a third of the corpus is spread over a third of the tasks. A partition's
first and last hashes may continue in adjacent partitions, so their first few documents are flagged
``open`` and resolved in a small second pass.

The result is a run-length encoded bitmap per document. Text is only shuffled to apply the bitmaps.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from smeltery.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    slice_by_size,
)
from smeltery.llm.corpus import with_row_key, row_key, utf8, with_text
from smeltery.sources.scratch import materialize

_SLICE_BYTES = 2**22
_HASH_COLUMNS = ["high", "low"]
_SORT_COLUMNS = [*_HASH_COLUMNS, "rank", "content", "position"]
_LINES_SCHEMA = "high long, low long, doc_id long, content long, position int"
_FLAGGED_LINES_SCHEMA = f"{_LINES_SCHEMA}, rank long, open boolean"


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return the ``key`` and compressed ``keep`` bitmap of each document with lines to drop.

    Text is split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII
    whitespace and lowercasing A to Z. A line that appears in at least ``min_documents`` documents
    is dropped from all of them. Blank lines are always kept, and null or empty text is one blank
    line. Rows with the same id, including null, count as one document. Other columns are ignored.

    Args:
        keep_first: keep the first occurrence of each duplicate line, ordered by document id with
            nulls last. With ``min_documents=1`` this keeps exactly one copy of every line.
    """
    texts = documents.select(row_key().alias("key"), utf8().alias("text")).select(
        "key.*", "text"
    )
    # Materialise so that the sampling pass for range boundaries does not re-read the text.
    lines = materialize(texts.mapInArrow(_hash_lines, _LINES_SCHEMA))
    lines = lines.withColumn("rank", coalesce("doc_id", lit(2**63 - 1)))

    def flag_duplicates(partitioned: DataFrame, hashes_are_whole: bool) -> DataFrame:
        flag_partition = partial(
            _flag_duplicate_lines, min_documents, keep_first, hashes_are_whole
        )
        return partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            flag_partition, _FLAGGED_LINES_SCHEMA
        )

    flagged = materialize(
        flag_duplicates(lines.repartitionByRange(*_SORT_COLUMNS), False)
    )
    resolved = flag_duplicates(
        flagged.filter("open").drop("open").repartition(*_HASH_COLUMNS), True
    )
    dropped = flagged.filter("NOT open").union(resolved)
    positions = dropped.groupBy(struct("doc_id", "content").alias("key")).agg(
        sort_array(collect_set("position")).alias("positions")
    )
    return positions.select(
        "key", arrow_udf(_encode_bitmaps, "binary")("positions").alias("keep")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines by bitmap, returning each ``row`` with ``n_lines``, ``n_dropped`` and ``kept_text``."""
    joined = with_row_key(documents).join(bitmaps, "key", "left")
    filter_lines_udf = arrow_udf(
        _filter_lines, "n_lines long, n_dropped long, kept_text binary"
    )
    filtered = joined.select(
        "row", filter_lines_udf(utf8("row.text"), "keep").alias("kept")
    )
    return filtered.select("row", "kept.*").withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate lines identified by :func:`build_keep_bitmaps` from ``documents``.

    All rows and columns are preserved. Text becomes empty if all its lines are dropped; null text
    stays null.
    """
    filtered = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first)
    )
    return with_text(filtered, when(isnotnull("row.text"), col("kept_text")))


def encode_bitmap(dropped: Iterable[int]) -> bytes:
    """Run-length encode ascending dropped positions as alternating kept and dropped runs.

    Each length is a varint (seven bits per byte, lowest first). Lines after the last run are kept.
    """
    lengths, end = [], 0
    for position in dropped:
        if lengths and position == end:
            lengths[-1] += 1
        else:
            lengths += [position - end, 1]
        end = position + 1
    bitmap = bytearray()
    for length in lengths:
        while length > 127:
            bitmap.append(length & 127 | 128)
            length >>= 7
        bitmap.append(length)
    return bytes(bitmap)


def decode_bitmap(bitmap: bytes) -> Iterator[bool]:
    """Decode a bitmap into an infinite iterator of per-line keep flags."""
    lengths, length, shift = [], 0, 0
    for byte in bitmap:
        length |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            lengths.append(length)
            length = shift = 0
    return chain(
        chain.from_iterable(map(repeat, cycle((True, False)), lengths)), repeat(True)
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            doc_lines = [
                text.lower().split(b"\n") for text in batch["text"][chunk].to_pylist()
            ]
            lines = list(map(bytes.strip, chain.from_iterable(doc_lines)))
            nonblank_idx = np.flatnonzero(np.fromiter(map(len, lines), np.int64))
            digests = np.frombuffer(
                b"".join(map(xxh3_128_digest, filter(None, lines))), np.int64
            )
            line_counts = np.fromiter(map(len, doc_lines), np.int64)
            row_idx = segment_ids(line_counts)[nonblank_idx]
            yield pa.record_batch(
                {
                    "high": digests[::2],
                    "low": digests[1::2],
                    "doc_id": batch["doc_id"][chunk].take(row_idx),
                    "content": batch["content"][chunk].take(row_idx),
                    "position": (
                        nonblank_idx - lengths_to_offsets(line_counts)[row_idx]
                    ).astype(np.int32),
                }
            )


def _flag_duplicate_lines(
    min_documents: int,
    keep_first: bool,
    hashes_are_whole: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines and yield those to drop, plus unresolved ones flagged ``open``.

    Only the first ``min_documents`` documents of the first and last hash are buffered between
    batches. That is enough to resolve them later, and any further occurrences are always dropped.
    """

    def compute_masks(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        high, low, rank = (lines[name].to_numpy() for name in (*_HASH_COLUMNS, "rank"))
        starts, lengths = find_runs(high, low)
        run_ids = segment_ids(lengths)
        cumulative_docs = np.cumsum(run_start_mask(run_ids, rank))
        doc_number = cumulative_docs - cumulative_docs[starts][run_ids] + 1
        drop_mask = doc_number[starts + lengths - 1][run_ids] >= min_documents
        if keep_first:
            occurrence_ids = np.cumsum(
                run_start_mask(
                    run_ids, *(lines[name].to_numpy() for name in _SORT_COLUMNS[2:])
                )
            )
            drop_mask &= occurrence_ids != occurrence_ids[starts][run_ids]
        return drop_mask, ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_number <= min_documents
        )

    def with_open_flag(lines: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return lines.append_column("open", pa.repeat(is_open, len(lines)))

    buffered = None
    for batch in filter(len, batches):
        lines = batch if buffered is None else pa.concat_batches([buffered, batch])
        drop_mask, boundary_mask = compute_masks(lines)
        buffered = lines.filter(boundary_mask)
        yield with_open_flag(lines.filter(drop_mask & ~boundary_mask), False)
    if buffered is not None:
        remaining = (
            buffered.filter(compute_masks(buffered)[0])
            if hashes_are_whole
            else buffered
        )
        yield with_open_flag(remaining, not hashes_are_whole)


def _encode_bitmaps(positions: pa.Array) -> pa.Array:
    return pa.array(map(encode_bitmap, positions.to_pylist()), pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: pa.Scalar, bitmap: bytes | None) -> tuple[int, int, bytes]:
        lines = text.as_py().split(b"\n")
        kept_lines = list(compress(lines, decode_bitmap(bitmap))) if bitmap else lines
        return len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines)

    fields = {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.binary()}
    return pa.array(map(filter_text, texts, bitmaps.to_pylist()), pa.struct(fields))
