"""Exact substring deduplication across documents, using one suffix array per shard.

The suffix array is built with two-stage sorting (Itoh and Tanaka, 1999). Only S-type suffixes
(those smaller than their successors, about half) are sorted by comparison; a bucket scan induces
the order of the remaining L-type suffixes. Suffixes that start with the same window are then
adjacent, and the longest common prefix (LCP) array identifies those groups.
:mod:`smeltery.llm.passages` routes all duplicates to the same shard.
"""

import numpy as np
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from smeltery.llm.passages import ByteTexts, WindowSearch, window_starts

_POWERS_OF_256 = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def remove_duplicate_substrings(
    documents_df: DataFrame, min_bytes: int = 50, batch_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a lower id.

    Returns each row's ``doc_id``, its ``size`` in UTF-8 bytes, the maximal removed ``spans`` and
    the ``kept`` bytes. Span boundaries may split a multi-byte character. Substrings are matched
    against the original input and never cross document boundaries. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and a null id ranks highest.
    Other columns are ignored.
    """
    search = WindowSearch(
        ByteTexts, min_bytes, max(1, min_bytes * 2 // 3), _flag_previously_seen_windows
    )
    return search.remove_from(documents_df, batch_bytes)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes.

    ``data`` is treated as if it were padded with infinitely many zero bytes.
    """
    # The suffixes in a run of equal bytes are S-type if a larger byte follows the run.
    starts, lengths = find_runs(data)
    ends = starts + lengths - 1
    is_s_run = np.append(data[starts[1:]], 0) >= data[starts]
    is_s_type = np.repeat(is_s_run, lengths)
    run_length = np.zeros(len(data), np.int32)
    run_length[ends] = lengths

    s_suffixes = _sort_by_prefix(
        _eight_byte_view(data, depth), np.flatnonzero(is_s_type), depth
    )
    s_bounds = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))

    # Each bucket has a queue holding the last suffix of each L-type run, filled in sorted order.
    queue_bounds = lengths_to_offsets(np.bincount(data[ends[~is_s_run]], minlength=256))
    queues = np.empty(queue_bounds[-1], np.int64)
    tails = queue_bounds[:-1].copy()

    def enqueue(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        queues[concat_ranges(tails, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        tails[:] += counts

    enqueue(ends[-1:][~is_s_run[-1:]])
    buckets = [np.empty(0, np.int64)]
    for byte in np.flatnonzero(np.diff(s_bounds) + np.diff(queue_bounds)):
        # Among the L-type suffixes that start with this byte, those with a shorter leading run sort
        # first.
        run_ends = queues[queue_bounds[byte] : queue_bounds[byte + 1]]
        long_ends = run_ends[run_length[run_ends] > 1]
        offsets = concat_ranges(1, run_length[long_ends] - 1)
        interior = (np.repeat(long_ends, run_length[long_ends] - 1) - offsets)[
            np.argsort(offsets, kind="stable")
        ]
        s_bucket = s_suffixes[s_bounds[byte] : s_bounds[byte + 1]]
        buckets.append(np.concatenate([run_ends, interior, s_bucket]))
        predecessors = buckets[-1] - 1
        enqueue(predecessors[(data[predecessors] > byte) & (predecessors >= 0)])
    return np.concatenate(buckets)


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix length of each suffix and the previous entry, up to ``depth``."""
    words = _eight_byte_view(data, depth)
    lcp = np.full(len(suffixes), depth)
    lcp[:1] = 0
    pairs = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        shifted_words = words[offset:]
        xor = shifted_words[suffixes[pairs]] ^ shifted_words[suffixes[pairs - 1]]
        is_mismatch = xor != 0
        unmatched_bytes = _POWERS_OF_256.searchsorted(xor[is_mismatch], "right")
        lcp[pairs[is_mismatch]] = np.minimum(offset + 8 - unmatched_bytes, depth)
        pairs = pairs[~is_mismatch]
    return lcp


def _flag_previously_seen_windows(
    texts: ByteTexts, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    data = texts.symbols()
    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[window_starts(texts, window)[suffixes]]
    group_starts = np.flatnonzero(build_lcp_array(data, suffixes, window) < window)
    suffix_doc_ids = np.repeat(doc_ids, np.diff(texts.bounds))[suffixes]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[suffix_doc_ids > min_doc_ids]] = True
    return is_duplicate


def _sort_by_prefix(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then iteratively break ties on the next bytes."""
    indices = np.arange(len(suffixes))
    keys = words[suffixes].astype(np.uint64)
    prefix_len = 8
    while True:
        # After the first refinement the keys are nearly sorted, which a merge sort exploits.
        order = np.argsort(keys, kind="stable" if prefix_len > 16 else "quicksort")
        suffixes[indices] = suffixes[indices[order]]
        is_run_start = run_start_mask(keys[order])
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        if prefix_len >= depth or not is_tied.any():
            return suffixes
        indices = indices[is_tied]
        group_ids = np.cumsum(is_run_start[is_tied], dtype=np.uint64)
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = (
            group_ids << 8 * step
            | words[prefix_len:][suffixes[indices]] >> 64 - 8 * step
        )
        prefix_len += step


def _eight_byte_view(data: np.ndarray, padding: int) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, up to ``padding`` past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))
