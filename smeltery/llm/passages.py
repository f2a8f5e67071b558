"""Shard a corpus by content so that all occurrences of a window land in one small text index.

Querying every shard's index with every document would take quadratic time. Instead, each window is
represented by its *anchor*, its substring with the minimum hash (winnowing: Schleimer, Wilkerson
and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually do too.

1. Documents are hash-partitioned into batches of a few megabytes, which emit their anchor hashes.
2. Each anchor that occurs at least twice is assigned a *route*, which serves as its shard key.
   Windows with a unique anchor cannot be duplicates and are not shuffled.
3. Each batch extracts its *passages* (runs of windows with the same route) and sends them to their
   shards.
4. Each shard indexes its passages and queries the index for duplicate windows.
5. The matches are shuffled back to the batches, which remove the spans those windows cover.

Hashes only determine partitioning, so a collision adds work but never changes the result. All three
passes over the batches reuse a single shuffle of the documents.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from smeltery.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    find_runs,
    hash64,
    slice_by_size,
    spans_to_mask,
    mask_to_spans,
    unpack,
)
from smeltery.llm.corpus import compute_num_buckets, hash_bucket, utf8

# An anchor with at most RARE occurrences is routed by the set of batches that contain it. Anchors
# of a duplicated text share that set, so the text is shuffled as one passage. More frequent anchors
# are routed by their own hash. Above CROWDED occurrences, each window is routed by its window hash
# to keep a hot phrase from skewing a shard.
RARE = 16
CROWDED = 20_000

# Maximum text units (bytes or words) per index, unless a single route exceeds it.
INDEX_UNITS = 2**19

_NOWHERE, _BY_WINDOW = 0, 1
_HASH_BATCH_SIZE = 2**15

# A row with null text is a reference: the batch's windows at `start` reuse the results at `like`.
_PASSAGES_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "batch": pa.int32(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "like": pa.int32(),
        "doc_id": pa.int64(),
        "text": pa.binary(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    map(_PASSAGES_SCHEMA.field, ["batch", "start", "windows", "like"])
)
_RESULT_SCHEMA = (
    "doc_id long, size long, spans array<struct<start: long, end: long>>, kept binary"
)


class ByteTexts:
    """Concatenated texts with bytes as units. Text n spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.bounds = lengths_to_offsets(list(map(len, texts)))

    def symbols(self) -> np.ndarray:
        """Return a small integer code for each unit. Only equal units share a code."""
        return np.frombuffer(self.data, np.uint8)

    def hashes(self) -> np.ndarray:
        """Return a hash of each unit that is stable across tasks."""
        return self.symbols()

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to byte offsets in ``data``."""
        return positions


class WordTexts:
    """Like :class:`ByteTexts`, with words as units. In ``data``, one space follows every word."""

    def __init__(self, texts: list[bytes]):
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        self.data = b"".join(normalized)
        self._codes = np.frombuffer(self.data, np.uint8)
        self._starts = np.concatenate(
            ([0], np.flatnonzero(self._codes == ord(" ")) + 1)
        )
        self.bounds = self._starts.searchsorted(
            lengths_to_offsets(list(map(len, normalized)))
        )

    def symbols(self) -> np.ndarray:
        return pack(self._codes, self._starts).dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        words = pack(self._codes, self._starts).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        return self._starts[positions]


Texts = ByteTexts | WordTexts


def window_starts(texts: Texts, window_size: int) -> np.ndarray:
    """Return a mask of the start positions at which a full window fits within its text."""
    starts, ends = texts.bounds[:-1], texts.bounds[1:]
    return spans_to_mask(
        starts, np.maximum(starts, ends - window_size + 1), texts.bounds[-1]
    )


@dataclass(frozen=True)
class WindowSearch:
    """A search for duplicate windows of ``window`` units, using anchors of ``anchor`` units.

    ``find`` indexes a shard's passages. It takes the passages, their document ids and the window
    size, and returns a mask of the start positions of windows to remove. For identical windows, its
    result may depend only on whether they are in the lowest-id document containing that window.
    """

    units: type[Texts]
    window: int
    anchor: int
    find: Callable[[Texts, np.ndarray, int], np.ndarray]

    def remove_from(self, documents: DataFrame, batch_bytes: int) -> DataFrame:
        """Remove duplicate windows from the documents.

        Returns each row's ``doc_id``, ``size``, maximal removed ``spans`` and ``kept`` data. Task
        memory scales with ``batch_bytes`` or the longest text, whichever is larger.
        """
        if self.window < 2:
            raise ValueError("a window must be at least two units long")
        texts = documents.select(col("doc_id").cast("long"), utf8().alias("text"))
        total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        num_buckets = compute_num_buckets(
            documents.sparkSession, total_bytes, batch_bytes
        )

        def group_by_batch():
            batch_id = hash_bucket(num_buckets, "doc_id", "text").cast("int")
            return texts.withColumn("batch", batch_id).groupBy("batch")

        anchors = group_by_batch().applyInArrow(
            lambda batch: self._report_anchors(batch, num_buckets),
            "tally int, batch int, keys binary, weights binary",
        )
        routes = anchors.groupBy("tally").applyInArrow(
            _make_router(RARE, CROWDED),
            "tally int, batch int, keys binary, routes binary",
        )
        with_routes = group_by_batch().cogroup(routes.groupBy("batch"))
        passages = with_routes.applyInArrow(
            lambda batch, route_table: self._cut_passages(
                batch, route_table, num_buckets
            ),
            from_arrow_schema(_PASSAGES_SCHEMA),
        )
        shards = passages.withColumn(
            "shard", hash_bucket(num_buckets, "route")
        ).groupBy("shard")
        all_matches = shards.applyInArrow(
            lambda shard: self._search_shard(shard), from_arrow_schema(_MATCHES_SCHEMA)
        )
        with_matches = group_by_batch().cogroup(all_matches.groupBy("batch"))
        return with_matches.applyInArrow(
            lambda batch, matches: self._remove(batch, matches), _RESULT_SCHEMA
        )

    def _read(self, batch: pa.Table) -> tuple[pa.Array, Texts]:
        """Return a batch's ids and texts, sorted so that every pass sees the same order."""
        batch = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return batch["doc_id"].combine_chunks(), self.units(batch["text"].to_pylist())

    def _anchor_runs(
        self, texts: Texts, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor id, length and weight of each run of windows that share an anchor.

        An anchor id is a bucket number (the ``tally`` column) followed by a 32-bit key. The weight
        is zero where no window starts, and greater than one if the anchor recurs within the run.
        """
        hashes = texts.hashes()
        min_hashes = np.zeros(len(hashes), np.uint64)
        at_left_edge = np.zeros(len(hashes), bool)
        for offset in range(0, len(hashes) - self.window + 1, _HASH_BATCH_SIZE):
            chunk = hashes[offset : offset + _HASH_BATCH_SIZE + self.window - 1]
            candidates = _sliding_hashes(chunk, self.anchor) | np.uint64(1)
            minima = _sliding_reduce(
                candidates, self.window - self.anchor + 1, np.minimum
            )
            min_hashes[offset : offset + len(minima)] = minima
            at_left_edge[offset : offset + len(minima)] = (
                minima == candidates[: len(minima)]
            )
        min_hashes *= window_starts(texts, self.window)

        starts, lengths = find_runs(min_hashes)
        anchors = min_hashes[starts]
        weights = 1 + lengths // self.window
        at_left_edge[starts + lengths - 1] = False
        weights[starts.searchsorted(np.flatnonzero(at_left_edge), "right") - 1] += 1
        anchor_ids = (anchors >> 32) % num_buckets << 32 | anchors & 0xFFFFFFFF
        return anchor_ids, lengths, weights * (anchors != 0)

    def _report_anchors(self, batch: pa.Table, num_buckets: int) -> pa.Table:
        anchor_ids, _, weights = self._anchor_runs(self._read(batch)[1], num_buckets)
        anchor_ids = np.sort(np.repeat(anchor_ids, weights))
        run_starts, weights = find_runs(anchor_ids)
        anchor_ids = anchor_ids[run_starts]
        bucket_starts, bucket_sizes = find_runs(anchor_ids >> 32)
        return pa.table(
            {
                "tally": (anchor_ids[bucket_starts] >> 32).astype(np.int32),
                "batch": pa.repeat(batch["batch"][0], len(bucket_starts)),
                "keys": pack(
                    anchor_ids.astype(np.uint32), lengths_to_offsets(bucket_sizes)
                ),
                "weights": pack(
                    weights.astype(np.uint32), lengths_to_offsets(bucket_sizes)
                ),
            }
        )

    def _cut_passages(
        self, batch: pa.Table, route_table: pa.Table, num_buckets: int
    ) -> pa.Table:
        if not route_table.num_rows:
            return _PASSAGES_SCHEMA.empty_table()
        ids, texts = self._read(batch)
        window_routes = self._routes_of_windows(
            texts, route_table.sort_by("tally"), num_buckets
        )
        starts, windows = find_runs(window_routes)
        is_routed = window_routes[starts] != _NOWHERE
        starts = starts[is_routed]
        windows = windows[is_routed]

        rows = texts.bounds.searchsorted(starts, "right") - 1
        doc_ids = ids.fill_null(2**63 - 1).to_numpy()[rows]
        byte_starts = texts.byte_offsets(starts)
        byte_ends = texts.byte_offsets(starts + windows + self.window - 1)

        def iter_passages(selector: np.ndarray | slice) -> Iterable[bytes]:
            slices = map(
                slice,
                memoryview(byte_starts[selector]),
                memoryview(byte_ends[selector]),
            )
            return map(texts.data.__getitem__, slices)

        rep_indices = _select_representatives(iter_passages(slice(None)), doc_ids)
        is_rep = rep_indices == np.arange(len(starts))
        batch_id = batch["batch"][0].as_py()
        passages = _build_passage_rows(
            batch_id,
            route=window_routes[starts[is_rep]],
            start=starts[is_rep],
            windows=windows[is_rep],
            doc_id=doc_ids[is_rep],
            text=list(iter_passages(is_rep)),
        )
        refs = _build_duplicate_refs(
            batch_id, starts[~is_rep], windows[~is_rep], starts[rep_indices[~is_rep]]
        )
        return pa.concat_tables([passages, refs])

    def _routes_of_windows(
        self, texts: Texts, route_table: pa.Table, num_buckets: int
    ) -> np.ndarray:
        keys, sizes = unpack(route_table["keys"], np.uint32)
        repeated_ids = (
            np.repeat(route_table["tally"].to_numpy().astype(np.uint64), sizes) << 32
            | keys
        )
        anchor_ids, lengths, weights = self._anchor_runs(texts, num_buckets)
        indices = pc.index_in(anchor_ids, pa.array(repeated_ids))
        routes = (
            pa.array(unpack(route_table["routes"], np.uint32)[0])
            .take(indices)
            .fill_null(_NOWHERE)
        )
        routes = np.repeat(routes.to_numpy() * (weights > 0), lengths)
        skewed = np.flatnonzero(routes == _BY_WINDOW)
        if len(skewed):
            routes[skewed] = _hash_to_route(
                _sliding_hashes(texts.hashes(), self.window)[skewed]
            )
        return routes

    def _search_shard(self, shard: pa.Table) -> pa.Table:
        matches = [shard.filter(shard["text"].is_null()).select(_MATCHES_SCHEMA.names)]
        passages = shard.filter(shard["text"].is_valid())
        passages = passages.sort_by([("route", "ascending"), ("doc_id", "ascending")])
        route_starts, counts = find_runs(passages["route"].to_numpy())
        sizes = np.add.reduceat(
            passages["windows"].to_numpy() + self.window - 1, route_starts
        )
        for route_slice in slice_by_size(sizes, INDEX_UNITS):
            chunk = passages.slice(
                route_starts[route_slice.start], counts[route_slice].sum()
            )
            matches.append(self._search(chunk))
        return pa.concat_tables(matches)

    def _search(self, passages: pa.Table) -> pa.Table:
        """Find runs of duplicate windows using one index and return their batch positions."""
        contents = passages["text"].to_numpy()
        doc_ids = passages["doc_id"].to_numpy()
        rep_rows, rep_indices = np.unique(
            _select_representatives(contents, doc_ids), return_inverse=True
        )
        texts = self.units(contents[rep_rows].tolist())
        starts, ends = mask_to_spans(self.find(texts, doc_ids[rep_rows], self.window))

        span_offsets = starts.searchsorted(texts.bounds)
        counts = np.diff(span_offsets)[rep_indices]
        rows = segment_ids(counts)
        span_indices = concat_ranges(span_offsets[rep_indices], counts)
        relative_starts = starts[span_indices] - texts.bounds[rep_indices[rows]]
        matches = {
            "batch": passages["batch"].take(rows),
            "start": passages["start"].to_numpy()[rows] + relative_starts,
            "windows": (ends - starts)[span_indices],
            "like": pa.nulls(len(rows)),
        }
        return pa.table(matches, _MATCHES_SCHEMA)

    def _remove(self, batch: pa.Table, matches: pa.Table) -> pa.Table:
        ids, texts = self._read(batch)
        is_ref = pc.field("like").is_valid()
        hits = matches.filter(~is_ref)
        refs = matches.filter(is_ref)
        hit_starts = hits["start"].to_numpy()
        repeated = spans_to_mask(
            hit_starts, hit_starts + hits["windows"].to_numpy(), texts.bounds[-1]
        )
        dup_starts, rep_starts, windows = (
            refs[name].to_numpy() for name in ("start", "like", "windows")
        )
        repeated[concat_ranges(dup_starts, windows)] = repeated[
            concat_ranges(rep_starts, windows)
        ]

        starts, ends = mask_to_spans(repeated)
        ends = ends + self.window - 1
        doc_indices = texts.bounds.searchsorted(starts, "right")
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        span_offsets = starts.searchsorted(texts.bounds)
        doc_starts = np.repeat(texts.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        byte_starts = texts.byte_offsets(starts)
        byte_ends = texts.byte_offsets(ends)
        kept_bytes = np.frombuffer(texts.data, np.uint8)[
            ~spans_to_mask(byte_starts, byte_ends, len(texts.data))
        ]
        kept_bounds = (
            texts.byte_offsets(texts.bounds)
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": ids,
                "size": np.diff(texts.bounds),
                "spans": to_list_array(spans, np.diff(span_offsets)),
                "kept": pack(kept_bytes, kept_bounds),
            }
        )


def _make_router(
    rare_threshold: int, skew_threshold: int
) -> Callable[[pa.Table], pa.Table]:
    def assign_routes(anchors: pa.Table) -> pa.Table:
        keys, sizes = unpack(anchors["keys"], np.uint32)
        order = np.argsort(keys)
        key_starts, batch_counts = find_runs(keys[order])
        weights = unpack(anchors["weights"], np.uint32)[0]
        totals = np.add.reduceat(weights[order], key_starts, dtype=np.int64)
        batch_hashes = np.repeat(hash64(anchors["batch"].to_numpy() + 1), sizes)
        batch_set_routes = _hash_to_route(
            np.add.reduceat(batch_hashes[order], key_starts)
        )
        anchor_routes = _hash_to_route(hash64(keys[order[key_starts]]))
        key_routes = np.where(totals <= rare_threshold, batch_set_routes, anchor_routes)
        key_routes[totals == 1], key_routes[totals > skew_threshold] = (
            _NOWHERE,
            _BY_WINDOW,
        )
        routes = np.empty_like(keys)
        routes[order] = np.repeat(key_routes, batch_counts)

        repeated = routes != _NOWHERE
        bounds = lengths_to_offsets(repeated)[lengths_to_offsets(sizes)]
        route_cols = {
            "keys": pack(keys[repeated], bounds),
            "routes": pack(routes[repeated], bounds),
        }
        id_cols = {"tally": anchors["tally"], "batch": anchors["batch"]}
        return pa.table(id_cols | route_cols).filter(np.diff(bounds) > 0)

    return assign_routes


def _select_representatives(
    passages: Iterable[bytes], doc_ids: np.ndarray
) -> np.ndarray:
    """Return, for each passage, the index of the representative whose result it reuses.

    Identical passages must be in document order. Only two copies need indexing: the first
    represents its own document, and the last represents all others.
    """
    indices = np.arange(len(doc_ids))
    first = np.fromiter(map({}.setdefault, passages, count()), np.int64, len(indices))
    last = np.zeros_like(first)
    np.maximum.at(last, first, indices)
    return np.where(
        (doc_ids == doc_ids[first]) & (indices != last[first]), first, last[first]
    )


def _build_duplicate_refs(
    batch: int, starts: np.ndarray, windows: np.ndarray, like: np.ndarray
) -> pa.Table:
    """Build reference rows for duplicate passages, whose text is not shuffled.

    Adjacent passages with adjacent representatives are merged into one row.
    """
    offsets = lengths_to_offsets(windows)[:-1]
    run_starts, _ = find_runs(starts - offsets, like - offsets)
    return _build_passage_rows(
        batch,
        route=np.full(len(run_starts), -batch),
        start=starts[run_starts],
        windows=np.add.reduceat(windows, run_starts),
        like=like[run_starts],
    )


def _build_passage_rows(batch: int, **columns) -> pa.Table:
    num_rows = len(columns["start"])
    defaults = dict.fromkeys(_PASSAGES_SCHEMA.names, pa.nulls(num_rows))
    return pa.table(
        defaults | columns | {"batch": np.full(num_rows, batch)}, _PASSAGES_SCHEMA
    )


def _hash_to_route(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> 32, _BY_WINDOW + 1).astype(np.uint32)


def _sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    factors = iter(hash64(np.arange(1, 65)) | np.uint64(1))
    values_u64 = values.astype(np.uint64)
    return hash64(
        _sliding_reduce(
            values_u64, width, lambda left, right: left * next(factors) + right
        )
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
