"""Near-duplicate detection using SimHash and the pigeonring principle.

The 64 bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints are within
that Hamming distance, there is a starting segment from which *every* chain of consecutive segments
stays within its proportional share of the distance budget (Qin and Xiao, VLDB 2018): no differing
bits in the first segment, at most one in the first two, and so on. Fingerprints are bucketed by
chain prefix, the remaining segments prune the candidate pairs, and only the pairs that pass get the
full Hamming distance check.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles across tasks,
and each task returns a spanning forest of the edges it finds, so no step materializes all pairs in
a group.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
)
from xxhash import xxh64_digest

from smeltery.llm.arrays import find_runs
from smeltery.llm.corpus import (
    compute_num_buckets,
    hash_bucket,
    with_row_key,
    dedup_by_key,
    row_key,
    utf8,
)
from smeltery.operators.components import connected_components
from smeltery.operators.joins import skew_join
from smeltery.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BITS = 64
HASH_SEED = 42

# Tuning parameters that never affect the result: the number of fingerprints per average bucket,
# per side of a skewed bucket's tile, and per applyInArrow call.
TYPICAL_BUCKET_SIZE = 256
TILE_SIDE = 1024
ENTRIES_PER_GROUP = 200_000


def fingerprint_column(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates, after ASCII lowercasing. Text shorter than ``shingle_words`` forms a
    single shingle, and text with no words has fingerprint zero.
    """

    def simhash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority), signed=True)

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash_text(text.as_py()) for text in texts], pa.int64())

    return arrow_udf(simhash_batch, "long")(utf8())


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and the key of its group's ``leader``.

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    ``max_distance``. The leader is the row with the lowest id, nulls last. Null and blank texts
    have fingerprint zero and are matched like any other. Returns one row per input row and ignores
    other columns.
    """
    ring = Ring(max_distance)
    fingerprint = fingerprint_column(shingle_words).alias("fingerprint")
    fingerprinted = materialize(documents.select(row_key().alias("key"), fingerprint))
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias("first")
    nodes, num_nodes = materialize_with_count(
        fingerprinted.groupBy("fingerprint").agg(min_key)
    )

    components = connected_components(
        _build_edges(nodes.select("fingerprint"), num_nodes, ring)
    )
    members = materialize(nodes.join(components, col("fingerprint") == col("node")))
    component_leaders = materialize(
        members.groupBy("lowest").agg(F.min("first").alias("first_of_all"))
    )
    member_leaders = skew_join(
        members.select("fingerprint", "lowest"),
        component_leaders,
        "lowest",
        "lowest",
        "inner",
    )
    leaders = nodes.join(member_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("first_of_all.key", "first.key").alias("leader")
    )
    return skew_join(
        fingerprinted, materialize(leaders), "fingerprint", "fingerprint", "inner"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one leader row per group from :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    leaders = groups.filter("key = leader").select("key")
    return dedup_by_key(
        with_row_key(documents).join(leaders, "key", "left_semi")
    ).select("row.*")


class Ring:
    """The pigeonring segments of a fingerprint and the Hamming distance budget of each chain."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
        size = max_distance + 1
        self.max_distance = max_distance
        self._segments = [
            part.tolist() for part in np.array_split(np.arange(BITS), size)
        ]
        self._budgets = [length * max_distance // size for length in range(1, size + 1)]
        masks = np.array(list(map(_mask, self._segments)), np.uint64)
        # Entry [n, s] is the bitmask of the n + 1 segments starting at segment s.
        self._chains = np.bitwise_or.accumulate(
            [np.roll(masks, -step) for step in range(size)]
        )

    def bucket_masks(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return (chain start, mask) pairs. Near duplicates are equal under at least one mask.

        Uses the shortest chain length that keeps the average bucket small.
        """
        for length in range(1, len(self._segments) + 1):
            masks = [
                (start, _mask(bits))
                for start in range(len(self._segments))
                for bits in self._agreeing_bits(start, length, [], [])
            ]
            if (
                num_fingerprints >> min(mask.bit_count() for _, mask in masks)
                <= TYPICAL_BUCKET_SIZE
            ):
                break
        return masks

    def near(self, diffs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that pass every chain filter and the Hamming check."""
        indices = np.arange(len(diffs))
        for chain, budget in zip(self._chains[1:-1], self._budgets[1:-1]):
            indices = indices[
                np.bitwise_count(diffs[indices] & chain[starts[indices]]) <= budget
            ]
        return indices[np.bitwise_count(diffs[indices]) <= self.max_distance]

    def _agreeing_bits(
        self,
        start: int,
        length: int,
        fixed_bits: list[int],
        free_bits: list[int],
        step: int = 0,
    ) -> Iterator[list[int]]:
        """Yield sets of bit positions, at least one of which matches if the chain is within budget.

        By the pigeonhole principle, if at most n bits differ, one of n + 1 partitions of the free
        bits matches exactly.
        """
        if step == length:
            yield fixed_bits
            return
        free_bits = free_bits + self._segments[(start + step) % len(self._segments)]
        num_parts = self._budgets[step] + 1
        for part in (free_bits[offset::num_parts] for offset in range(num_parts)):
            remaining = [bit for bit in free_bits if bit not in part]
            yield from self._agreeing_bits(
                start, length, fixed_bits + part, remaining, step + 1
            )


def _mask(bits: list[int]) -> int:
    return sum(1 << bit for bit in bits)


def _build_edges(fingerprints: DataFrame, size: int, ring: Ring) -> DataFrame:
    """Build edges (``a``, ``b``) with the same components as the full near-duplicate graph."""
    masks = ring.bucket_masks(size)
    signed_masks = ((start, np.uint64(mask).astype(np.int64)) for start, mask in masks)
    masks_sql = ", ".join(
        f"struct({start} AS start, {mask}L AS mask)" for start, mask in signed_masks
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"inline(array({masks_sql}))"
    ).selectExpr(
        "fingerprint", "start", "xxhash64(start, mask, fingerprint & mask) AS bucket"
    )

    skewed_sizes = (
        entries.groupBy("bucket").count().filter(col("count") > 2 * TILE_SIDE)
    )
    skewed_buckets, skew_metrics = materialize_with_metrics(
        skewed_sizes.withColumn("sides", ceil(col("count") / TILE_SIDE)),
        entries=F.sum(col("count") * col("sides")),
    )
    entries = entries.withColumn("tile", lit(0))
    if skew_metrics["entries"]:
        num_salts = coalesce("sides", lit(1))
        salt = hash_bucket(num_salts, "fingerprint")
        other_salts = array_remove(
            sequence(lit(0), greatest(num_salts - 1, lit(1))), salt
        )
        tile = least(salt, "other") * num_salts + greatest(salt, "other")
        entries = skew_join(entries, skewed_buckets.drop("count"), "bucket", "bucket")
        entries = entries.withColumn("other", explode(other_salts)).withColumn(
            "tile", tile
        )

    num_entries = size * len(masks) + (skew_metrics["entries"] or 0)
    num_groups = compute_num_buckets(
        fingerprints.sparkSession, num_entries, ENTRIES_PER_GROUP
    )
    group = hash_bucket(num_groups, "bucket", "tile").alias("group")
    grouped = entries.select(group, "bucket", "tile", "start", "fingerprint").groupBy(
        "group"
    )
    return grouped.applyInArrow(
        lambda tiles: _spanning_forest(ring, tiles), "a long, b long"
    )


def _spanning_forest(ring: Ring, entries: pa.Table) -> pa.Table:
    """Build a spanning forest of the near-duplicate pairs within each tile.

    Comparisons are vectorized across tiles: entry i is compared with i + 1, then i + 2, and so on.
    """
    entries = entries.sort_by(
        [(name, "ascending") for name in ("bucket", "tile", "fingerprint")]
    )
    fingerprints = entries["fingerprint"].to_numpy()
    starts = entries["start"].to_numpy()
    bits = fingerprints.view(np.uint64)
    tile_starts, tile_sizes = find_runs(
        entries["bucket"].to_numpy(), entries["tile"].to_numpy()
    )
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    roots = np.arange(len(bits))
    active = np.arange(len(bits))
    for offset in count(1):
        active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        matches = active[
            ring.near(bits[active] ^ bits[active + offset], starts[active])
        ]
        _union_trees(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
