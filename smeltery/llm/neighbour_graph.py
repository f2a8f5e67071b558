"""A nearest-neighbour graph over embeddings, built by NN-descent (Dong, Charikar and Li, WWW 2011).

Every node starts with random neighbours. Its *neighbourhood* is its forward and reverse neighbours.
Each iteration joins neighbourhoods to their members' vectors, scores the members pairwise, and
keeps each node's top k among its current neighbours and the new candidates. Neighbours of
neighbours are usually close, so the graph converges in a few iterations.

Nodes are partitioned into blocks of bounded size, and a vector is sent once to each block that
needs it. Neighbourhood size is capped regardless of in-degree, and identical vectors are
deduplicated into a single node.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    get,
    isnotnull,
    lit,
    md5,
    sequence,
    transform,
)
from pyspark.sql.types import FloatType

from smeltery.functions.amounts import total
from smeltery.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    unpack,
)
from smeltery.llm.corpus import hash_bucket
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.sources.scratch import materialize, materialize_with_metrics

# Maximum number of nodes and of vector components per block.
BLOCK_NODES = 4096
BLOCK_COMPONENTS = 2**18

# Candidates generated per neighbourhood member, and neighbourhoods scored per matrix multiplication.
_CANDIDATE_FACTOR = 4
_NEIGHBOURHOOD_BATCH_SIZE = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NEIGHBOUR_LISTS_SCHEMA = (
    "node long, neighbours array<long>, scores array<double>, fresh array<boolean>"
)
_PAIR_DTYPE = np.dtype(
    [("node", np.int64), ("other", np.int64), ("score", np.float64), ("fresh", bool)]
)
_PACKED_PAIRS_SCHEMA = "block long, pairs binary"
_MEMBERS_SCHEMA = (
    "block long, nodes binary, floors binary, lengths binary, components binary"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index for inner-product search over embeddings.

    Attributes:
        nodes: each distinct ``vector`` with its ``digest``, its forward and reverse ``links``, and
            its zero-based ``node`` id, assigned in order of each vector's lowest ``vec_id``.
        members: the ``vec_id`` and ``digest`` of every indexed row.
        blocks: the number of blocks. A node belongs to block ``node % blocks``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    blocks: int
    max_links: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_iterations: int = 12,
    convergence_threshold: float = 0.85,
) -> NeighbourGraph:
    """Index the rows that pass :func:`filter_valid_vectors`, with ``degree`` neighbours per vector.

    Stops once the fraction of neighbours unchanged by an iteration reaches ``convergence_threshold``.
    """
    vectors = materialize(filter_valid_vectors(embeddings))
    distinct_vectors = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("lowest"), first("vector").alias("vector")
    )
    numbered = assign_sequential_keys(distinct_vectors, ["lowest", "digest"], "number")
    nodes, metrics = materialize_with_metrics(
        numbered.select((col("number") - 1).alias("node"), "digest", "vector"),
        size=count("*"),
        components=total(F.size("vector")),
    )
    num_nodes = metrics["size"]
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(
            parallelism,
            num_nodes / BLOCK_NODES,
            metrics["components"] / BLOCK_COMPONENTS,
        )
    )
    is_float32 = nodes.schema["vector"].dataType.elementType == FloatType()
    descent = _NNDescent(num_blocks, degree, np.float32 if is_float32 else np.float64)

    seeds = sequence(lit(1), lit(degree))
    random_neighbours = transform(
        seeds, lambda seed: hash_bucket(max(num_nodes, 1), "node", seed)
    )
    neighbour_lists = nodes.select(
        "node",
        random_neighbours.alias("neighbours"),
        array_repeat(lit(-math.inf), degree).alias("scores"),
        array_repeat(lit(True), degree).alias("fresh"),
    )
    for _ in range(max_iterations):
        neighbour_lists, counts = checkpoint_step(
            descent.improve(neighbour_lists, nodes),
            fresh=F.sum(F.size(array_remove("fresh", False))),
            listed=F.sum(F.size("fresh")),
        )
        if (
            not counts["fresh"]
            or counts["fresh"] <= (1 - convergence_threshold) * counts["listed"]
        ):
            break
    linked_nodes = nodes.join(descent.links(neighbour_lists), "node", "left")
    linked_nodes, _ = checkpoint_step(
        linked_nodes.withColumn("links", coalesce("links", F.array()))
    )
    return NeighbourGraph(
        linked_nodes, vectors.drop("vector"), num_nodes, num_blocks, 2 * degree
    )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each valid row's ``vec_id``, its ``embedding`` as ``vector``, and the vector's ``digest``.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return embeddings.filter(isnotnull("vec_id") & is_finite & is_nonzero).select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        md5(col("embedding").cast("string")).alias("digest"),
    )


def checkpoint_step(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint one iteration and clean up its shuffle files so they do not accumulate."""
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_with_metrics(df, rows_stored=count("*"), **metrics)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding shorter ones."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_per_key(
    keys: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` candidates per key, by key, descending score and candidate.

    Keys must be small integers. Duplicate (key, candidate) pairs keep their first occurrence.
    """
    _, first_idx = np.unique(
        keys * (candidates.max(initial=0) + 1) + candidates, return_index=True
    )
    sorted_idx = first_idx[np.lexsort((-scores[first_idx], keys[first_idx]))]
    starts, lengths = find_runs(keys[sorted_idx])
    return sorted_idx[concat_ranges(starts, np.minimum(lengths, k))]


@dataclass(frozen=True)
class _NNDescent:
    blocks: int
    degree: int
    component: type

    def improve(self, neighbour_lists: DataFrame, nodes: DataFrame) -> DataFrame:
        """Run one NN-descent iteration and return the updated neighbour lists."""
        threshold = coalesce(get("scores", self.degree - 1), lit(-math.inf)).alias(
            "floor"
        )
        members = nodes.select("node", "vector").join(
            neighbour_lists.select("node", threshold), "node"
        )
        requests = self._mentions(neighbour_lists).applyInArrow(
            lambda edges: self._ask_for_members(edges),
            "block long, asker long, nodes binary",
        )
        request_groups = self._by_block(members).cogroup(requests.groupBy("block"))
        responses = request_groups.applyInArrow(
            lambda left, right: self._send_members(left, right), _MEMBERS_SCHEMA
        )
        edge_groups = self._mentions(neighbour_lists).cogroup(
            responses.groupBy("block")
        )
        candidates = edge_groups.applyInArrow(
            lambda left, right: self._compare(left, right), _PACKED_PAIRS_SCHEMA
        )
        candidate_groups = self._by_block(neighbour_lists).cogroup(
            candidates.groupBy("block")
        )
        return candidate_groups.applyInArrow(
            lambda left, right: self._accept(left, right), _NEIGHBOUR_LISTS_SCHEMA
        )

    def links(self, neighbour_lists: DataFrame) -> DataFrame:
        """Return each node's neighbourhood as an adjacency list for graph search."""

        def build_adjacency_lists(edges: pa.Table) -> pa.Table:
            neighbourhoods = self._circles(edges)
            starts, lengths = find_runs(neighbourhoods["node"])
            links = to_list_array(neighbourhoods["other"], lengths)
            return pa.table({"node": neighbourhoods["node"][starts], "links": links})

        return self._mentions(neighbour_lists).applyInArrow(
            build_adjacency_lists, "node long, links array<long>"
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.withColumn("block", col("node") % self.blocks).groupBy("block")

    def _mentions(self, neighbour_lists: DataFrame) -> GroupedData:
        """Return forward and reverse edges grouped by block. Forward edges rank first."""

        def emit_bidirectional_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                forward = _lists_to_pairs(batch)
                reverse = _make_pairs(
                    forward["other"],
                    forward["node"],
                    forward["score"],
                    forward["fresh"],
                )
                forward["score"] = np.inf
                keys = np.unique(reverse["node"], return_inverse=True)[1]
                top_idx = top_k_per_key(
                    keys, reverse["other"], reverse["score"], 2 * self.degree
                )
                yield from self._parcels(
                    np.concatenate([forward, reverse[top_idx]])
                ).to_batches()

        return neighbour_lists.mapInArrow(
            emit_bidirectional_edges, _PACKED_PAIRS_SCHEMA
        ).groupBy("block")

    def _circles(self, edges: pa.Table) -> np.ndarray:
        pairs, _ = unpack(edges["pairs"], _PAIR_DTYPE)
        is_forward = pairs["score"] == np.inf
        return self._best(
            np.concatenate([pairs[is_forward], pairs[~is_forward]]), 2 * self.degree
        )

    def _ask_for_members(self, edges: pa.Table) -> pa.Table:
        requested_ids = np.unique(self._circles(edges)["other"])
        requested_ids = requested_ids[
            np.argsort(requested_ids % self.blocks, kind="stable")
        ]
        starts, counts = find_runs(requested_ids % self.blocks)
        return pa.table(
            {
                "block": requested_ids[starts] % self.blocks,
                "asker": pa.repeat(edges["block"][0], len(starts)),
                "nodes": pack(requested_ids, lengths_to_offsets(counts)),
            }
        )

    def _send_members(self, members: pa.Table, requests: pa.Table) -> pa.Table:
        """Return the requested nodes' vectors and the scores (``floors``) a candidate must exceed."""
        requested_ids, counts = unpack(requests["nodes"], np.int64)
        selected = members.sort_by("node").take(requested_ids // self.blocks)
        offsets = lengths_to_offsets(counts)
        components, lengths = from_list_array(selected["vector"])
        return pa.table(
            {
                "block": requests["asker"],
                "nodes": requests["nodes"],
                "floors": pack(selected["floor"].to_numpy(), offsets),
                "lengths": pack(lengths.astype(np.int32), offsets),
                "components": pack(
                    components.astype(self.component),
                    lengths_to_offsets(lengths)[offsets],
                ),
            }
        )

    def _compare(self, edges: pa.Table, members: pa.Table) -> pa.Table:
        """Find each member's top candidates in its neighbourhoods, skipping pairs already compared."""
        nodes = unpack(members["nodes"], np.int64)[0]
        thresholds = unpack(members["floors"], float)[0]
        components = unpack(members["components"], self.component)[0]
        vectors = as_matrix(
            to_list_array(components, unpack(members["lengths"], np.int32)[0])
        )

        neighbourhoods = self._circles(edges)
        order = np.argsort(nodes)
        valid_mask = (
            np.arange(2 * self.degree) < find_runs(neighbourhoods["node"])[1][:, None]
        )
        member_idx = np.zeros(valid_mask.shape, np.int64)
        fresh_mask = np.zeros(valid_mask.shape, bool)
        member_idx[valid_mask] = order[
            nodes[order].searchsorted(neighbourhoods["other"])
        ]
        fresh_mask[valid_mask] = neighbourhoods["fresh"]

        candidates = []
        for start in range(0, len(member_idx), _NEIGHBOURHOOD_BATCH_SIZE):
            node_idx, is_valid, is_fresh = (
                array[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
                for array in (member_idx, valid_mask, fresh_mask)
            )
            is_new_pair = (is_fresh[:, :, None] & is_valid[:, None]) | (
                is_valid[:, :, None] & is_fresh[:, None]
            )
            is_new_pair &= ~np.eye(2 * self.degree, dtype=bool)
            scores = np.where(
                is_new_pair, vectors[node_idx] @ vectors[node_idx].mT, -np.inf
            )
            for _ in range(_CANDIDATE_FACTOR):
                best_idx = scores.argmax(axis=2, keepdims=True)
                best = np.take_along_axis(scores, best_idx, 2)[:, :, 0]
                np.put_along_axis(scores, best_idx, -np.inf, 2)
                above_threshold = best > thresholds[node_idx]
                candidate_idx = np.take_along_axis(node_idx, best_idx[:, :, 0], 1)
                candidates.append(
                    (
                        node_idx[above_threshold],
                        candidate_idx[above_threshold],
                        best[above_threshold],
                    )
                )
        node_idx, candidate_idx, scores = map(np.concatenate, zip(*candidates))
        best = top_k_per_key(node_idx, candidate_idx, scores, self.degree)
        return self._parcels(
            _make_pairs(
                nodes[node_idx[best]], nodes[candidate_idx[best]], scores[best], True
            )
        )

    def _accept(self, neighbour_lists: pa.Table, candidates: pa.Table) -> pa.Table:
        current = _lists_to_pairs(neighbour_lists)
        current["fresh"] = False
        # Initial random neighbours are unscored, so a candidate for the same pair takes precedence.
        is_scored = current["score"] > -np.inf
        merged = np.concatenate(
            [
                current[is_scored],
                unpack(candidates["pairs"], _PAIR_DTYPE)[0],
                current[~is_scored],
            ]
        )
        pairs = self._best(merged, self.degree)
        starts, lengths = find_runs(pairs["node"])
        return pa.table(
            {
                "node": pairs["node"][starts],
                "neighbours": to_list_array(pairs["other"], lengths),
                "scores": to_list_array(pairs["score"], lengths),
                "fresh": to_list_array(pairs["fresh"], lengths),
            }
        )

    def _best(self, pairs: np.ndarray, k: int) -> np.ndarray:
        local_ids = pairs["node"] // self.blocks
        return pairs[top_k_per_key(local_ids, pairs["other"], pairs["score"], k)]

    def _parcels(self, pairs: np.ndarray) -> pa.Table:
        """Group pairs by their node's block and pack each group into one binary row."""
        blocks = pairs["node"] % self.blocks
        order = np.argsort(blocks, kind="stable")
        starts, lengths = find_runs(blocks[order])
        packed = pack(
            pairs[order].view(np.uint8),
            lengths_to_offsets(lengths) * _PAIR_DTYPE.itemsize,
        )
        return pa.table({"block": blocks[order[starts]], "pairs": packed})


def _make_pairs(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, fresh
) -> np.ndarray:
    pairs = np.empty(len(nodes), _PAIR_DTYPE)
    pairs["node"], pairs["other"], pairs["score"], pairs["fresh"] = (
        nodes,
        neighbours,
        scores,
        fresh,
    )
    return pairs


def _lists_to_pairs(neighbour_lists: pa.Table | pa.RecordBatch) -> np.ndarray:
    neighbours, lengths = from_list_array(neighbour_lists["neighbours"])
    scores = from_list_array(neighbour_lists["scores"])[0]
    fresh = from_list_array(neighbour_lists["fresh"])[0]
    return _make_pairs(
        np.repeat(neighbour_lists["node"].to_numpy(), lengths),
        neighbours,
        scores,
        fresh,
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
