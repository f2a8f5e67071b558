"""Batched greedy best-first search of a neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each hop expands the best unexpanded nodes:
their links are looked up in their blocks, the linked nodes are scored in their own blocks, and the
scores are merged into the beam. Neither the graph nor the full query set is ever collected.

The required search depth depends on the data. Exact results are therefore computed by brute force
for a bounded sample of the queries, and hops continue with increasing width until the search
reaches the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from smeltery.llm.arrays import (
    to_list_array,
    run_start_mask,
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    find_runs,
    unpack,
)
from smeltery.llm.corpus import hash_bucket
from smeltery.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrix,
    top_k_per_key,
    checkpoint_step,
    filter_valid_vectors,
)
from smeltery.operators.joins import skew_join
from smeltery.sources.scratch import materialize, materialize_with_count

# Number of (query, node) pairs per UDF call and per scoring batch, respectively.
PAIRS_PER_CALL = 1_000_000
_SCORE_BATCH_SIZE = 2048

# Each hop expands this many times as many nodes as the last, plus a few unrelated entry points.
_GROWTH_FACTOR = 1.5
_EXPANSIONS_PER_ENTRY = 8

_EXPANSIONS_SCHEMA = "query long, block long, seats array<int>"
_LINKS_SCHEMA = "query long, nodes array<long>"
_REQUESTS_SCHEMA = (
    "query long, vector binary, floor double, block long, seats array<int>"
)
_SCORES_SCHEMA = f"{_LINKS_SCHEMA}, scores array<double>"
_BEAMS_SCHEMA = (
    f"{_SCORES_SCHEMA}, expanded array<boolean>, frontier array<long>, floor double,"
    " digest string, vector binary, bar double"
)


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` of the queries and the ``recall`` measured on the sample."""

    neighbours: DataFrame
    recall: float


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.95,
    sampled_queries: int = 256,
) -> SearchResult:
    """Find the approximate top ``k`` neighbours of each query by inner product.

    ``queries`` uses the embeddings schema, and invalid vectors are skipped. Each result row has
    the ``query_id``, a 1-based ``rank``, a ``vec_id`` other than the query's own and their
    ``score`` in double precision. Ties go to the lower id. Duplicate rows count once, and the
    shorter of two vectors is treated as zero-padded. The result is empty if the graph is empty or
    there are no queries.
    """
    valid_queries = materialize(filter_valid_vectors(queries))
    distinct_df = valid_queries.groupBy("digest").agg(first("vector").alias("vector"))
    distinct_df, num_queries = materialize_with_count(
        distinct_df.withColumn("query", monotonically_increasing_id())
    )
    # Fetch one extra node in case the query matches itself.
    top_n = min(k + 1, graph.size)
    beams = _init_beams(
        graph,
        distinct_df,
        _compute_recall_thresholds(graph, distinct_df, top_n, sampled_queries),
    )

    hit_scores = F.filter(
        F.slice("scores", 1, top_n), lambda score: score >= col("bar")
    )
    hits = when(isnotnull("bar"), size(hit_scores))
    recall = 0.0 if num_queries and top_n else 1.0
    entries, width, expanded = range(top_n), top_n, 0
    while recall < min_recall and entries.start < graph.size:
        expanded += width
        hop = _BeamSearchStep(
            graph.blocks, math.ceil(width * _GROWTH_FACTOR), expanded + 3 * width
        )
        pairs = num_queries * width * graph.max_links
        beams, metrics = checkpoint_step(
            hop.run(graph, beams, entries, pairs), hits=avg(hits)
        )
        recall = metrics["hits"] / top_n
        width = hop.next_width
        entries = range(
            entries.stop, entries.stop + math.ceil(width / _EXPANSIONS_PER_ENTRY)
        )
    return SearchResult(_rank_neighbours(graph, valid_queries, beams, k), recall)


def _init_beams(
    graph: NeighbourGraph, queries: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Create empty beams, seeding each frontier with the query's own node if it is in the graph."""
    seeded_df = queries.join(graph.nodes.select("digest", "node"), "digest", "left")
    beams = seeded_df.join(thresholds, "query", "left").selectExpr(
        "query",
        "array()::array<long> AS nodes",
        "array()::array<double> AS scores",
        "array()::array<boolean> AS expanded",
        "array_compact(array(node)) AS frontier",
        "double('-inf') AS floor",
        "digest",
        "vector",
        "bar",
    )
    return materialize(
        beams.withColumn("vector", arrow_udf(_pack_vectors, "binary")("vector"))
    )


def _compute_recall_thresholds(
    graph: NeighbourGraph, queries: DataFrame, top_n: int, sample: int
) -> DataFrame:
    """Compute the lowest of the exact ``top_n`` scores (``bar``) for a sample of the queries."""
    sampled = queries.orderBy("digest").limit(sample).toArrow()
    query_ids = sampled["query"].to_numpy()
    matrix = as_matrix(sampled["vector"])

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vecs, node_vecs = _truncate_to_common_width(
                matrix, as_matrix(batch["vector"])
            )
            top_scores = np.sort(query_vecs @ node_vecs.T)[:, -top_n:]
            yield pa.record_batch(
                {
                    "query": np.repeat(query_ids, top_scores.shape[1]),
                    "score": top_scores.ravel(),
                }
            )

    scores = graph.nodes.select("vector").mapInArrow(
        compute_top_scores, "query long, score double"
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score")))
    # Allow a tolerance: a matrix product rounds differently from the search's dot products.
    cutoff = expr("score - 1e-9 * abs(score)").alias("bar")
    return (
        scores.withColumn("place", rank)
        .filter(col("place") == top_n)
        .select("query", cutoff)
    )


def _rank_neighbours(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map deduplicated vectors back to row ids and rank the top ``k`` for each query.

    Only a vector's k + 1 lowest ids can appear in the result.
    """
    id_rank = dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    lowest_ids = graph.members.withColumn("place", id_rank).filter(
        col("place") <= k + 1
    )
    ids = lowest_ids.groupBy("digest").agg(collect_set("vec_id").alias("ids"))
    ids = materialize(graph.nodes.join(ids, "digest").select("node", "ids"))
    top_df = beams.select(
        "digest", inline(F.slice(arrays_zip("nodes", "scores"), 1, k + 1))
    )
    rows = skew_join(top_df, ids, "nodes", "node", "inner").withColumn(
        "id", explode("ids")
    )
    ordered = sort_array(collect_list(struct((-col("scores")).alias("distance"), "id")))
    results = materialize(
        rows.groupBy("digest").agg(F.slice(ordered, 1, k + 1).alias("answer"))
    )

    query_keys = queries.select(col("vec_id").alias("query_id"), "digest").distinct()
    non_self_matches = F.filter("answer", lambda row: row["id"] != col("query_id"))
    ranked_df = skew_join(query_keys, results, "digest", "digest", "inner").select(
        "query_id", posexplode(F.slice(non_self_matches, 1, k))
    )
    return ranked_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "0 - col.distance AS score"
    )


@dataclass(frozen=True)
class _BeamSearchStep:
    blocks: int
    next_width: int
    beam_size: int

    def run(
        self, graph: NeighbourGraph, beams: DataFrame, entries: range, pairs: int
    ) -> DataFrame:
        """Expand each beam's frontier and the nodes at offsets ``entries`` from its start node."""
        # Replicate blocks that would get too many pairs, and salt the queries across the replicas.
        num_replicas = math.ceil(pairs / self.blocks / PAIRS_PER_CALL)
        buckets = max(
            beams.sparkSession.sparkContext.defaultParallelism, pairs // PAIRS_PER_CALL
        )

        def cogroup_with_nodes(requests: DataFrame, column: Column | str):
            replica = expr(f"explode(sequence(0L, {num_replicas - 1})) AS copy")
            block = (col("node") % self.blocks).alias("block")
            nodes = graph.nodes.select(block, replica, "node", column)
            salted_df = requests.withColumn("copy", hash_bucket(num_replicas, "query"))
            return nodes.groupBy("block", "copy").cogroup(
                salted_df.groupBy("block", "copy")
            )

        def cogroup_with_beams(responses: DataFrame):
            grouped_beams, grouped_responses = (
                df.withColumn("group", hash_bucket(buckets, "query")).groupBy("group")
                for df in (beams, responses)
            )
            return grouped_beams.cogroup(grouped_responses)

        offsets = sequence(lit(entries.start), lit(entries.stop - 1))
        start = hash_bucket(graph.size, "digest")
        frontier = concat(
            "frontier", transform(offsets, lambda n: (start + n) % graph.size)
        )
        expansions = beams.select("query", frontier.alias("nodes")).mapInArrow(
            lambda batches: self._start(batches), _EXPANSIONS_SCHEMA
        )
        links = array_append("links", col("node")).alias("links")
        linked_df = cogroup_with_nodes(expansions, links).applyInArrow(
            _expand_nodes, _LINKS_SCHEMA
        )
        requests = cogroup_with_beams(linked_df).applyInArrow(
            lambda left, right: self._ask_for_scores(left, right), _REQUESTS_SCHEMA
        )
        scored_df = cogroup_with_nodes(requests, "vector").applyInArrow(
            _score_candidates, _SCORES_SCHEMA
        )
        return cogroup_with_beams(scored_df).applyInArrow(
            lambda left, right: self._merge(left, right), _BEAMS_SCHEMA
        )

    def _start(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts = from_list_array(batch["nodes"])
            queries = pa.table(batch).select(["query"])
            yield from self._by_block(queries, segment_ids(counts), nodes).to_batches()

    def _ask_for_scores(self, beams: pa.Table, candidates: pa.Table) -> pa.Table:
        queries = beams.select(["query", "vector", "floor"]).sort_by("query")
        nodes, counts = from_list_array(candidates["nodes"])
        rows = queries["query"].to_numpy().searchsorted(candidates["query"].to_numpy())
        return self._by_block(queries, np.repeat(rows, counts), nodes)

    def _by_block(
        self, queries: pa.Table, rows: np.ndarray, nodes: np.ndarray
    ) -> pa.Table:
        """Group distinct nodes by query and block, as block-local indices in ``seats``."""
        local_idx, blocks = np.divmod(nodes, self.blocks)
        stride = local_idx.max(initial=0) + 1
        pairs = np.sort((rows * self.blocks + blocks) * stride + local_idx)
        group_keys, local_idx = np.divmod(pairs[run_start_mask(pairs)], stride)
        starts, counts = find_runs(group_keys)
        rows, blocks = np.divmod(group_keys[starts], self.blocks)
        requests = queries.take(rows).append_column("block", pa.array(blocks))
        return requests.append_column(
            "seats", to_list_array(local_idx.astype(np.int32), counts)
        )

    def _merge(self, beams: pa.Table, candidates: pa.Table) -> pa.Table:
        beams = beams.sort_by("query")
        union = pa.concat_tables(
            [beams.select(candidates.column_names), candidates],
            promote_options="default",
        )
        nodes, counts = from_list_array(union["nodes"])
        scores = from_list_array(union["scores"])[0]
        rows = np.repeat(
            beams["query"].to_numpy().searchsorted(union["query"].to_numpy()), counts
        )
        expanded = from_list_array(beams["expanded"])[0]
        expanded = np.concatenate(
            [expanded, np.zeros(len(nodes) - len(expanded), bool)]
        )
        best = top_k_per_key(rows, nodes, scores, self.beam_size)
        rows = rows[best]
        nodes = nodes[best]
        scores = scores[best]
        expanded = expanded[best]

        unexpanded = np.flatnonzero(~expanded)
        starts, counts = find_runs(rows[unexpanded])
        frontier = unexpanded[
            concat_ranges(starts, np.minimum(counts, self.next_width))
        ]
        expanded[frontier] = True
        sizes = np.bincount(rows, minlength=len(beams))
        merged = {
            "query": beams["query"],
            "nodes": to_list_array(nodes, sizes),
            "scores": to_list_array(scores, sizes),
            "expanded": to_list_array(expanded, sizes),
            "frontier": to_list_array(
                nodes[frontier], np.bincount(rows[frontier], minlength=len(beams))
            ),
            "floor": np.where(
                sizes == self.beam_size, scores[np.cumsum(sizes) - 1], -np.inf
            ),
        }
        return pa.table(
            merged | {name: beams[name] for name in ("digest", "vector", "bar")}
        )


def _expand_nodes(nodes: pa.Table, expansions: pa.Table) -> pa.Table:
    local_idx, counts = from_list_array(expansions["seats"])
    neighbours, degrees = from_list_array(
        nodes.sort_by("node")["links"].take(local_idx)
    )
    lengths = np.diff(lengths_to_offsets(degrees)[lengths_to_offsets(counts)])
    return pa.table(
        {"query": expansions["query"], "nodes": to_list_array(neighbours, lengths)}
    )


def _score_candidates(nodes: pa.Table, requests: pa.Table) -> pa.Table:
    """Score the requested nodes and keep those at or above their query's ``floor`` score."""
    nodes = nodes.sort_by("node")
    local_idx, counts = from_list_array(requests["seats"])
    rows = segment_ids(counts)
    scores = np.empty(len(local_idx))
    query_vecs, node_vecs = _truncate_to_common_width(
        _unpack_vectors(requests["vector"]), as_matrix(nodes["vector"])
    )
    for offset in range(0, len(rows), _SCORE_BATCH_SIZE):
        chunk = slice(offset, offset + _SCORE_BATCH_SIZE)
        scores[chunk] = np.einsum(
            "ij,ij->i", query_vecs[rows[chunk]], node_vecs[local_idx[chunk]]
        )
    keep_mask = scores >= requests["floor"].to_numpy()[rows]
    starts, counts = find_runs(rows[keep_mask])
    return pa.table(
        {
            "query": requests["query"].take(rows[keep_mask][starts]),
            "nodes": to_list_array(
                nodes["node"].to_numpy()[local_idx[keep_mask]], counts
            ),
            "scores": to_list_array(scores[keep_mask], counts),
        }
    )


def _truncate_to_common_width(
    matrix: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    width = min(matrix.shape[1], other.shape[1])
    return matrix[:, :width], other[:, :width]


def _pack_vectors(vectors: pa.Array) -> pa.Array:
    values, lengths = from_list_array(vectors)
    return pack(values.astype(np.float64), lengths_to_offsets(lengths))


def _unpack_vectors(packed: pa.ChunkedArray) -> np.ndarray:
    return as_matrix(to_list_array(*unpack(packed, np.float64)))
