"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from smeltery.operators.joins import skew_join
from smeltery.sources.scratch import materialize, materialize_with_count


def build_star_edges(members: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Build edges (``a``, ``b``, ``group_col``) connecting nodes that share a ``group_col`` value.

    Each node links to its group's minimum node, so a group of n needs n - 1 edges, not n squared.
    """
    hubs = members.groupBy(group_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("highest")
    )
    hubs = materialize(hubs.filter("b < highest").drop("highest"))
    edges = skew_join(members, hubs, group_col, group_col, "inner")
    return edges.select(col(node_col).alias("a"), "b", group_col).filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``lowest``) and ``size``.

    ``edges`` has endpoint columns ``a`` and ``b``. Each iteration labels every node with its
    minimum-hash neighbour (itself included) and contracts nodes that share a label. The graph
    shrinks by a constant factor regardless of topology, so even a chain needs only O(log n)
    iterations, each on a smaller table than the last.
    """
    label_history = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges, "a", "b"))
    while edge_count or not label_history:
        labels = materialize(_find_min_hash_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        relabelled = edges
        for endpoint in "ab":
            endpoint_labels = labels.withColumnRenamed("label", f"label_{endpoint}")
            relabelled = skew_join(
                relabelled, endpoint_labels, endpoint, "node", "inner", keys_like=edges
            )
        edges, edge_count = materialize_with_count(
            _normalize_edges(relabelled, "label_a", "label_b")
        )

    # Propagate labels back from the smallest graph. A label absent from the next iteration is final.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        next_labels = final_labels.withColumnRenamed("label", "onward")
        joined = skew_join(labels, next_labels, "label", "node")
        final_labels = materialize(
            joined.select("node", coalesce("onward", "label").alias("label"))
        )
    component_stats = final_labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return skew_join(final_labels, component_stats, "label", "label", "inner").drop(
        "label"
    )


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    min_hash_candidate = min_by("offer", xxhash64("offer", lit(seed)))
    return candidates.groupBy("node").agg(min_hash_candidate.alias("label"))
