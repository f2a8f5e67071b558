"""Tests for nearest-neighbour graph construction and search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest

from smeltery.llm import graph_search, neighbour_graph, queries
from smeltery.llm.graph_search import search
from smeltery.llm.neighbour_graph import build_graph
from tests.llm.support import with_conflicting_columns
from tests.support import read_dataset_rows, make_df, collect_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int, sign: int = 1) -> dict:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    top_k = {}
    for query in query_ids:
        scores = (sign * matrix * matrix[ids == query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query][:k]
        top_k[query] = [(ids[i], scores[i]) for i in order]
    return top_k


def collect_ranked_neighbours(neighbours_df) -> dict:
    neighbours_by_query = defaultdict(list)
    for query, rank, vec_id, score in sorted(collect_rows(neighbours_df)):
        neighbours_by_query[query].append((vec_id, score))
        assert rank == len(neighbours_by_query[query])
    return neighbours_by_query


def recall(actual: dict, expected: dict) -> float:
    hits = sum(
        len(dict(actual[query]).keys() & dict(expected[query]).keys())
        for query in expected
    )
    return hits / sum(map(len, expected.values()))


def test_query_has_high_recall_and_exact_scores(spark, medium):
    vectors = {row[0]: row[1] for row in read_dataset_rows(medium, "embeddings")}
    result_df = queries.nearest_embeddings(spark, medium)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_ranked_neighbours(result_df)
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert actual.keys() == expected.keys() and recall(actual, expected) >= 0.9
    for query, neighbours in actual.items():
        assert len(neighbours) == 20
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        for vec_id, score in neighbours:
            assert score == pytest.approx(
                np.dot(vectors[query], vectors[vec_id]), abs=1e-12
            )


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "BLOCK_NODES", 200)
    monkeypatch.setattr(graph_search, "PAIRS_PER_CALL", 2000)
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(20, 12))[rng.integers(0, 20, 3600)]
    matrix = (matrix + 0.4 * rng.normal(size=matrix.shape)) * rng.uniform(
        0.7, 1.3, (3600, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    graph = build_graph(embeddings_df, degree=12)
    assert graph.size == 2401 and graph.members.count() == 3600

    nodes = collect_rows(graph.nodes.select("node", "vector", "links"))
    expected_links = brute_force_neighbours(
        {node: vector for node, vector, _ in nodes}, range(0, 2401, 10), 12
    )
    assert (
        recall({node: dict.fromkeys(links) for node, _, links in nodes}, expected_links)
        > 0.8
    )
    assert max(len(links) for _, _, links in nodes) <= 24

    result = search(
        graph, embeddings_df.filter("vec_id % 20 = 0"), k=10, sampled_queries=40
    )
    actual = collect_ranked_neighbours(result.neighbours)
    expected = brute_force_neighbours(vectors, range(0, 3600, 20), 10)
    assert result.recall >= 0.95 and recall(actual, expected) >= 0.9

    # These queries are not in the graph, so their searches start from unrelated nodes.
    negated_df = make_embeddings_df(
        spark, [(n, (-matrix[n]).tolist()) for n in range(1, 3600, 60)]
    )
    actual = collect_ranked_neighbours(search(graph, negated_df, k=10).neighbours)
    assert (
        recall(actual, brute_force_neighbours(vectors, range(1, 3600, 60), 10, sign=-1))
        >= 0.9
    )


def test_handles_few_candidates_ties_and_invalid_vectors(spark):
    valid = {
        0: [1, 0],
        7: [2, 5],
        3: [2, -1],
        5: [2, 5],
        -20: [-1e30, 1e30],
        9: [-1, 0],
    }
    invalid = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
    ]
    rows = [
        *(valid | {9: [-1]}).items(),
        (7, [2, 5]),
        (None, [9, 9]),
        *enumerate(invalid, 40),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    actual = collect_ranked_neighbours(
        search(build_graph(embeddings_df), embeddings_df).neighbours
    )
    assert actual == brute_force_neighbours(valid, valid, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert search(build_graph(embeddings_df), embeddings_df).neighbours.isEmpty()
