"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force baseline."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from smeltery.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)
from tests.support import to_multiset, read_dataset_rows, make_df, collect_rows


def compute_simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4)
    )


def test_query_matches_brute_force(spark, small):
    fingerprints = {
        row[0]: compute_simhash(row[1]) for row in read_dataset_rows(small, "documents")
    }
    components = group_near_duplicates(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert any(len(members) > 1 for members in components.values())
    assert to_multiset(queries.simhash_components(spark, small)) == to_multiset(
        expected
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b\tC d",
        "a b c d e",
        "a a a a a a b",
        generate_text(1, 20_000),
    ]
    result_df = documents(spark, list(enumerate(texts))).select(
        "text", simhash.fingerprint_column()
    )
    assert all(
        value % 2**64 == compute_simhash(text)
        for text, value in collect_rows(result_df)
    )
    shingle_hash = spark.range(1).select(xxhash64(lit("a b"))).first()[0]
    assert shingle_hash % 2**64 == compute_simhash("A\nb")


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
@pytest.mark.parametrize("corpus_size", [10, 10**7, 10**10])
def test_bucketing_and_chain_filter_find_all_pairs_within_max_distance(
    max_distance, corpus_size
):
    ring = simhash.Ring(max_distance)
    rng = random.Random(3)
    flipped_bits = [
        rng.sample(range(64), max_distance + extra)
        for extra in (0, 1)
        for _ in range(2000)
    ]
    xor_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    matches = set()
    for start, mask in ring.bucket_masks(corpus_size):
        candidates = np.flatnonzero(xor_diffs & np.uint64(mask) == 0)
        matches.update(
            candidates[
                ring.near(xor_diffs[candidates], np.full(len(candidates), start))
            ]
        )
    assert matches == set(range(2000))


def test_chain_filter_prunes_candidate_matching_only_first_segment():
    second_segment_diffs = np.array([0b11 << 13] * 2, np.uint64)
    assert simhash.Ring(4).near(second_segment_diffs, np.array([0, 2])).tolist() == [1]


def test_tiling_skewed_bucket_preserves_connected_components(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 40)
    rng = random.Random(4)
    fingerprints = {-(2**40) + rng.getrandbits(23) for _ in range(600)}
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        simhash._build_edges(fingerprints_df, len(fingerprints), simhash.Ring(4))
    )
    expected = group_near_duplicates(fingerprints)
    assert 20 < len(set(expected.values())) < 500
    assert find_connected_components(fingerprints, edges) == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 3000)
    rows = [(n, f"{long_text} variant {n}") for n in range(20, 60)]
    rows += [
        (None, long_text),
        (5, generate_text(2, 50)),
        (5, generate_text(2, 50)),
        (5, generate_text(3, 50)),
    ]
    rows += [
        (None, generate_text(4, 50)),
        (None, generate_text(4, 50)),
        (8, None),
        (7, ""),
        (9, " "),
    ]
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == {
        (20,): 1,
        (5,): 2,
        (None,): 1,
        (7,): 1,
    }


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
