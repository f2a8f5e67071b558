"""Tests that source mixing meets its token targets with full blocks and is deterministic."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from smeltery.llm import mixing, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import to_multiset, read_dataset_rows, make_df, collect_rows

BLOCK, SHARD = 16, 25


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_meets_targets(usage: list[tuple], rows: list[tuple]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert to_multiset(row[:2] for row in usage) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for _, size, source_size, target, n_sampled, source in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= n_sampled <= 2 * size
        sampled_counts[source] += n_sampled
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["hot"] * 6 + ["Z", "a", "é", "￿", "🙂", None]
    base_rows = [
        (n, "\n".join(f"{n}:{i}" for i in range(n * 7 % 61)), sources[n % 12])
        for n in range(150)
    ]
    base_rows += [
        (200, " ".join(f"200:{i}" for i in range(3000)), "long"),
        (201, None, "wordless"),
    ]
    return (
        base_rows
        + [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(300, "twice here", "odd")] * 2
    )


def make_mix_plan(docs_df, seed=0) -> mixing.Mix:
    weights_df = mixing.cyclic_weights(docs_df, (3, 1, 2))
    return mixing.plan_mix(
        docs_df, weights_df, block_tokens=BLOCK, shard_blocks=SHARD, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark, rows) -> mixing.Mix:
    return make_mix_plan(documents(spark, rows))


def test_query_meets_targets_without_python_udfs(spark, small):
    usage_df = queries.source_mix(spark, small)
    rows = [(row[0], row[1], row[3]) for row in read_dataset_rows(small, "documents")]
    assert_meets_targets(collect_rows(usage_df), rows)
    plan_text = usage_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        word in plan_text for word in ("Python", "Pandas", "Arrow", "Cartesian")
    )
    assert re.search(r"SortMergeJoin \[source_id\S+ block", plan_text)


def test_meets_targets_with_edge_case_rows(mix, rows):
    usage_df = mix.usage().select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )
    assert_meets_targets(collect_rows(usage_df), rows)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows, at_scale):
    repartitioned_mix = make_mix_plan(documents(spark, rows[::-1]).repartition(5))
    assert to_multiset(repartitioned_mix.spans.drop("key")) == to_multiset(
        mix.spans.drop("key")
    )


def test_fills_blocks_and_shards_without_repeats_in_first_epoch(spark, mix, rows):
    blocks = sorted(
        collect_rows(mixing.build_mixed_blocks(documents(spark, rows), mix))
    )
    *full_shard_sizes, _ = Counter(shard for shard, *_ in blocks).values()
    assert set(full_shard_sizes) == {SHARD}
    assert (
        len(
            set(
                Counter(
                    shard for shard, _, source, _ in blocks if source == "hot"
                ).values()
            )
        )
        > 2
    )

    streams = defaultdict(list)
    for _, _, source, tokens in blocks:
        streams[source].append(tokens)
    assert all(
        sum(len(block) != BLOCK for block in stream) <= 2 for stream in streams.values()
    )
    hot_words = [
        word
        for _, text, source in rows
        if source == "hot"
        for word in split_words(text)
    ]
    stream = [word for block in streams["hot"] for word in block]
    assert len(stream) > len(hot_words) and stream[: len(hot_words)] != hot_words
    assert sorted(stream[: len(hot_words)]) == sorted(hot_words)

    docs_df = documents(spark, rows)
    mixed_df = mixing.build_mixed_documents(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter(
        word
        for (text,) in collect_rows(mixed_df.select("text"))
        for word in split_words(text)
    )
    assert word_counts == Counter(word for *_, tokens in blocks for word in tokens)


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indices_df = make_df(
        spark,
        [(size, i) for size in (1, 2, 7, 500) for i in range(size)],
        "n long, i long",
    )
    permuted_cols = (mixing.permute_index(col("i"), col("n"), lit(key)) for key in "ab")
    actual = collect_rows(indices_df.select("n", "i", *permuted_cols))
    assert to_multiset((n, a) for n, _, a, _ in actual) == to_multiset(
        (n, i) for n, i, _, _ in actual
    )
    assert sum(i == a or a == b for _, i, a, b in actual) < 20


def test_source_without_weight_is_not_sampled(spark):
    docs_df = documents(spark, [(1, "a b c d", "kept"), (2, "e f g h", "left out")])
    weights_df = make_df(
        spark, [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    usage_df = mixing.plan_mix(docs_df, weights_df).usage()
    assert to_multiset(usage_df.select("source", "taken")) == to_multiset(
        [("kept", 8), ("left out", 0)]
    )


def test_handles_empty_input(spark):
    assert make_mix_plan(documents(spark, [])).usage().isEmpty()
