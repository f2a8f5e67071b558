"""Test operators against brute-force results on the code paths for large and skewed tables."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import datediff, desc, expr, spark_partition_id

from smeltery.operators import itemsets, quantiles, similarity, versions
from smeltery.operators.components import connected_components
from smeltery.operators.joins import compute_salt, skew_join
from smeltery.operators.ordering import assign_sequential_keys, rank_with_running_total
from smeltery.operators.sampling import stratified_sample
from smeltery.operators.similarity import find_similar_pairs
from smeltery.plans.cleansing import cleanse_products
from smeltery.plans.gold import join_sales_to_dimensions, fact_sales
from smeltery.schemas import PRODUCTS
from smeltery.sources.dataset import read_table
from smeltery.sources.scratch import materialize
from tests.brute_force import find_connected_components, edit_distance
from tests.support import (
    assert_matches,
    to_multiset,
    query_expected,
    make_df,
    collect_rows,
    override_spark_conf,
)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def largest_task_share(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, at_scale, how, nulls_match):
    left_keys = (
        ["hot left"] * 30
        + [None] * 9
        + ["hot right"] * 2
        + ["hot alone"] * 9
        + ["a", "b"]
    )
    right_keys = ["hot right"] * 30 + [None] * 2 + ["hot left"] * 3 + ["a", "c"]
    left = make_df(spark, enumerate(left_keys), "n int, key string")
    right = make_df(spark, enumerate(right_keys), "m int, other string")
    condition = expr("key <=> other" if nulls_match else "key = other")
    actual = skew_join(left, right, "key", "other", how, nulls_match=nulls_match)
    assert to_multiset(actual) == to_multiset(
        left.join(right, condition, how).drop("other")
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_distributes_hot_key_across_tasks(spark, at_scale, hot_side):
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    uniform_df = spark.range(6400).toDF("key")
    sides = (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    assert largest_task_share(skew_join(*sides, "key", "key")) < 0.25


def test_skew_join_distributes_duplicates_from_single_partition(spark, at_scale):
    duplicates = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "id div 300000 AS key"
    )
    assert largest_task_share(skew_join(duplicates, spark.range(9), "key", "id")) < 0.25


def test_duplicate_sales_stay_distributed_after_broadcast_join(spark, at_scale):
    sale_exprs = "'P1' AS sls_prd_key", "7L AS sls_cust_id"
    sales = materialize(
        spark.range(0, 300_000, numPartitions=1).selectExpr(*sale_exprs)
    )
    products = spark.range(3).selectExpr(
        "id AS product_key", "'P' || id AS product_number"
    )
    customers = spark.range(9000).selectExpr("id AS customer_key", "id AS customer_id")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = join_sales_to_dimensions(
            sales, products, customers, ["product_key", "customer_key"]
        )
        assert largest_task_share(joined) < 0.25


def test_salt_is_independent_of_shuffle_row_order(spark, at_scale):
    shuffled = spark.range(100_000).repartition(3, "id")
    salts = shuffled.select(spark_partition_id(), compute_salt(shuffled))
    assert len(set(collect_rows(salts))) == 3


def test_fact_sales_matches_expected_without_broadcast(spark, at_scale, awkward):
    assert_matches(fact_sales(spark, awkward), query_expected(awkward, "fact_sales"))


def test_sequential_keys_are_dense_and_ordered_across_partitions(
    spark, at_scale, chance
):
    values = [chance.randrange(-500, 500) for _ in range(600)] + [7] * 400
    chance.shuffle(values)
    df = make_df(spark, [(None,), *zip(values)], "value int")
    actual = sorted(collect_rows(assign_sequential_keys(df, ["value"], "key")))
    assert actual == list(enumerate([None, *sorted(values)], start=1))


def test_running_totals_accumulate_across_partitions(spark, at_scale, chance):
    amounts = [chance.randrange(-50, 1000) for _ in range(300)]
    df = make_df(spark, zip(amounts), "amount long")
    ranked = rank_with_running_total(df, [desc("amount")], "amount")
    amounts_desc = sorted(amounts, reverse=True)
    expected = zip(
        amounts_desc, range(1, 301), accumulate(amounts_desc), [sum(amounts)] * 300
    )
    assert to_multiset(ranked) == to_multiset(expected)


def test_validity_intervals_are_independent_of_partitioning(spark, at_scale, awkward):
    repartitioned = read_table(spark, awkward, PRODUCTS).repartition(7)
    assert_matches(
        cleanse_products(repartitioned), query_expected(awkward, "silver_products")
    )


def test_derive_validity_distributes_hot_key_across_tasks(spark, at_scale):
    history = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id",
        "string(id div 100000) AS key",
        "date_from_unix_date(int(id % 50)) AS start",
    )
    intervals = versions.derive_validity(
        materialize(history), ["key"], "start", "end", ["id"]
    )
    rows = collect_rows(
        intervals.select(spark_partition_id(), "id", datediff("end", "start"))
    )
    nonempty_durations = {
        version_id: days for _, version_id, days in rows if days != -1
    }
    assert nonempty_durations == dict.fromkeys(range(99_950, 99_999), 0) | {
        99_999: None
    }
    assert max(Counter(partition_id for partition_id, *_ in rows).values()) < 25_000


def test_as_of_join_finds_versions_in_long_histories(
    spark, at_scale, chance, monkeypatch
):
    monkeypatch.setattr(versions, "VERSIONS_PER_ERA", 4)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(60)]
    starts = {"long": chance.sample(days[5:], 23), "short": [days[30]], None: [days[0]]}
    history = [
        (key, start) for key, key_starts in starts.items() for start in key_starts
    ]
    lookups = [
        (key, day)
        for key in ("long", "short", "unknown", None)
        for day in [*days, None]
    ]

    def get_effective_start(key, day):
        candidates = [
            start for start in starts.get(key, []) if key and day and start <= day
        ]
        return max(candidates, default=None)

    joined = versions.join_as_of(
        make_df(spark, lookups, "key string, day date"),
        make_df(spark, history, "of string, start date"),
        *("key", "of", "day", "start"),
    )
    assert to_multiset(joined) == to_multiset(
        (*lookup, get_effective_start(*lookup)) for lookup in lookups
    )


def test_medians_are_exact_across_buckets(spark, chance, monkeypatch):
    monkeypatch.setattr(quantiles, "BAND_BITS", 3)
    groups = {
        key: [chance.randrange(-100, 100) for _ in range(size)]
        for key, size in [("one", 1), ("two", 2), ("many", 501), (None, 40)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual = quantiles.compute_medians(
        make_df(spark, rows, "key string, value long"), ["key"], "value", "mid"
    )
    assert dict(collect_rows(actual)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("ordinary_lines", [100, 9, 4])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, chance, monkeypatch, ordinary_lines
):
    monkeypatch.setattr(itemsets, "ORDINARY_LINES", ordinary_lines)
    baskets = [chance.choices("abcdefg", k=chance.randint(1, 4)) for _ in range(40)]
    baskets += ["abcdefgwxyz", "abwxyz", "cwxyzz", "dewxy"]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    levels = itemsets.Baskets(
        make_df(spark, rows, "basket int, item string")
    ).frequent_sets(3)
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(set(items)), size)
    )
    actual = [
        (tuple(items), count)
        for level in levels
        for items, count in collect_rows(level)
    ]
    assert sorted(actual) == sorted(
        entry for entry in support_counts.items() if entry[1] >= 3
    )


def test_oversized_basket_is_counted_without_enumerating_pairs(spark):
    large_basket = spark.range(50_000).selectExpr("-1 AS basket", "string(id) AS item")
    small_baskets = spark.range(4).selectExpr(
        "id AS basket", "explode(array('1', '2')) AS item"
    )
    _, pairs = itemsets.Baskets(large_basket.union(small_baskets)).frequent_sets(
        5, max_size=2
    )
    assert collect_rows(pairs) == [(["1", "2"], 5)]


def test_connected_components_handles_chain_star_and_random_graphs(spark, chance):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, leaf) for leaf in range(900, 1100)]
    random_edges = [
        (chance.randrange(2000, 2400), chance.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [(a, b) for a, b in chain_edges + star_edges + random_edges if a != b]
    actual = connected_components(
        make_df(spark, edges * 2 + [(5000, 5000)], "a int, b int")
    )
    expected = [
        (node, min(component), len(component))
        for node, component in find_connected_components(edges).items()
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("tiny_block", [1, 50])
@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_finds_all_pairs_within_edit_distance(
    spark, chance, monkeypatch, max_edits, tiny_block
):
    monkeypatch.setattr(similarity, "TINY_BLOCK", tiny_block)

    def add_typos(text: str) -> str:
        for _ in range(chance.randint(0, 2)):
            pos = chance.randint(0, len(text))
            text = (
                text[:pos]
                + chance.choice(["", "é", "🚲"])
                + text[pos + chance.randint(0, 1) :]
            )
        return text

    words = [
        "".join(chance.choices("abcdé", k=size))
        for size in (0, 1, 2, 3, 5, 8, 13, 14, 40)
    ]
    rows = [(n // 2, n % 7 == 0, add_typos(chance.choice(words))) for n in range(240)]
    expected = {}
    for (a, block, text), (b, other_block, other_text) in combinations(rows, 2):
        if (
            a != b
            and block == other_block
            and (edits := edit_distance(text, other_text)) <= max_edits
        ):
            expected[a, b] = min(edits, expected.get((a, b), edits))
    df = make_df(spark, [*rows, (999, None, "a")], "id int, block boolean, text string")
    actual = find_similar_pairs(df, "id", ["block"], "text", max_edits)
    assert to_multiset(actual) == to_multiset(
        (*pair, edits) for pair, edits in expected.items()
    )


def test_stratified_sample_selects_duplicate_rows_independently(spark):
    df = spark.range(60_000).selectExpr(
        "id div 60 AS stratum", "greatest(id % 60, 19) AS value"
    )
    sample = collect_rows(
        stratified_sample(df, ["stratum"], size=6, seed=3).select("stratum", "value")
    )
    value_counts = Counter(value for _, value in sample)
    assert value_counts.total() == 6000
    assert 1850 < value_counts.pop(19) < 2150
    assert len(value_counts) == 40 and all(
        60 < count < 140 for count in value_counts.values()
    )
    duplicates_per_stratum = Counter(
        stratum for stratum, value in sample if value == 19
    )
    assert statistics.mode(duplicates_per_stratum.values()) == 2
