"""Tests that the partition count scales with the number of product pairs."""

import re
from itertools import combinations

from smeltery.operators import inspection, joins
from smeltery.reports.baskets import find_product_pairs
from tests.scaling.support import capture_write_plans
from tests.support import to_multiset, make_df


def test_partitions_scale_with_pair_count_and_hot_pair_total_is_correct(
    spark, monkeypatch
):
    monkeypatch.setattr(inspection, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    orders = ["ABCDEFG"] * 5 + ["AB"] * 30 + ["XY"] * 4
    lines = [
        (f"SO{n}", product) for n, products in enumerate(orders) for product in products
    ]
    with capture_write_plans() as plans:
        pairs = find_product_pairs(
            make_df(spark, lines, "sls_ord_num string, sls_prd_key string")
        )
    assert to_multiset(
        pairs.select("product_a", "product_b", "pair_orders")
    ) == to_multiset(
        (a, b, 35 if a + b == "AB" else 5) for a, b in combinations("ABCDEFG", 2)
    )
    num_partitions = inspection.estimate_num_partitions(spark, 5 * 21 + 30 + 4)
    _, before_shuffle = re.split(
        rf"hashpartitioning\(items\S+ slice\S+ {num_partitions}\)", plans[-1]
    )
    assert "Aggregate" not in before_shuffle
