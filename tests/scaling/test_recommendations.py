"""Tests that recommendations do not depend on how purchases and rankings are chunked into rows."""

import random
from datetime import date

from smeltery.models import recommendations
from tests.scaling.support import get_physical_plan
from tests.support import to_multiset, make_df


def test_in_row_ranking_matches_window_ranking(spark, monkeypatch):
    rng = random.Random(4)
    lines = [
        (customer, f"P{product}", date(2024, 1, 1))
        for customer in range(60)
        for product in rng.sample(
            range(customer % 3 * 10, customer % 3 * 10 + 14), customer % 9
        )
    ]
    sales = make_df(
        spark, lines, "sls_cust_id long, sls_prd_key string, sls_order_dt date"
    )
    products = make_df(
        spark, [(f"P{n}", None) for n in range(34)], "prd_key string, prd_end_dt date"
    )

    in_row_result = recommendations.build_recommendations(
        sales, products, date(2025, 1, 1)
    )
    assert "Window" not in get_physical_plan(in_row_result)
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 3)
    window_result = to_multiset(
        recommendations.build_recommendations(sales, products, date(2025, 1, 1))
    )
    assert to_multiset(in_row_result) == window_result
    assert window_result.total() == 10 * len({customer for customer, *_ in lines})
