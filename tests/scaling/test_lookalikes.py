"""Tests that fuzzy matching finds the same pairs with either block search strategy."""

import random
from itertools import combinations

import pytest

from smeltery.operators import similarity
from tests.brute_force import edit_distance
from tests.scaling.support import capture_write_plans
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("is_crowded", [False, True])
def test_signature_join_is_used_only_for_large_blocks(spark, monkeypatch, is_crowded):
    if is_crowded:
        monkeypatch.setattr(similarity, "TINY_BLOCK", 100)
    rng = random.Random(2)
    rows = [(n, n < 60, "".join(rng.choices("abcé", k=n % 9))) for n in range(260)]
    expected = [
        (id_a, id_b, distance)
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(rows, 2)
        if block_a == block_b and (distance := edit_distance(text_a, text_b)) <= 2
    ]
    df = make_df(spark, rows + rows[:9], "id int, block boolean, text string")
    with capture_write_plans() as plans:
        actual = similarity.find_similar_pairs(df, "id", ["block"], "text", 2)
    assert to_multiset(actual) == to_multiset(expected)
    assert any("signature#" in plan for plan in plans) == is_crowded
