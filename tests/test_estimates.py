"""Tests that compare profiles, sketches and samples with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

import pytest

from smeltery.quality.profiling import (
    approx_hot_keys,
    approx_key_overlap,
    profile_columns,
)
from smeltery.quality.sales_review import audit_sample, sample_for_review
from smeltery.reports.estimates import approx_buyers, approx_order_value_quantiles
from smeltery.schemas import BRONZE, SALES, TEXT
from smeltery.sources.dataset import read_table
from tests.brute_force import normalize_key
from tests.support import (
    to_multiset,
    read_dataset_rows,
    query_expected,
    query_dataset,
    collect_rows,
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_profile_is_exact(spark, data_dir):
    expected = []
    for table, schema in BRONZE.items():
        rows = read_dataset_rows(data_dir, table)
        for index, column in enumerate(schema):
            values = [row[index] for row in rows if row[index] is not None]
            text_stats = None, None, None
            if column.dataType == TEXT:
                blanks, lengths = sum(not v.strip(" ") for v in values), list(
                    map(len, values)
                )
                text_stats = (
                    blanks,
                    sum(length > 50 for length in lengths),
                    max(lengths, default=0),
                )
            counts = len(rows), len(rows) - len(values), len(set(values))
            expected.append((table, column.name, *counts, *text_stats))
    assert to_multiset(profile_columns(spark, data_dir)) == to_multiset(expected)


def test_approx_buyer_and_order_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
        FROM (SELECT *, unnest([day[:7], day[:4], 'all']) AS period
              FROM (SELECT *, sls_order_dt::VARCHAR AS day FROM silver_sales) WHERE day IS NOT NULL)
        GROUP BY period"""
    exact_rows = sorted(
        collect_rows(query_dataset(data_dir, exact_sql, "silver_sales"))
    )
    for actual, expected in zip(
        sorted(collect_rows(approx_buyers(spark, data_dir))), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_order_value_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        SELECT year, list(value::BIGINT ORDER BY value)
        FROM (SELECT year(min(sls_order_dt)) AS year, coalesce(sum(sls_sales), 0) AS value
              FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
        WHERE year IS NOT NULL GROUP BY year"""
    values_by_year = dict(
        collect_rows(query_dataset(data_dir, exact_sql, "silver_sales"))
    )
    actual = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (y, p) for y in values_by_year for p in (25, 50, 75, 90, 99)
    )
    for year, percentile, count, value in actual:
        values = values_by_year[year]
        assert count == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (percentile + 0.5) * count
        assert 100 * bisect_right(values, value) >= (percentile - 0.5) * count


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    lines = read_dataset_rows(data_dir, SALES)
    exact = Counter(
        ("sls_cust_id", str(line[2])) for line in lines if line[2] is not None
    )
    exact += Counter(
        ("sls_prd_key", normalize_key(line[1])) for line in lines if line[1] is not None
    )
    estimates = {
        row[:2]: row[2] for row in collect_rows(approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= len(lines) / 100
    } <= estimates.keys()
    for key, count in estimates.items():
        assert exact[key] >= len(lines) / 200
        assert abs(count - exact[key]) <= ceil(len(lines) / 1000)


def test_key_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    def get_keys(query_name: str, column: str) -> set:
        return set(
            map(normalize_key, query_expected(data_dir, query_name)[column].to_pylist())
        ) - {None}

    customer_keys = get_keys("silver_customers", "cst_key")
    join_keys = {
        "demographics": (customer_keys, get_keys("silver_demographics", "cid")),
        "locations": (customer_keys, get_keys("silver_locations", "cid")),
        "categories": (
            get_keys("current_versions", "cat_id"),
            get_keys("silver_categories", "id"),
        ),
        "products": (
            get_keys("silver_sales", "sls_prd_key"),
            get_keys("current_versions", "prd_key"),
        ),
        "customers": (
            get_keys("silver_sales", "sls_cust_id"),
            get_keys("silver_customers", "cst_id"),
        ),
    }
    actual = collect_rows(approx_key_overlap(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(join_keys)
    for name, *estimates in actual:
        left, right = join_keys[name]
        exact = [len(left), len(right), len(left & right)]
        assert estimates == pytest.approx(exact, abs=0.05 * len(left | right))


def test_audit_sample_draws_expected_count_per_stratum(spark, data_dir):
    strata_sql = """
        SELECT date_trunc('month', sls_order_dt)::DATE,
          (sls_sales, sls_price) IS DISTINCT FROM (raw.sls_sales, raw.sls_price),
          raw.* EXCLUDE (batch_no, expected)
        FROM sales_beside_raw WHERE batch_no IS NULL"""
    lines = collect_rows(query_dataset(data_dir, strata_sql, "sales_beside_raw"))
    sizes = Counter(line[:2] for line in lines)
    sample = collect_rows(audit_sample(spark, data_dir))
    draws_by_stratum = defaultdict(list)
    for row in sample:
        draws_by_stratum[row[:2]].append(row[2:4])
    assert {stratum: sorted(draws) for stratum, draws in draws_by_stratum.items()} == {
        stratum: [(index + 1, size) for index in range(min(size, 25))]
        for stratum, size in sizes.items()
    }
    assert to_multiset(row[:2] + row[4:] for row in sample) <= to_multiset(lines)


def test_sample_depends_on_seed_but_not_row_order(spark, small):
    sales = read_table(spark, small, SALES)
    sample = to_multiset(sample_for_review(sales, size=5, seed=1))
    assert (
        to_multiset(sample_for_review(sales.repartition(5), size=5, seed=1)) == sample
    )
    assert to_multiset(sample_for_review(sales, size=5, seed=2)) != sample
