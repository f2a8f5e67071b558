"""Tests that each model beats a simple baseline on held-out data and has no target leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, expr, lit

from smeltery.models import recommendations
from smeltery.models.demand import forecast_category_demand, forecast_demand
from smeltery.models.late_shipment import predict_late_shipment
from smeltery.models.logistic import fit_logistic_regression
from smeltery.models.product_line import infer_product_line, predict_product_lines
from smeltery.models.repeat_purchase import predict_repeat_purchase
from smeltery.models.segments import MEASURES, customer_segments, assign_segments
from smeltery.plans.cleansing import read_silver
from smeltery.plans.gold import Star, dim_product
from smeltery.schemas import BRONZE, SALES
from tests.support import (
    to_multiset,
    read_dataset_rows,
    query_expected,
    make_df,
    query_dataset,
    collect_rows,
    write_dataset,
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def compute_mse(predictions, labels: pd.Series) -> float:
    return ((labels - predictions) ** 2).mean()


def test_late_shipments(spark, data_dir, medium):
    holdout_sql = """
        SELECT order_number, product_key, customer_key, order_date, due_date,
          ship_date > due_date AS is_late
        FROM fact_sales WHERE is_late IS NOT NULL AND order_date >= '2025-01-01'"""
    result = predict_late_shipment(spark, data_dir).toArrow()
    assert to_multiset(result.drop(["probability"])) == to_multiset(
        query_dataset(data_dir, holdout_sql, "fact_sales")
    )
    predictions = result.to_pandas(date_as_object=False)
    assert predictions.probability.between(0, 1).all()
    if data_dir == medium:
        labels = predictions.is_late
        baseline_scores = predictions.order_date - predictions.due_date
        assert area_under_curve(predictions.probability, labels) > area_under_curve(
            baseline_scores, labels
        )
        assert compute_mse(predictions.probability, labels) < compute_mse(
            labels.mean(), labels
        )


def test_repeat_purchases(spark, data_dir, medium):
    buyers_sql = """
        SELECT sls_cust_id AS customer_id,
          bool_or(sls_order_dt - DATE '2025-07-01' BETWEEN 0 AND 179) AS bought,
          max(sls_order_dt) FILTER (sls_order_dt < '2025-07-01') AS latest
        FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY ALL HAVING latest IS NOT NULL"""
    expected = query_dataset(data_dir, buyers_sql, "silver_sales")
    result = predict_repeat_purchase(spark, data_dir).toArrow()
    assert to_multiset(result.drop(["probability"])) == to_multiset(
        expected.drop(["latest"])
    )
    predictions = result.to_pandas().merge(expected.to_pandas(date_as_object=False))
    assert predictions.probability.between(0, 1).all()
    if data_dir == medium:
        labels = predictions.bought
        assert area_under_curve(predictions.probability, labels) > area_under_curve(
            predictions.latest, labels
        )
        assert compute_mse(predictions.probability, labels) < compute_mse(
            labels.mean(), labels
        )


def test_demand_forecast(spark, data_dir, medium):
    monthly_sales_sql = """
        SELECT upper(rtrim(category_id, ' ')), date_trunc('month', order_date)::DATE,
          coalesce(sum(quantity), 0)::BIGINT
        FROM star_lines WHERE category_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    monthly_sales = collect_rows(
        query_dataset(data_dir, monthly_sales_sql, "star_lines")
    )
    demand = Counter(
        {
            (category, period.year, period.month): units
            for category, period, units in monthly_sales
        }
    )
    known_categories = {category for category, *month in demand if month < [2025, 7]}
    rows = collect_rows(forecast_category_demand(spark, data_dir))
    assert to_multiset(
        (category, month.month, actual) for category, month, actual, _ in rows
    ) == to_multiset(
        (category, month, demand[category, 2025, month])
        for category in known_categories
        for month in range(7, 13)
    )
    assert all(0 <= forecast < float("inf") for *_, forecast in rows)
    if data_dir == medium:
        error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
        baseline_error = sum(
            abs(actual - demand[category, 2024, period.month])
            for category, period, actual, _ in rows
        )
        assert error < 0.9 * baseline_error


@pytest.mark.parametrize("months", [3, 13, 18, 24, 54])
def test_forecast_beats_seasonal_naive_baseline_for_any_history_length(
    spark, large, months
):
    silver = read_silver(spark, large)
    cutoff = date(2025, 7, 1)
    recent_sales = silver[SALES].where(
        col("sls_order_dt") >= add_months(lit(cutoff), -months)
    )
    rows = collect_rows(forecast_demand(Star(silver | {SALES: recent_sales}), cutoff))
    prior_year_sql = f"""
        SELECT upper(rtrim(category_id, ' ')), month(order_date), coalesce(sum(quantity), 0)::BIGINT
        FROM star_lines
        WHERE year(order_date) = 2024 AND order_date >= DATE '{cutoff}' - INTERVAL {months} MONTH
        GROUP BY ALL"""
    baseline = Counter(
        {
            row[:2]: row[2]
            for row in collect_rows(query_dataset(large, prior_year_sql, "star_lines"))
        }
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.9 * sum(
        abs(actual - baseline[category, period.month])
        for category, period, actual, _ in rows
    )


def test_forecast_includes_category_first_sold_just_before_mid_month_cutoff(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        crm_prd_info=[(n, f"C{n}-XX-P{n}", None, 1, None, None, None) for n in (1, 2)],
        crm_sales_details=[
            ("SO", f"P{n}", 1, 20250700 + 10 * n, 0, 0, 3, 3, 1) for n in (1, 2)
        ],
    )
    rows = sorted(
        collect_rows(forecast_category_demand(spark, data_dir, date(2025, 7, 15)))
    )
    assert len(rows) == 6 and rows[0] == ("C1_XX", date(2025, 7, 1), 3, 0.0)


def test_logistic_regression_fits_each_categorical_level_separately(spark):
    train_df = spark.range(2000).selectExpr(
        "0D AS flat", "60 + id % 40 AS terms", "id % 2 = 0 AS late"
    )
    scored_df = train_df.select(
        "late", fit_logistic_regression(train_df, "late", ["flat"], ["terms"]) > 0.5
    )
    assert to_multiset(scored_df) == {(True, True): 1000, (False, False): 1000}


def test_recommendations_learn_preferences_from_purchases_years_apart(spark, tmp_path):
    # Two synthetic preference groups. Each customer bought all but one of the group's 300 products.
    data_dir = write_dataset(
        tmp_path,
        crm_prd_info=[
            (n, f"AB-CD-P{n}", None, 1, None, None, None) for n in range(600)
        ],
        crm_sales_details=[
            ("SO", f"P{n}", customer, 20000101 + n % 25 * 10_000, 0, 0, 1, 1, 1)
            for customer in range(20)
            for n in range(customer % 2, 600, 2)
            if n != 580 + customer
        ],
    )
    top_ranked_df = recommendations.recommend_products(spark, data_dir).where(
        "rec_rank = 1"
    )
    assert to_multiset(top_ranked_df) == to_multiset(
        (customer, 1, f"P{580 + customer}") for customer in range(20)
    )


def test_recommendations(spark, data_dir, medium, monkeypatch):
    if data_dir != medium:
        monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 2)
    purchases_sql = """
        SELECT sls_cust_id, upper(rtrim(sls_prd_key, ' ')) AS product,
          min(sls_order_dt) < '2025-07-01'
        FROM silver_sales
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
          AND product IN (SELECT upper(rtrim(prd_key, ' ')) FROM current_versions)
        GROUP BY ALL"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_customer = defaultdict(dict)
    purchases = query_dataset(
        data_dir, purchases_sql, "silver_sales", "current_versions"
    )
    for customer, product, is_before_cutoff in collect_rows(purchases):
        (train_items if is_before_cutoff else holdout_items)[customer].add(product)
    for customer, rank, product in collect_rows(
        recommendations.recommend_products(spark, data_dir)
    ):
        recs_by_customer[customer][rank] = product

    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    assert recs_by_customer.keys() <= train_items.keys()
    for customer, products in train_items.items():
        candidates = [
            product for product in popular_products if product not in products
        ]
        recommended = set(recs_by_customer[customer].values())
        assert sorted(recs_by_customer[customer]) == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == min(10, len(candidates)) and recommended <= set(
            candidates
        )
        hits += not holdout_items[customer].isdisjoint(recommended)
        baseline_hits += not holdout_items[customer].isdisjoint(candidates[:10])
    if data_dir == medium:
        assert hits > 1.1 * baseline_hits


def test_segments(spark, data_dir, medium):
    result = customer_segments(spark, data_dir).toArrow()
    rfm_columns = ["customer_id", *MEASURES]
    assert to_multiset(result.select(rfm_columns)) == to_multiset(
        query_expected(data_dir, "rfm_scores").select(rfm_columns)
    )
    customers = result.to_pandas()
    assert set(customers.segment) == set(range(min(5, len(customers))))
    if data_dir == medium:
        log_features = np.log1p(customers[MEASURES].clip(lower=0))
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = points.groupby(customers.segment).mean().to_numpy()
        distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == customers.segment).mean() > 0.95
        assert (
            distances[customers.index, customers.segment].sum()
            < 0.5 * (points**2).to_numpy().sum()
        )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_skewed_features_leave_no_empty_segments(spark, kinds):
    amounts = [10] * 500 + [10 + offset for offset in range(kinds)]
    schema = "recency_days int, order_count long, sales_amount long"
    segmented_df = assign_segments(
        make_df(spark, [(3, 1, amount) for amount in amounts], schema), 5
    )
    assignments = collect_rows(
        segmented_df.select("sales_amount", "segment").distinct()
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


def test_product_lines(spark, data_dir, medium):
    products = query_expected(data_dir, "dim_product").to_pandas()
    needs_prediction = (products.product_line == "N/A") | (
        products.product_key % 5 == 0
    )
    train_df = products[~needs_prediction]
    result = infer_product_line(spark, data_dir).toPandas()
    assert sorted(result.product_key) == sorted(products.product_key[needs_prediction])
    assert set(result.predicted_line) <= (set(train_df.product_line) or {None})
    if data_dir == medium:
        brand = products.product_name.str.split(" ").str[0].str.upper()
        mode_by_brand = train_df.product_line.groupby(brand).agg(
            lambda labels: labels.mode().min()
        )
        holdout_df = products.assign(guess=brand.map(mode_by_brand)).merge(result)
        holdout_df = holdout_df[holdout_df.product_line != "N/A"]
        baseline_accuracy = (holdout_df.guess == holdout_df.product_line).mean()
        assert (
            holdout_df.predicted_line == holdout_df.product_line
        ).mean() > baseline_accuracy - 0.05


def test_holdout_labels_do_not_leak_into_product_line_predictions(spark, small):
    products = dim_product(spark, small)
    masked_label = expr("if(product_key % 5 = 0, 'X', product_line)")
    masked_df = products.withColumn("product_line", masked_label)
    expected_df, actual_df = (
        predict_product_lines(df).drop("product_line") for df in (products, masked_df)
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


@pytest.mark.parametrize(
    "query, outcome, cutoff, changes",
    [
        (predict_late_shipment, "is_late", 20250101, {"sls_ship_dt": 20300101}),
        (predict_repeat_purchase, "bought", 20250701, {"sls_order_dt": 20300101}),
        (forecast_category_demand, "actual", 20250701, {"sls_quantity": 999}),
        (
            recommendations.recommend_products,
            "",
            20250701,
            {"sls_prd_key": "P-00000100"},
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small, tmp_path, query, outcome, cutoff, changes
):
    def perturb_future_row(row: tuple) -> tuple:
        values = dict(zip(BRONZE[SALES].names, row))
        order_date = values["sls_order_dt"] or 0
        ship_date = values["sls_ship_dt"] or 0
        is_future = (
            cutoff <= order_date <= ship_date < 20270101 and ship_date % 100 <= 28
        )
        return tuple((values | changes).values()) if is_future else row

    tables = {name: read_dataset_rows(small, name) for name in BRONZE}
    perturbed_dir = write_dataset(
        tmp_path, **tables | {SALES: list(map(perturb_future_row, tables[SALES]))}
    )
    assert read_dataset_rows(perturbed_dir, SALES) != tables[SALES]
    expected_df, actual_df = (
        query(spark, data_dir).drop(outcome) for data_dir in (small, perturbed_dir)
    )
    pd.testing.assert_frame_equal(
        expected_df.sort(expected_df.columns).toPandas(),
        actual_df.sort(actual_df.columns).toPandas(),
        rtol=1e-9,
    )
