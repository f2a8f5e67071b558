"""Product revenue and margin reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    try_divide,
    when,
    year,
)

from smeltery.functions.amounts import default_if_null, line_amount, weighted_total
from smeltery.functions.text import normalize_key
from smeltery.operators.columns import filter_computed
from smeltery.operators.joins import count_matches, enrich, skew_join
from smeltery.operators.ordering import rank_with_running_total
from smeltery.operators.versions import join_as_of, keep_first, top_per_group
from smeltery.plans.cleansing import silver_products, silver_sales
from smeltery.plans.gold import Star
from smeltery.schemas import SALES
from smeltery.session import run_in_parallel
from smeltery.sources.scratch import materialize

DEFAULT_TOP_N = 10


def rank_products_by_revenue(star: Star) -> DataFrame:
    """Rank every product dimension row by revenue and add its cumulative revenue share.

    ``margin`` uses the current cost; :func:`compute_line_margins` uses the cost at the time of
    each sale.
    """
    dim_product, product_totals = run_in_parallel(
        star.spark,
        lambda: star.dim_product,
        lambda: materialize(_aggregate_sales_by_product_number(star)),
    )
    measures = ["buyer_count", "quantity", "sales_amount", "margin"]
    products = (
        skew_join(
            dim_product, product_totals, normalize_key("product_number"), "product"
        )
        .withColumn("margin", expr("costed_amount - costed_units * cost"))
        .select("product_key", "product_number", "category", *measures)
        .fillna(0, measures)
    )
    sort_order = [desc("sales_amount"), "product_key"]
    return rank_with_running_total(products, sort_order, "sales_amount").select(
        *products.columns,
        col("rank").alias("revenue_rank"),
        try_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def _aggregate_sales_by_product_number(star: Star) -> DataFrame:
    """Totals per folded product number. The ``costed_`` ones are of lines with amount and units.

    Sales are reduced to one row per product and buyer before they meet a dimension. A buyer then
    counts once for each of their rows in the customer dimension.
    """
    measures = {
        "quantity": col("sls_quantity"),
        "sales_amount": col("sls_sales"),
        "costed_units": when(isnotnull("sls_sales"), col("sls_quantity")),
        "costed_amount": when(isnotnull("sls_quantity"), col("sls_sales")),
    }
    sales = star.silver[SALES]
    purchases = sales.groupBy(
        normalize_key("sls_prd_key").alias("product"), "sls_cust_id"
    ).agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    match_counts = materialize(count_matches(star.customers, "customer_id"))
    return (
        enrich(
            purchases, match_counts, "sls_cust_id", "key", ["matches"], keys_like=sales
        )
        .withColumn("weight", default_if_null("matches", 1))
        .groupBy("product")
        .agg(
            F.sum("matches").alias("buyer_count"),
            *(weighted_total(name).alias(name) for name in measures),
        )
    )


def compute_top_products(star: Star, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``limit`` products by revenue for each country and order year."""
    group_keys = ["country", "order_year"]
    totals = (
        star.weighted_sales("country", "order_date", "product_key", "sales_amount")
        .transform(
            filter_computed, expr("order_date IS NOT NULL AND product_key IS NOT NULL")
        )
        .groupBy("country", year("order_date").alias("order_year"), "product_key")
        .agg(weighted_total("sales_amount").alias("sales_amount"))
    )
    sort_order = [desc("sales_amount"), "product_key"]
    top_products = top_per_group(totals, group_keys, sort_order, limit, "revenue_rank")
    return top_products.join(star.dim_product, "product_key").select(
        *group_keys,
        "revenue_rank",
        "product_key",
        "product_number",
        "product_name",
        "sales_amount",
    )


def compute_line_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each silver line to the product version as of its order date and compute the margin.

    If a product number has multiple histories, the latest start date takes precedence, then the
    highest ID and cost. Histories are contiguous and open-ended, so the most recently started
    version is always still valid.
    """
    valid_versions = products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    ).select(
        normalize_key("prd_key").alias("product"), "prd_id", "prd_start_dt", "prd_cost"
    )
    tiebreakers = [desc_nulls_last("prd_id"), desc("prd_cost")]
    deduped_versions = keep_first(
        valid_versions, ["product", "prd_start_dt"], tiebreakers
    )
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    joined = join_as_of(
        lines,
        deduped_versions,
        normalize_key("sls_prd_key"),
        "product",
        "sls_order_dt",
        "prd_start_dt",
    )
    return joined.withColumn(
        "margin", col("sls_sales") - line_amount("sls_quantity", "prd_cost")
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a dataset's products by revenue, with buyer count, margin and cumulative share."""
    return rank_products_by_revenue(Star.of_dataset(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return a dataset's top products by revenue for each country and year."""
    return compute_top_products(Star.of_dataset(spark, data_dir), limit)


def sales_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sales lines with cost and margin as of the order date."""
    return compute_line_margins(
        silver_sales(spark, data_dir), silver_products(spark, data_dir)
    )
