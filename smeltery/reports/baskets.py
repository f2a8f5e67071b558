"""Market basket analysis. Products are deduplicated per order, and all orders are included."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, size, try_divide

from smeltery.functions.text import normalize_key
from smeltery.operators.columns import union_all
from smeltery.operators.itemsets import Baskets
from smeltery.operators.joins import skew_join
from smeltery.schemas import SALES
from smeltery.sources.dataset import read_table

# Minimum support: all itemsets need MIN_ORDERS orders; bundles also need MIN_SHARE of all orders.
MIN_ORDERS = 5
MIN_SHARE = 0.0001


def _build_order_baskets(sales: DataFrame) -> Baskets:
    lines = sales.filter("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    return Baskets(
        lines.select("sls_ord_num", normalize_key("sls_prd_key")).toDF("basket", "item")
    )


def find_product_pairs(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    baskets = _build_order_baskets(sales)
    frequent_items, frequent_pairs = baskets.frequent_sets(min_orders, max_size=2)
    pair_stats = pair_counts = frequent_pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_orders"
    )
    for side in "ab":
        item_counts = frequent_items.selectExpr(
            "items[0] AS product", f"baskets AS orders_{side}"
        )
        join_key = f"product_{side}"
        pair_stats = skew_join(
            pair_stats, item_counts, join_key, "product", "inner", keys_like=pair_counts
        )
    lift = expr(
        f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b)"
    )
    return pair_stats.withColumn("lift", lift)


def find_product_bundles(
    sales: DataFrame, min_orders: int = MIN_ORDERS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_orders`` orders and ``min_share`` of all orders.
    """
    baskets = _build_order_baskets(sales)
    min_support_count = max(
        min_orders, math.ceil(Fraction(str(min_share)) * baskets.count)
    )
    _, *bundles = baskets.frequent_sets(min_support_count)
    return union_all(bundles).select(
        array_join("items", ",").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )


def product_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return a dataset's frequently co-purchased product pairs with their lift."""
    return find_product_pairs(read_table(spark, data_dir, SALES), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = MIN_ORDERS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return a dataset's frequent itemsets of two or more products."""
    return find_product_bundles(
        read_table(spark, data_dir, SALES), min_orders, min_share
    )
