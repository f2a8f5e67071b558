"""Star schema without orphaned fact rows, for reporting tools whose inner joins would drop them.

A customer or product that has sales but no record gets an *inferred* member, which holds only its
natural key. Sales with a null natural key share the *unknown* member, whose key is 0. Inferred keys
count down from -1, so existing members keep their surrogate keys from the base star schema.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from smeltery.operators.columns import union_all
from smeltery.operators.joins import normalize_join_key
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.plans.gold import (
    DIMENSION_LINKS,
    CUSTOMER_LINK,
    PRODUCT_LINK,
    DimensionLink,
    Star,
    join_sales_to_dimensions,
)
from smeltery.plans.loading import PendingWrite, refresh_layer, write_with_metrics
from smeltery.schemas import SALES
from smeltery.session import run_in_parallel
from smeltery.sources.warehouse import Warehouse

UNKNOWN_KEY = 0


class CompleteStar(NamedTuple):
    """Two dimensions and a fact table with full referential integrity."""

    dim_product: DataFrame
    dim_customers: DataFrame
    fact_sales: DataFrame


def build_complete_star(star: Star) -> CompleteStar:
    """Extend ``star`` with inferred and unknown members, whose keys replace null foreign keys."""
    sales_df = star.silver[SALES]
    products_df, customers_df = run_in_parallel(
        star.spark,
        lambda: _with_inferred_members(star.dim_product, sales_df, PRODUCT_LINK),
        lambda: _with_inferred_members(star.dim_customers, sales_df, CUSTOMER_LINK),
    )
    surrogate_keys = [link.surrogate_key for link in DIMENSION_LINKS]
    fact_df = join_sales_to_dimensions(sales_df, products_df, customers_df).fillna(
        UNKNOWN_KEY, surrogate_keys
    )
    return CompleteStar(products_df, customers_df, fact_df)


def store_complete_star(warehouse: Warehouse, star: Star) -> None:
    """Overwrite ``gold.stored_dim_product``, ``stored_dim_customers`` and ``stored_fact_sales``.

    Unlike the gold views, these tables are materialized, so queries do not recompute them.
    """
    dfs = {
        f"stored_{name}": df for name, df in build_complete_star(star)._asdict().items()
    }
    tables = {
        name: warehouse.table("gold", name, df.schema) for name, df in dfs.items()
    }

    def write_table(name: str) -> PendingWrite:
        return write_with_metrics(tables[name], dfs[name], row_count=count("*"))

    refresh_layer("gold", tables, write_table)


def _with_inferred_members(
    dim_df: DataFrame, sales_df: DataFrame, link: DimensionLink
) -> DataFrame:
    natural_key = link.natural_key
    surrogate_key = link.surrogate_key
    sales_keys_df = sales_df.select(
        normalize_join_key(sales_df, link.sales_column), lit(False)
    )
    dim_keys_df = dim_df.select(normalize_join_key(dim_df, natural_key), lit(True))
    missing_keys_df = (
        sales_keys_df.union(dim_keys_df)
        .toDF(natural_key, "is_known")
        .dropna()
        .groupBy(natural_key)
        .agg(bool_or("is_known").alias("is_known"))
        .filter("NOT is_known")
        .select(natural_key)
    )
    inferred_df = assign_sequential_keys(
        missing_keys_df, [natural_key], surrogate_key
    ).withColumn(surrogate_key, -col(surrogate_key))
    unknown_df = sales_df.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(surrogate_key)
    return union_all([dim_df, inferred_df, unknown_df])


def fact_sales_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sales fact with every null key mapped to an inferred or unknown member."""
    return build_complete_star(Star.of_dataset(spark, data_dir)).fact_sales
