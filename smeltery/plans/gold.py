"""Gold layer: the customer and product dimensions and the sales fact table.

Lookups never drop rows, and duplicate keys in a lookup table fan out the matching rows.
Surrogate keys are assigned sequentially to the final dimension rows, so they shift when silver
changes: a fact table is only valid with the dimensions it was built from.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from smeltery.functions.amounts import default_if_null
from smeltery.functions.text import coalesce_known
from smeltery.operators.columns import project
from smeltery.operators.joins import count_matches, enrich, enrich_many, pin_salt
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.operators.versions import filter_current_versions
from smeltery.plans.cleansing import read_silver
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.session import map_concurrently
from smeltery.sources.dataset import Layer
from smeltery.sources.scratch import materialize

# Each gold column's business name, mapped to its source column.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "gender": "gender",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

# Sort orders for assigning surrogate keys. Only identical rows can tie.
CUSTOMER_ORDER = ["customer_id", "country", "gender", "birthdate"]
PRODUCT_ORDER = [
    "start_date",
    "upper(rtrim(product_number))",
    *list(PRODUCT_COLUMNS)[:-1],
]


class DimensionLink(NamedTuple):
    """Join keys between sales and a dimension: ``sales_column`` references ``natural_key``."""

    sales_column: str
    natural_key: str
    surrogate_key: str


PRODUCT_LINK = DimensionLink("sls_prd_key", "product_number", "product_key")
CUSTOMER_LINK = DimensionLink("sls_cust_id", "customer_id", "customer_key")
DIMENSION_LINKS = (PRODUCT_LINK, CUSTOMER_LINK)


def join_customer_sources(
    customers_df: DataFrame, demographics_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Join silver customers to their ERP rows and derive ``gender``, preferring the CRM value."""
    lookups = [(demographics_df, ["bdate", "gen"]), (locations_df, ["cntry"])]
    joined_df = enrich_many(customers_df, lookups, "cst_key", "cid", row_id="cst_id")
    return joined_df.withColumn("gender", coalesce_known("cst_gndr", "gen"))


def build_customer_rows(
    customers_df: DataFrame, demographics_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Build the customer dimension rows, without surrogate keys."""
    return project(
        join_customer_sources(customers_df, demographics_df, locations_df),
        CUSTOMER_COLUMNS,
    )


def build_product_rows(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build the product dimension rows from current versions only, without surrogate keys."""
    current_df = filter_current_versions(products_df, "prd_end_dt")
    enriched_df = enrich(
        current_df, categories_df, "cat_id", "id", ["cat", "subcat", "maintenance"]
    )
    return project(enriched_df, PRODUCT_COLUMNS)


def join_sales_to_dimensions(
    sales_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    columns: Sequence[str] = tuple(FACT_COLUMNS),
    partitions: int | None = None,
) -> DataFrame:
    """Join silver sales to both dimensions and select the requested fact and dimension ``columns``.

    Lines join to the current product version regardless of date. Unmatched lookups yield nulls.
    """
    joined_df = pin_salt(sales_df)
    for link, dim_df in zip(DIMENSION_LINKS, (products_df, customers_df)):
        dim_cols = _get_requested_columns(dim_df, columns)
        join_keys = link.sales_column, link.natural_key
        joined_df = enrich(
            joined_df, dim_df, *join_keys, dim_cols, sales_df, partitions
        )
    return _select_fact_columns(joined_df, columns)


def _get_requested_columns(dim_df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in dim_df.columns if name in columns]


def _select_fact_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return project(df, {name: FACT_COLUMNS.get(name, name) for name in columns})


class Star:
    """Star schema over a silver layer. Each dimension's surrogate keys are assigned once, lazily.

    A dimension already built from the same silver rows can be passed in for reuse.
    """

    def __init__(
        self,
        silver: Layer,
        dim_customers: DataFrame | None = None,
        dim_product: DataFrame | None = None,
    ):
        self.silver = silver
        self.spark = silver[SALES].sparkSession
        if dim_customers is not None:
            self.dim_customers = dim_customers
            self.customers = dim_customers.drop("customer_key")
        if dim_product is not None:
            self.dim_product = dim_product
            self.products = dim_product.drop("product_key")

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Create the star schema for a dataset directory."""
        return cls(read_silver(spark, data_dir))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension without its surrogate key."""
        return build_customer_rows(
            *(self.silver[name] for name in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension without its surrogate key."""
        return build_product_rows(self.silver[PRODUCTS], self.silver[CATEGORIES])

    @cached_property
    def dim_customers(self) -> DataFrame:
        """The customer dimension."""
        return assign_sequential_keys(
            self.customers, list(map(expr, CUSTOMER_ORDER)), "customer_key"
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension."""
        return assign_sequential_keys(
            self.products, list(map(expr, PRODUCT_ORDER)), "product_key"
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact table."""
        return self.sales(*FACT_COLUMNS)

    def sales(self, *columns: str, partitions: int | None = None) -> DataFrame:
        """Return one row per fact row, with the requested fact and dimension ``columns``.

        This is equivalent to joining the fact back to its dimensions, with half as many joins.
        """
        return join_sales_to_dimensions(
            self.silver[SALES], *self.lookup_tables(columns), columns, partitions
        )

    def weighted_sales(self, *columns: str) -> DataFrame:
        """Like :meth:`sales`, for aggregation: each row represents ``weight`` identical fact rows.

        Dimension rows with the same values in ``columns`` are pre-aggregated to a count before the
        join. A dimension with no requested columns is reduced to its few duplicate keys, so
        joining it rarely shuffles sales.
        """

        def build_match_counts(link: DimensionLink) -> DataFrame:
            dim_df = self._dimension(link, columns)
            dim_cols = _get_requested_columns(dim_df, columns)
            counts_df = count_matches(dim_df, link.natural_key, dim_cols)
            return materialize(
                counts_df if dim_cols else counts_df.filter("matches > 1")
            )

        sales_df = self.silver[SALES]
        weighted_df = pin_salt(sales_df).withColumn("weight", lit(1))
        for link, lookup_df in zip(
            DIMENSION_LINKS,
            map_concurrently(self.spark, build_match_counts, DIMENSION_LINKS),
        ):
            lookup_cols = _get_requested_columns(lookup_df, [*columns, "matches"])
            weighted_df = (
                enrich(
                    weighted_df,
                    lookup_df,
                    link.sales_column,
                    "key",
                    lookup_cols,
                    keys_like=sales_df,
                )
                .withColumn("weight", col("weight") * default_if_null("matches", 1))
                .drop("matches")
            )
        return _select_fact_columns(weighted_df, [*columns, "weight"])

    def lookup_tables(self, columns: Sequence[str]) -> list[DataFrame]:
        """Return materialized product and customer lookups, pruned to join keys and ``columns``."""

        def build_lookup(link: DimensionLink) -> DataFrame:
            dim_df = self._dimension(link, columns)
            lookup_df = dim_df.select(
                _get_requested_columns(dim_df, [link.natural_key, *columns])
            )
            return (
                lookup_df if link.surrogate_key in columns else materialize(lookup_df)
            )

        return map_concurrently(self.spark, build_lookup, DIMENSION_LINKS)

    def _dimension(self, link: DimensionLink, columns: Sequence[str]) -> DataFrame:
        """Return a dimension, skipping the surrogate key sort unless that key is requested."""
        if link.surrogate_key in columns:
            return self.dim_product if link is PRODUCT_LINK else self.dim_customers
        return self.products if link is PRODUCT_LINK else self.customers


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers enriched with ERP country, gender and birth date, keyed in id order."""
    return Star.of_dataset(spark, data_dir).dim_customers


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products with their categories, numbered by start date and product number."""
    return Star.of_dataset(spark, data_dir).dim_product


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed order lines with their product and customer surrogate keys."""
    return Star.of_dataset(spark, data_dir).fact_sales
