"""Publish the star schema as three SQL views over the silver tables.

The gold layer is not materialized, so it needs no refresh after a load and cannot go stale.
The views implement the logic of :mod:`smeltery.plans.gold` in plain SQL that does not depend on
this library.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from smeltery.functions.text import UNKNOWN
from smeltery.operators import joins
from smeltery.plans.gold import (
    CUSTOMER_COLUMNS,
    CUSTOMER_ORDER,
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ORDER,
    CUSTOMER_LINK,
    DimensionLink,
    Star,
)
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.session import map_concurrently
from smeltery.sources.warehouse import Warehouse

GOLD_VIEWS = ("dim_customers", "dim_product", "fact_sales")

# Range buckets over each dimension's sort order, from coarsest to finest. They must preserve that
# order: a row that sorts later never falls in an earlier bucket.
_CUSTOMER_BUCKET_EXPRS = [f"shiftright(customer_id, {bits})" for bits in (48, 32, 16)]
_PRODUCT_BUCKET_EXPRS = [
    "lpad(unix_date(start_date) + 2147483648, 10, '0')",
    *(f"left(upper(rtrim(product_number)), {length})" for length in (4, 7)),
]

# A key outside the 100 most frequent can account for at most about 1% of a dimension.
_MAX_HOT_KEYS = 100


def publish_star(warehouse: Warehouse) -> None:
    """Create or replace ``dim_customers``, ``dim_product`` and ``fact_sales`` in ``gold``."""
    spark = warehouse.spark
    tables = warehouse.layer_tables("silver")
    sql_names = map_concurrently(
        spark, lambda table: warehouse.sql_name("silver", table), tables
    )
    silver = dict(zip(tables, sql_names))
    gender_sql = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"
    customers_sql = f"""
        SELECT {_select_list_sql(CUSTOMER_COLUMNS | {"gender": gender_sql})}
        FROM {silver[CUSTOMERS]}
        LEFT JOIN {silver[DEMOGRAPHICS]} born ON {_normalize_key_sql("cst_key")} = {_normalize_key_sql("born.cid")}
        LEFT JOIN {silver[LOCATIONS]} living ON {_normalize_key_sql("cst_key")} = {_normalize_key_sql("living.cid")}"""
    products_sql = f"""
        SELECT {_select_list_sql(PRODUCT_COLUMNS)}
        FROM {silver[PRODUCTS]}
        LEFT JOIN {silver[CATEGORIES]} ON {_normalize_key_sql("cat_id")} = {_normalize_key_sql("id")}
        WHERE prd_end_dt IS NULL"""
    dim_customers_sql = _row_number_sql(
        "customers", "customer_key", CUSTOMER_ORDER, _CUSTOMER_BUCKET_EXPRS
    )
    dim_product_sql = _row_number_sql(
        "products", "product_key", PRODUCT_ORDER, _PRODUCT_BUCKET_EXPRS
    )
    product_link = DimensionLink(
        _normalize_key_sql("sls_prd_key"),
        _normalize_key_sql("product_number"),
        "product_key",
    )
    sales_sql = _key_lookup_sql(
        f"SELECT * FROM {silver[SALES]}", product_link, dim_product_sql, "products"
    )
    sales_sql = _key_lookup_sql(
        sales_sql, CUSTOMER_LINK, dim_customers_sql, "customers"
    )
    # Each view references a silver table only once, so a query reads a single version of it.
    queries = [
        f"WITH customers AS ({customers_sql}) SELECT * FROM ({dim_customers_sql})",
        f"WITH products AS ({products_sql}) SELECT * FROM ({dim_product_sql})",
        f"""WITH customers AS ({customers_sql}), products AS ({products_sql})
            SELECT {_select_list_sql(FACT_COLUMNS)} FROM ({sales_sql})""",
    ]
    statements = [
        f"CREATE OR REPLACE VIEW {warehouse.sql_name('gold', name)} AS {query}"
        for name, query in zip(GOLD_VIEWS, queries)
    ]
    map_concurrently(spark, spark.sql, statements)


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current contents of a published gold view."""
    return warehouse.spark.table(warehouse.sql_name("gold", name))


def read_star_snapshot(warehouse: Warehouse) -> Star:
    """Return the star schema over a snapshot of the silver layer. Later loads do not affect it."""
    return Star(warehouse.read_layer("silver"))


def _row_number_sql(
    relation: str, key: str, order_by: Sequence[str], bucket_exprs: Sequence[str]
) -> str:
    """Build SQL that assigns global row numbers without an unpartitioned window.

    A row's number is its position in its finest bucket, plus the sizes of the preceding sibling
    buckets at every level. Each window partition thus holds only one bucket's direct children.
    """
    return f"""
        WITH placed AS (SELECT *, array({", ".join(bucket_exprs)}) AS path FROM {relation}),
        levels AS (
            SELECT path, size, slice(path, 1, depth) AS section
            FROM (SELECT path, count(*) AS size FROM placed GROUP BY path)
            LATERAL VIEW explode(sequence(1, {len(bucket_exprs)})) AS depth),
        siblings AS (
            SELECT section, sum(size) OVER (
                PARTITION BY slice(section, 1, array_size(section) - 1) ORDER BY section
            ) - size AS earlier
            FROM (SELECT section, sum(size) AS size FROM levels GROUP BY section)),
        offsets AS (
            SELECT path, sum(earlier) AS earlier
            FROM levels JOIN siblings USING (section) GROUP BY path)
        SELECT earlier + row_number() OVER (PARTITION BY path ORDER BY {", ".join(order_by)}) AS {key},
               * EXCEPT (path, earlier)
        FROM placed LEFT JOIN offsets USING (path)"""


def _key_lookup_sql(
    sales_sql: str, link: DimensionLink, dimension_sql: str, dimension_source: str
) -> str:
    """Build SQL that adds a dimension's surrogate key to sales lines.

    Adaptive query execution handles skew on the sales side, but not keys that are heavily
    duplicated in the dimension. Those keys are salted: their dimension rows are spread across salt
    buckets, and their sales lines are replicated to every bucket.
    """
    hot_keys_sql = f"""(
        SELECT collect_list(natural_key) FROM (
            SELECT {link.natural_key} AS natural_key, count(*) AS size FROM {dimension_source} GROUP BY 1
            HAVING size >= {joins.HOT_KEY_ROWS}
            ORDER BY size DESC, natural_key LIMIT {_MAX_HOT_KEYS}))"""
    return f"""
        SELECT * EXCEPT (natural_key, slice, is_hot)
        FROM (
            SELECT *, explode(if(is_hot, sequence(0L, {joins.NUM_SALT_BUCKETS - 1}), array(0L))) AS slice
            FROM (SELECT *, {link.sales_column} AS natural_key,
                         array_contains({hot_keys_sql}, {link.sales_column}) AS is_hot
                  FROM ({sales_sql})))
        LEFT JOIN (
            SELECT {link.surrogate_key}, {link.natural_key} AS natural_key,
                   if(array_contains({hot_keys_sql}, {link.natural_key}),
                      {link.surrogate_key} % {joins.NUM_SALT_BUCKETS}, 0) AS slice
            FROM ({dimension_sql})) USING (natural_key, slice)
        WHERE is_hot IS NOT TRUE OR {link.surrogate_key} IS NOT NULL"""


def _select_list_sql(column_exprs: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())


def _normalize_key_sql(column: str) -> str:
    return f"upper(rtrim({column}))"
