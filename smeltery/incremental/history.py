"""Customer history: stable surrogate keys, SCD Type 2 versions and snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from smeltery.functions.amounts import default_if_null
from smeltery.incremental.merges import merge_customers
from smeltery.incremental.staging import iter_deliveries
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.operators.versions import join_as_of, keep_first
from smeltery.plans.cleansing import (
    CUSTOMER_TIE_BREAK,
    cleanse_customers,
    silver_customers,
    silver_sales,
    standardize_customers,
)
from smeltery.schemas import (
    BIGINT,
    CUSTOMERS,
    INT,
    SILVER,
    STAGED_CUSTOMERS,
    columns,
    text_columns,
)
from smeltery.sources.dataset import read_table
from smeltery.sources.tables import StoredTable
from smeltery.sources.warehouse import Warehouse

KEY_MAP_SCHEMA = columns(customer_id=BIGINT, customer_key=BIGINT, batch_no=INT)


def key_map_table(warehouse: Warehouse) -> StoredTable:
    """Return ``gold.customer_key_map``: each ID's surrogate key and the batch that assigned it."""
    return warehouse.table("gold", "customer_key_map", KEY_MAP_SCHEMA)


def extend_key_map(
    warehouse: Warehouse, customers_df: DataFrame, batch_no: int
) -> None:
    """Assign the next surrogate keys to unmapped customer IDs, in ascending ID order.

    Existing IDs are skipped, so reapplying the same ``customers_df`` adds no rows.
    """
    key_map = key_map_table(warehouse)
    key_map_df = key_map.read()
    ids_df = customers_df.select(col("cst_id").alias("customer_id")).dropna().distinct()
    # Filter the key map to the batch's IDs first to avoid shuffling it when the batch is small.
    matched_df = key_map_df.join(ids_df, "customer_id", "left_semi")
    new_ids_df = ids_df.join(matched_df, "customer_id", "left").filter(
        "customer_key IS NULL"
    )
    max_key = key_map_df.agg(default_if_null(F.max("customer_key"))).scalar()
    key_map.append(
        assign_sequential_keys(
            new_ids_df.select("customer_id"), ["customer_id"], "position"
        )
        .withColumn("customer_key", col("position") + max_key)
        .withColumn("batch_no", lit(batch_no))
    )


def build_customer_versions(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one numbered version per change in a customer's attributes.

    The input is deduplicated to the first record per customer and day, so the size of each window
    partition is bounded by the number of days.
    """
    attribute_cols = text_columns(SILVER[CUSTOMERS])
    valid_df = raw_df.dropna(subset=["cst_id", "cst_create_date"])
    daily_df = keep_first(valid_df, ["cst_id", "cst_create_date"], CUSTOMER_TIE_BREAK)
    customer_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*attribute_cols)
    is_change = ~lag(attributes).over(customer_window).eqNullSafe(attributes)
    changes_df = (
        standardize_customers(daily_df)
        .withColumn("is_change", is_change)
        .filter("is_change")
    )
    return changes_df.select(
        "cst_id",
        row_number().over(customer_window).alias("version_no"),
        *attribute_cols,
        col("cst_create_date").alias("valid_from"),
        date_sub(lead("cst_create_date").over(customer_window), 1).alias("valid_to"),
    )


def with_customer_as_of(sales_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Join each silver sales line to the customer version that was valid on its order date.

    ``versions_df`` comes from :func:`build_customer_versions`. The star schema always shows current
    attributes, so a change restates past totals. This point-in-time join keeps them stable.
    """
    lines_df = sales_df.select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales"
    )
    attributes_df = versions_df.select(
        "cst_id", "version_no", "valid_from", "cst_marital_status", "cst_gndr"
    )
    return join_as_of(
        lines_df, attributes_df, "sls_cust_id", "cst_id", "sls_order_dt", "valid_from"
    )


def find_changed_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``inserted`` and ``updated`` rows of ``new_df``, with their ``changed_columns``.

    Both snapshots must have one row per ``key``. Comparisons are exact and null-safe.
    """
    before = col("before")
    join_condition = before[key].eqNullSafe(col(key))
    joined_df = new_df.join(
        old_df.select(struct("*").alias("before")), join_condition, "left"
    )
    changed_cols = [
        when(~before[name].eqNullSafe(col(name)), name) for name in new_df.columns
    ]
    return joined_df.select(
        *new_df.columns,
        when(before.isNull(), "inserted").otherwise("updated").alias("change_type"),
        when(before.isNotNull(), concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    ).filter("changed_columns IS DISTINCT FROM ''")


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense surrogate keys that, unlike the dimension's, stay stable as customers are added."""
    warehouse = Warehouse.scratch(spark)
    extend_key_map(warehouse, read_table(spark, data_dir, CUSTOMERS), batch_no=0)
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_CUSTOMERS):
        extend_key_map(warehouse, batch_df, batch_no)
    return key_map_table(warehouse).read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions from loaded and staged records, including late arrivals."""
    staged_df = read_table(spark, data_dir, STAGED_CUSTOMERS).drop("batch_no")
    return build_customer_versions(
        read_table(spark, data_dir, CUSTOMERS).unionByName(staged_df)
    )


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sales lines with customer attributes as of the order date."""
    return with_customer_as_of(
        silver_sales(spark, data_dir), customer_history(spark, data_dir)
    )


def diff_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers inserted or updated by merging the staged deliveries."""
    merged_df = cleanse_customers(merge_customers(spark, data_dir))
    return find_changed_rows(silver_customers(spark, data_dir), merged_df, "cst_id")
