"""Previews of individual pipeline steps, each run over a full table in a dataset directory.

These queries show how a rule affects the data. Cleansing previews return each source value in a
``raw_`` column next to its cleansed silver value.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import columns
from smeltery.operators.columns import project
from smeltery.operators.ordering import assign_sequential_keys
from smeltery.operators.versions import filter_current_versions
from smeltery.plans import cleansing, gold
from smeltery.plans.bronze import bronze_table
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from smeltery.sources.dataset import SNAPSHOT_DATE, SNAPSHOT_TIME, read_table
from smeltery.sources.warehouse import Warehouse


def _read_cleansed_with_raw(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return cleansing.cleanse_with_raw(
        table, read_table(spark, data_dir, table), SNAPSHOT_DATE
    )


def _preview_changes(
    spark: SparkSession,
    data_dir: str,
    table: str,
    context_cols: list[str],
    changed_cols: list[str],
) -> DataFrame:
    comparison_exprs = [
        expr for name in changed_cols for expr in (f"raw.{name} AS raw_{name}", name)
    ]
    return _read_cleansed_with_raw(spark, data_dir, table).selectExpr(
        *context_cols, *comparison_exprs
    )


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customers' first and last names before and after trimming."""
    name_cols = ["cst_firstname", "cst_lastname"]
    return _preview_changes(spark, data_dir, CUSTOMERS, ["cst_id"], name_cols)


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' marital status as a code and in words."""
    return _preview_changes(
        spark, data_dir, CUSTOMERS, ["cst_id"], ["cst_marital_status"]
    )


def decode_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview CRM gender codes and their labels. Spelled-out CRM values are not accepted."""
    return _preview_changes(spark, data_dir, CUSTOMERS, ["cst_id"], ["cst_gndr"])


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's product line code and its label."""
    return _preview_changes(spark, data_dir, PRODUCTS, ["prd_id"], ["prd_line"])


def decode_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ERP gender values (codes or words) before and after standardization."""
    return _preview_changes(spark, data_dir, DEMOGRAPHICS, ["cid"], ["gen"])


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ERP country values (codes or names) before and after standardization."""
    return _preview_changes(spark, data_dir, LOCATIONS, ["cid"], ["cntry"])


def extract_category_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw product key and the category id extracted from its prefix."""
    products_df = _read_cleansed_with_raw(spark, data_dir, PRODUCTS)
    return products_df.selectExpr("prd_id", "raw.prd_key AS raw_prd_key", "cat_id")


def extract_product_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw product key and the product number at its end, by which sales know it."""
    return _preview_changes(spark, data_dir, PRODUCTS, ["prd_id"], ["prd_key"])


def strip_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer numbers in demographics before and after stripping the ERP prefix."""
    return _preview_changes(spark, data_dir, DEMOGRAPHICS, [], ["cid"])


def remove_id_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer numbers in locations before and after removing hyphens."""
    return _preview_changes(spark, data_dir, LOCATIONS, [], ["cid"])


def default_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's cost before and after defaulting nulls to 0."""
    return _preview_changes(spark, data_dir, PRODUCTS, ["prd_id"], ["prd_cost"])


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's start timestamp before and after casting to a date."""
    return _preview_changes(spark, data_dir, PRODUCTS, ["prd_id"], ["prd_start_dt"])


def parse_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's three yyyymmdd integers and their parsed dates, if valid."""
    return _preview_changes(
        spark, data_dir, SALES, ["sls_ord_num"], cleansing.SALES_DATES
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview birth dates before and after setting future dates to null."""
    return _preview_changes(spark, data_dir, DEMOGRAPHICS, ["cid"], ["bdate"])


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's unit price before and after repair, with the rule's inputs."""
    context_cols = ["sls_ord_num", "raw.sls_sales AS raw_sls_sales", "sls_quantity"]
    return _preview_changes(spark, data_dir, SALES, context_cols, ["sls_price"])


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's amount before and after repair, with the rule's inputs."""
    context_cols = ["sls_ord_num", "sls_quantity", "raw.sls_price AS raw_sls_price"]
    return _preview_changes(spark, data_dir, SALES, context_cols, ["sls_sales"])


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer records left after deduplication: the latest per id."""
    return cleansing.latest_customers(read_table(spark, data_dir, CUSTOMERS))


def derive_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's raw end date and the one derived from the next start date."""
    context_cols = ["prd_id", "prd_key", "prd_start_dt"]
    return _preview_changes(spark, data_dir, PRODUCTS, context_cols, ["prd_end_dt"])


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current silver product versions, from which the dimension is built."""
    return filter_current_versions(
        cleansing.silver_products(spark, data_dir), "prd_end_dt"
    )


def enrich_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver customers to every matching demographics and location row."""
    silver = cleansing.read_silver(spark, data_dir)
    return gold.join_customer_sources(
        silver[CUSTOMERS], silver[DEMOGRAPHICS], silver[LOCATIONS]
    )


def resolve_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer's CRM and ERP gender, and the resolved value used in gold."""
    return enrich_from_lookups(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen", "gender"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales with columns renamed to the fact table's business names."""
    sales_df = cleansing.silver_sales(spark, data_dir)
    column_mapping = {
        name: source
        for name, source in gold.FACT_COLUMNS.items()
        if source in sales_df.columns
    }
    return project(sales_df, column_mapping)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sorted customer ids the sequential keys they would get without lookup fan-out."""
    ids_df = read_table(spark, data_dir, CUSTOMERS).select("cst_id").distinct()
    return assign_sequential_keys(ids_df, ["cst_id"], "customer_key")


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each fact row's natural keys and the surrogate keys that replace them."""
    star = gold.Star.of_dataset(spark, data_dir)
    return star.sales(
        "sls_ord_num", "sls_prd_key", "product_key", "sls_cust_id", "customer_key"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch bronze sales table with the feed and read it back."""
    table = bronze_table(Warehouse.scratch(spark), SALES)
    table.replace(read_table(spark, data_dir, SALES))
    return table.read()


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers as stored, with the load timestamp as the last column."""
    return columns.add_load_timestamp(
        cleansing.silver_customers(spark, data_dir), SNAPSHOT_TIME
    )
