"""Cleansing rules that transform each feed's bronze rows into silver rows.

Every rule for a table reads raw values, never the output of another rule. Columns that a caller
has added to the raw rows are passed through.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from smeltery.functions.amounts import default_if_null, repair_price, repair_sales
from smeltery.functions.dates import as_date, int_to_date, null_if_future
from smeltery.functions.text import (
    decode,
    normalize_key,
    key_part,
    remove_chars,
    strip_prefix,
)
from smeltery.operators.columns import trim_columns
from smeltery.operators.versions import derive_validity, keep_latest_per_key
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
)
from smeltery.sources.dataset import SNAPSHOT_DATE, Layer, read_bronze, read_table

# Source system codes mapped to their labels, spelled exactly as reports expect them.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "Female": "Female", "M": "Male", "Male": "Male"}
PRODUCT_LINES = {"M": "MOUNTAIN", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_ID_PREFIX = "NAS"

# Raw columns that break ties between versions with the same date, keeping results deterministic.
CUSTOMER_TIE_BREAK = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]
PRODUCT_TIE_BREAK = [
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
]

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_AMOUNTS = ["sls_sales", "sls_quantity", "sls_price"]


def latest_customers(raw: DataFrame) -> DataFrame:
    """Return the latest raw record per customer id. Null ids are treated as one customer."""
    return keep_latest_per_key(raw, ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK)


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Every record with trimmed names, and marital status and gender in words."""
    return trim_columns(raw, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Keep the latest record for each customer and standardize it."""
    return standardize_customers(latest_customers(raw))


def close_product_versions(raw: DataFrame) -> DataFrame:
    """Replace the feed's unreliable end dates with the day before each product's next version."""
    key_cols = [normalize_key("prd_key")]
    return derive_validity(
        raw, key_cols, "prd_start_dt", "prd_end_dt", PRODUCT_TIE_BREAK
    )


def parse_product_number(key_col: str) -> Column:
    """Extract the product number, the join key to sales, from the end of a raw product key."""
    return key_part(key_col, 7)


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Derive each product version's validity period and split its key into category and number."""
    cleansed_df = close_product_versions(raw).withColumns(
        {
            "cat_id": key_part("prd_key", 1, 5, replace=("-", "_")),
            "prd_key": parse_product_number("prd_key"),
            "prd_cost": default_if_null("prd_cost", 0),
            "prd_line": decode("prd_line", PRODUCT_LINES),
            "prd_start_dt": as_date("prd_start_dt"),
        }
    )
    return cleansed_df.select(*dict.fromkeys(SILVER[PRODUCTS].names + raw.columns))


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse each order line's integer dates and repair its amount and price from each other."""
    dates = {name: int_to_date(name) for name in SALES_DATES}
    amounts = {
        "sls_sales": repair_sales(*SALES_AMOUNTS),
        "sls_price": repair_price(*SALES_AMOUNTS),
    }
    return raw.withColumns(dates | amounts)


def cleanse_demographics(raw: DataFrame, today: date | None = None) -> DataFrame:
    """Normalize customer keys to the CRM format, null out future birth dates and decode gender."""
    return raw.withColumns(
        {
            "cid": strip_prefix("cid", ERP_ID_PREFIX),
            "bdate": null_if_future("bdate", today),
            "gen": decode("gen", ERP_GENDERS),
        }
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Normalize customer keys to the CRM format and map country codes to names."""
    return raw.withColumns(
        {
            "cid": remove_chars("cid", "-"),
            "cntry": decode("cntry", COUNTRIES, passthrough=True),
        }
    )


def cleanse(table: str, raw: DataFrame, today: date | None = None) -> DataFrame:
    """Apply the cleansing rules for the named bronze table. Categories pass through unchanged."""
    rules = {
        CUSTOMERS: cleanse_customers,
        PRODUCTS: cleanse_products,
        SALES: cleanse_sales,
        DEMOGRAPHICS: lambda df: cleanse_demographics(df, today),
        LOCATIONS: cleanse_locations,
        CATEGORIES: lambda df: df,
    }
    return rules[table](raw)


def cleanse_with_raw(
    table: str, raw: DataFrame, today: date | None = None
) -> DataFrame:
    """Apply :func:`cleanse`, keeping each row's original values in the struct column ``raw``."""
    return cleanse(table, raw.withColumn("raw", struct("*")), today)


def read_silver(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> Layer:
    """Return a dataset's six cleansed tables as lazily evaluated DataFrames."""
    return {
        name: cleanse(name, raw, today)
        for name, raw in read_bronze(spark, data_dir).items()
    }


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer id, with names trimmed and codes mapped to labels."""
    return cleanse_customers(read_table(spark, data_dir, CUSTOMERS))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product version, valid until the day before the next version starts."""
    return cleanse_products(read_table(spark, data_dir, PRODUCTS))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, with parsed dates and repaired amounts and prices."""
    return cleanse_sales(read_table(spark, data_dir, SALES))


def silver_demographics(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return every ERP demographics row, with a normalized customer number and cleansed values."""
    return cleanse_demographics(read_table(spark, data_dir, DEMOGRAPHICS), today)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ERP location row, with a normalized customer number and a country name."""
    return cleanse_locations(read_table(spark, data_dir, LOCATIONS))


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP categories unchanged, so that audits can detect their data quality issues."""
    return cleanse(CATEGORIES, read_table(spark, data_dir, CATEGORIES))
