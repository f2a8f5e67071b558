"""Entry points that run the silver data quality audits on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.operators.checks import find_untrimmed
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.quality.silver_audit import (
    CATEGORY_TEXTS,
    PROFILED_COLUMNS,
    run_dataset_audit,
)
from smeltery.schemas import CATEGORIES, CUSTOMERS, PRODUCTS
from smeltery.sources.dataset import SNAPSHOT_DATE


def check_customer_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate customer IDs with their row counts."""
    return run_dataset_audit(spark, data_dir, "customer_pk")


def check_product_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate product version IDs with their row counts."""
    return run_dataset_audit(spark, data_dir, "product_pk")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys from both the customer and product tables."""
    return union_all(
        add_label_columns(
            check(spark, data_dir).toDF("key_value", "duplicate_count"),
            table_name=table,
        )
        for table, check in (
            (CUSTOMERS, check_customer_pk),
            (PRODUCTS, check_product_pk),
        )
    )


def check_customer_key_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer numbers with leading or trailing spaces."""
    return run_dataset_audit(spark, data_dir, "customer_key_spaces")


def check_product_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names with leading or trailing spaces."""
    return run_dataset_audit(spark, data_dir, "product_name_spaces")


def check_category_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category rows with leading or trailing spaces in any string column except the ID."""
    return run_dataset_audit(spark, data_dir, "category_spaces")


def check_outer_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all untrimmed customer numbers, product names and category values with row IDs."""
    check_specs = [
        (CUSTOMERS, check_customer_key_spaces, "cst_id", ["cst_key"]),
        (PRODUCTS, check_product_name_spaces, "prd_id", ["prd_nm"]),
        (CATEGORIES, check_category_spaces, "id", CATEGORY_TEXTS),
    ]
    unpivoted = union_all(
        add_label_columns(check(spark, data_dir), table_name=table)
        .withColumn("row_id", col(id_column).cast("string"))
        .unpivot(["table_name", "row_id"], string_columns, "column_name", "value")
        for table, check, id_column, string_columns in check_specs
    )
    return find_untrimmed(unpivoted, ["value"]).select(
        "table_name", "column_name", "row_id", "value"
    )


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a negative or null cost."""
    return run_dataset_audit(spark, data_dir, "product_cost")


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions that end before they start because the next starts the same day."""
    return run_dataset_audit(spark, data_dir, "product_date_order")


def check_raw_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze sales lines whose integer due date is 0, the wrong length or out of range."""
    return run_dataset_audit(spark, data_dir, "raw_due_dates")


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose order date is after the ship date or due date."""
    return run_dataset_audit(spark, data_dir, "sales_date_order")


def check_sales_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount, quantity and price combinations still invalid after repair, ascending."""
    return run_dataset_audit(spark, data_dir, "sales_arithmetic")


def check_birthdate_range(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return distinct birth dates before 1924 or after ``today``."""
    return run_dataset_audit(spark, data_dir, "birthdate_range", today)


def profile_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marital statuses of silver customers, with their counts."""
    return run_dataset_audit(spark, data_dir, "cst_marital_status")


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for product line across all silver product versions."""
    return run_dataset_audit(spark, data_dir, "prd_line")


def profile_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for gender in silver demographics."""
    return run_dataset_audit(spark, data_dir, "gen")


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for country in silver locations, sorted by country."""
    return run_dataset_audit(spark, data_dir, "cntry").orderBy("cntry")


def profile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the category maintenance flag."""
    return run_dataset_audit(spark, data_dir, "maintenance")


def profile_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted value counts for all five standardized columns.

    Spelling variants are counted separately.
    """
    profiles = union_all(
        run_dataset_audit(spark, data_dir, name)
        .withColumnRenamed(name, "value")
        .transform(add_label_columns, column_name=name)
        for name in PROFILED_COLUMNS
    )
    return profiles.orderBy("column_name", "value")
