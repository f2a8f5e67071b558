"""Star schema audits: uniqueness of both surrogate keys, and referential integrity of sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.checks import find_key_violations, find_orphans
from smeltery.operators.columns import create_report_df
from smeltery.operators.joins import with_dimensions
from smeltery.plans.gold import Star, join_sales_to_dimensions
from smeltery.plans.silver import create_silver_warehouse
from smeltery.plans.views import publish_star, read_view
from smeltery.quality.findings import store_findings, store_report
from smeltery.schemas import BIGINT, SALES, TEXT, columns
from smeltery.session import map_concurrently, run_in_parallel
from smeltery.sources.scratch import materialize
from smeltery.sources.warehouse import Warehouse

REPORT_SCHEMA = columns(
    check_name=TEXT, rows_checked=BIGINT, finding_count=BIGINT, status=TEXT
)


def find_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return the surrogate keys that occur more than once, with their ``duplicate_count``."""
    return find_key_violations(dimension, [key], flag_null=False)


def run_gold_audit(warehouse: Warehouse) -> DataFrame:
    """Audit the published gold views and return one report row per check.

    Findings are written to ``audit.<check_name>`` and the report to ``audit.gold_report``.
    Each dimension view is read once, and sales are joined to those rows as in the fact view, so
    all three checks see the same keys. Of the fact rows, only the orphans are written.
    """
    spark = warehouse.spark

    def materialize_view(view: str) -> DataFrame:
        return materialize(read_view(warehouse, view))

    customers, products = map_concurrently(
        spark, materialize_view, ["dim_customers", "dim_product"]
    )
    fact = join_sales_to_dimensions(
        warehouse.read_layer("silver")[SALES], products, customers
    )
    dimensions = {"customer_key": customers, "product_key": products}

    def check_key_unique(key: str) -> dict:
        record = store_findings(
            warehouse, f"{key}_unique", find_duplicate_keys(dimensions[key], key)
        )
        return record | {"rows_checked": dimensions[key].count()}

    def check_orphans() -> dict:
        orphans = find_orphans(fact, dimensions)
        record = store_findings(warehouse, "fact_orphans", orphans.rows)
        return record | {"rows_checked": orphans.rows_checked}

    records = run_in_parallel(
        spark, *(partial(check_key_unique, key) for key in dimensions), check_orphans
    )
    return store_report(
        warehouse, "gold_report", create_report_df(spark, records, REPORT_SCHEMA)
    )


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and audit a dataset's star schema. Return each check's finding count and status."""
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_star(warehouse)
    return run_gold_audit(warehouse)


def check_customer_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the customer dimension. Empty if it was built correctly."""
    return find_duplicate_keys(
        Star.of_dataset(spark, data_dir).dim_customers, "customer_key"
    )


def check_product_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the product dimension. Empty if it was built correctly."""
    return find_duplicate_keys(
        Star.of_dataset(spark, data_dir).dim_product, "product_key"
    )


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales missing a customer or product, with the attributes of any matched dimension."""
    star = Star.of_dataset(spark, data_dir)
    unmatched = materialize(
        star.fact_sales.filter("customer_key IS NULL OR product_key IS NULL")
    )
    dimensions = {"customer_key": star.dim_customers, "product_key": star.dim_product}
    return with_dimensions(unmatched, dimensions)
