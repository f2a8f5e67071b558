"""The sixteen data quality audits to run after a silver load.

A *check* returns the rows that violate a rule and passes when there are none. A *profile* returns
the value counts of a standardized column for manual review.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.dates import date_or_today
from smeltery.operators import checks
from smeltery.operators.columns import create_report_df
from smeltery.plans.cleansing import SALES_AMOUNTS, cleanse
from smeltery.plans.silver import create_silver_warehouse
from smeltery.quality.findings import store_findings, store_report
from smeltery.schemas import (
    BIGINT,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
    columns,
)
from smeltery.session import map_concurrently
from smeltery.sources.dataset import SNAPSHOT_DATE, Layer, read_bronze, read_table
from smeltery.sources.warehouse import Warehouse

# Inclusive bounds for plausible values.
DUE_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)

CATEGORY_TEXTS = ["cat", "subcat", "maintenance"]
DATES_AFTER_ORDER = ["sls_ship_dt", "sls_due_dt"]

# Maps each profiled column to its silver table.
PROFILED_COLUMNS = {
    "cst_marital_status": CUSTOMERS,
    "prd_line": PRODUCTS,
    "gen": DEMOGRAPHICS,
    "cntry": LOCATIONS,
    "maintenance": CATEGORIES,
}

REPORT_SCHEMA = columns(check_name=TEXT, finding_count=BIGINT, status=TEXT)


class Audit(NamedTuple):
    """An audit of ``table`` in ``layer``. ``find`` takes its rows and returns the findings."""

    table: str
    find: Callable[[DataFrame], DataFrame]
    layer: str = "silver"


def build_silver_audits(today: date | None = None) -> dict[str, Audit]:
    """Return all audits keyed by name. Each profile is named after its column."""
    audits = {
        "customer_pk": Audit(
            CUSTOMERS, lambda df: checks.find_key_violations(df, ["cst_id"])
        ),
        "product_pk": Audit(
            PRODUCTS, lambda df: checks.find_key_violations(df, ["prd_id"])
        ),
        "customer_key_spaces": Audit(
            CUSTOMERS,
            lambda df: checks.find_untrimmed(
                df.select("cst_id", "cst_key"), ["cst_key"]
            ),
        ),
        "product_name_spaces": Audit(
            PRODUCTS,
            lambda df: checks.find_untrimmed(df.select("prd_id", "prd_nm"), ["prd_nm"]),
        ),
        "category_spaces": Audit(
            CATEGORIES, lambda df: checks.find_untrimmed(df, CATEGORY_TEXTS)
        ),
        "product_cost": Audit(PRODUCTS, _find_invalid_costs),
        "product_date_order": Audit(
            PRODUCTS,
            lambda df: checks.find_order_violations(df, "prd_start_dt", ["prd_end_dt"]),
        ),
        "raw_due_dates": Audit(SALES, _find_invalid_due_dates, layer="bronze"),
        "sales_date_order": Audit(
            SALES,
            lambda df: checks.find_order_violations(
                df, "sls_order_dt", DATES_AFTER_ORDER
            ),
        ),
        "sales_arithmetic": Audit(
            SALES, lambda df: checks.find_amount_violations(df, *SALES_AMOUNTS)
        ),
        "birthdate_range": Audit(
            DEMOGRAPHICS, lambda df: _find_invalid_birthdates(df, today)
        ),
    }
    return audits | {
        name: _build_profile_audit(table, name)
        for name, table in PROFILED_COLUMNS.items()
    }


def _find_invalid_costs(products: DataFrame) -> DataFrame:
    costs = products.select("prd_id", "prd_key", "prd_cost")
    return checks.find_out_of_range(costs, "prd_cost", low=0, flag_null=True)


def _find_invalid_due_dates(raw_sales: DataFrame) -> DataFrame:
    due_dates = raw_sales.select("sls_ord_num", "sls_due_dt")
    return checks.find_invalid_int_dates(due_dates, "sls_due_dt", *DUE_DATE_RANGE)


def _find_invalid_birthdates(demographics: DataFrame, today: date | None) -> DataFrame:
    birthdates = demographics.select("bdate").distinct()
    return checks.find_out_of_range(
        birthdates, "bdate", EARLIEST_BIRTHDATE, date_or_today(today)
    )


def _build_profile_audit(table: str, column: str) -> Audit:
    return Audit(table, lambda df: checks.count_by_value(df, column))


def run_dataset_audit(
    spark: SparkSession, data_dir: str, audit_name: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run one audit on a dataset folder and return its findings without storing them."""
    audit = build_silver_audits(today)[audit_name]
    raw = read_table(spark, data_dir, audit.table)
    return audit.find(
        raw if audit.layer == "bronze" else cleanse(audit.table, raw, today)
    )


def run_silver_audit(
    warehouse: Warehouse, bronze: Layer | None = None, today: date | None = None
) -> DataFrame:
    """Run every audit on the stored layers, even if some find violations, and return the report.

    Findings are written to ``audit.<check_name>`` and the report to ``audit.silver_report``.
    ``bronze`` defaults to the warehouse's bronze layer.
    """
    layers = {
        "bronze": warehouse.read_layer("bronze") if bronze is None else bronze,
        "silver": warehouse.read_layer("silver"),
    }
    audits = build_silver_audits(today)

    def run_audit(name: str) -> dict:
        audit = audits[name]
        record = store_findings(
            warehouse, name, audit.find(layers[audit.layer][audit.table])
        )
        return record | {"status": "profile"} if name in PROFILED_COLUMNS else record

    records = map_concurrently(warehouse.spark, run_audit, audits)
    return store_report(
        warehouse,
        "silver_report",
        create_report_df(warehouse.spark, records, REPORT_SCHEMA),
    )


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset into silver and audit it. Return each audit's finding count and status."""
    warehouse = create_silver_warehouse(spark, data_dir)
    return run_silver_audit(warehouse, read_bronze(spark, data_dir), SNAPSHOT_DATE)
