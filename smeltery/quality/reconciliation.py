"""Reconcile counts and amounts across warehouse layers and source systems."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from smeltery.functions.amounts import default_if_null, total
from smeltery.functions.dates import as_date, int_to_date, month_start
from smeltery.functions.text import normalize_key
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.operators.joins import count_matches, enrich, pin_salt
from smeltery.plans.cleansing import (
    SALES_DATES,
    cleanse_with_raw,
    read_silver,
    silver_sales,
)
from smeltery.plans.gold import Star
from smeltery.schemas import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    STAGED_CUSTOMERS,
    TIMESTAMP,
)
from smeltery.session import run_in_parallel
from smeltery.sources.dataset import SNAPSHOT_DATE, Layer, read_bronze, read_table
from smeltery.sources.scratch import materialize

# The columns whose values a cleansing rule can change.
CLEANSED_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_cost", "prd_line", "prd_end_dt"],
    SALES: [*SALES_DATES, "sls_sales", "sls_price"],
    DEMOGRAPHICS: ["cid", "bdate", "gen"],
    LOCATIONS: ["cid", "cntry"],
}


def compute_layer_totals(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Compute line counts and amounts per order month for bronze, silver, gold and gold orphans.

    Silver differs from bronze due to repairs, and gold from silver due to join fan-out. All three
    are computed in one pass over sales, weighting each line by its dimension matches for gold.
    """
    product_counts, customer_counts = run_in_parallel(
        star.spark,
        lambda: materialize(count_matches(star.products, "product_number")),
        lambda: materialize(count_matches(star.customers, "customer_id")),
    )
    sales = cleanse_with_raw(SALES, raw_sales)
    match_count = col("matches")
    lines = pin_salt(sales).withColumn("raw_sales", col("raw.sls_sales")).drop("raw")
    lines = enrich(
        lines, product_counts, "sls_prd_key", "key", [match_count.alias("products")]
    )
    lines = enrich(
        lines,
        customer_counts,
        "sls_cust_id",
        "key",
        [match_count.alias("customers")],
        sales,
    )

    fact_count = default_if_null("products", 1) * default_if_null("customers", 1)
    orphan_count = when(isnull("products") | isnull("customers"), fact_count)
    return lines.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        count("*").alias("bronze_lines"),
        total("raw_sales").alias("bronze_amount"),
        total("sls_sales").alias("silver_amount"),
        total(fact_count).alias("gold_lines"),
        total(fact_count * col("sls_sales")).alias("gold_amount"),
        total(orphan_count).alias("orphan_lines"),
        total(orphan_count * col("sls_sales")).alias("orphan_amount"),
    )


def compute_rule_impacts(bronze: Layer, today: date | None = None) -> DataFrame:
    """Count the values ``nulled``, ``filled`` or ``altered`` by each column's cleansing rule."""

    def compute_table_impacts(table: str) -> DataFrame:
        change_counts = array(
            [_count_column_changes(table, name) for name in CLEANSED_COLUMNS[table]]
        )
        cleansed = cleanse_with_raw(table, bronze[table], today)
        return cleansed.agg(change_counts.alias("impacts")).select(inline("impacts"))

    return union_all(
        add_label_columns(compute_table_impacts(table), table_name=table)
        for table in CLEANSED_COLUMNS
    )


def _count_column_changes(table: str, name: str) -> Column:
    before, after = col(f"raw.{name}"), col(name)
    # Convert raw dates before comparing, so a type change alone does not count as altered.
    typed_before = before
    if name in SALES_DATES:
        typed_before = int_to_date(f"raw.{name}")
    elif BRONZE[table][name].dataType == TIMESTAMP:
        typed_before = as_date(before)
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(before.isNotNull() & after.isNull()).alias("nulled"),
        count_if(before.isNull() & after.isNotNull()).alias("filled"),
        count_if(typed_before != after).alias("altered"),
    )


def find_source_mismatches(silver: Layer) -> DataFrame:
    """Find customer numbers that are missing or duplicated in a source, or conflict on gender."""
    sources = {
        "crm_rows": silver[CUSTOMERS].selectExpr("cst_key AS cid", "cst_gndr AS gen"),
        "demographic_rows": silver[DEMOGRAPHICS].select("cid", "gen"),
        "location_rows": silver[LOCATIONS].select("cid"),
    }
    counts = [count_if(col("source") == name).alias(name) for name in sources]
    has_gender_conflict = expr(
        "count_if(gen = 'Female') > 0 AND count_if(gen = 'Male') > 0"
    )
    return (
        union_all(add_label_columns(df, source=name) for name, df in sources.items())
        .filter("cid IS NOT NULL")
        .groupBy(normalize_key("cid").alias("customer_number"))
        .agg(*counts, has_gender_conflict.alias("gender_conflict"))
        .filter(
            "gender_conflict OR crm_rows <> 1 OR demographic_rows <> 1 OR location_rows <> 1"
        )
    )


def find_unknown_buyers(
    sales: DataFrame, loaded: DataFrame, staged: DataFrame
) -> DataFrame:
    """Find customers with sales but no ``loaded`` record, and their first ``staged`` batch, if any.

    A single aggregation over the union of all three tables replaces two joins, avoiding join skew.
    """
    sources = [
        sales.selectExpr(
            "sls_cust_id AS cst_id", "sls_sales", "sls_order_dt", "true AS is_line"
        ),
        loaded.selectExpr("cst_id", "true AS is_loaded"),
        staged.select("cst_id", "batch_no"),
    ]
    return (
        union_all(sources)
        .filter("cst_id IS NOT NULL")
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(
            count("is_line").alias("line_count"),
            total("sls_sales").alias("sales_amount"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.min("batch_no").alias("arrival_batch"),
            bool_or("is_loaded").alias("is_loaded"),
        )
        .filter("line_count > 0 AND is_loaded IS NULL")
        .drop("is_loaded")
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's monthly sales line counts and amounts from bronze to gold."""
    return compute_layer_totals(
        read_table(spark, data_dir, SALES), Star.of_dataset(spark, data_dir)
    )


def cleansing_impact(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the values in a dataset that each cleansing rule nulls, fills or alters."""
    return compute_rule_impacts(read_bronze(spark, data_dir), today)


def reconcile_customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate or conflicting customers across a dataset's CRM and two ERP feeds."""
    return find_source_mismatches(read_silver(spark, data_dir))


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in a dataset's sales whose record is still in staging or missing entirely."""
    loaded, staged = (
        read_table(spark, data_dir, name) for name in (CUSTOMERS, STAGED_CUSTOMERS)
    )
    return find_unknown_buyers(silver_sales(spark, data_dir), loaded, staged)
