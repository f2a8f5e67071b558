"""Approximate sales metrics computed from compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    year,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import month_start
from smeltery.operators.columns import filter_computed
from smeltery.operators.sketches import (
    distinct_count_sketch,
    quantile_sketch,
    row_count,
    summarize,
)
from smeltery.plans.cleansing import silver_sales
from smeltery.sources.tables import StoredTable
from smeltery.sources.warehouse import Warehouse

PERCENTILES = (25, 50, 75, 90, 99)


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build the silver line count and HLL sketches of buyers and orders for each order month."""
    dated_sales = filter_computed(sales, isnotnull("sls_order_dt"))
    return summarize(
        dated_sales.withColumn("order_month", month_start("sls_order_dt")),
        ["order_month"],
        line_count=row_count(),
        buyers=distinct_count_sketch("sls_cust_id"),
        orders=distinct_count_sketch("sls_ord_num"),
    )


def store_monthly_sketches(warehouse: Warehouse, sales: DataFrame) -> StoredTable:
    """Overwrite ``gold.monthly_sales_sketches`` with :func:`build_monthly_sketches` output."""
    sketches = build_monthly_sketches(sales)
    table = warehouse.table("gold", "monthly_sales_sketches", sketches.schema)
    table.replace(sketches)
    return table


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches into line counts and estimated buyers and orders per month, year and ``all``."""
    date_str = col("order_month").cast("string")
    periods = explode(array(date_str.substr(1, 7), date_str.substr(1, 4), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_count"),
        )
    )


def estimate_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate order value percentiles per year, dating each order by its earliest line."""
    orders = (
        sales.filter("sls_ord_num IS NOT NULL")
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            total("sls_sales").alias("value"),
        )
        .filter("order_year IS NOT NULL")
    )
    yearly_sketches = summarize(
        orders, ["order_year"], order_count=row_count(), sketch=quantile_sketch("value")
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([rank / 100 for rank in PERCENTILES])
    )
    percentile_entries = explode(map_from_arrays(lit(list(PERCENTILES)), quantiles))
    return yearly_sketches.select(
        "*", percentile_entries.alias("percentile_rank", "order_value")
    ).select("order_year", "percentile_rank", "order_count", "order_value")


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's approximate distinct buyer and order counts by month, year and overall."""
    sketch_table = store_monthly_sketches(
        Warehouse.scratch(spark), silver_sales(spark, data_dir)
    )
    return estimate_buyers_by_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's approximate order value quartiles and upper percentiles per year."""
    return estimate_order_value_percentiles(silver_sales(spark, data_dir))
