"""Find sales lines that pass the audits but warrant manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from smeltery.functions.amounts import repair_price, repair_sales
from smeltery.functions.dates import int_to_date, month_start
from smeltery.functions.text import normalize_key
from smeltery.operators.joins import skew_join
from smeltery.operators.quantiles import compute_medians
from smeltery.operators.sampling import stratified_sample
from smeltery.plans.cleansing import SALES_AMOUNTS, silver_sales
from smeltery.schemas import SALES
from smeltery.sources.dataset import read_table
from smeltery.sources.scratch import materialize

# A price is an outlier if it is above or below the product's median by more than this factor.
OUTLIER_FACTOR = 3
# Lines to sample per stratum: this many repaired and this many unrepaired lines for each month.
SAMPLE_SIZE = 25


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Return each duplicated raw line with its number of ``copies`` and their surplus revenue."""
    return (
        raw_sales.groupBy(raw_sales.columns)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .withColumn(
            "surplus_amount", (col("copies") - 1) * repair_sales(*SALES_AMOUNTS)
        )
    )


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Find orders whose silver lines have more than one customer or order date.

    The order number was probably reused, so re-sending one order would also overwrite the other.
    Order numbers are matched as in that overwrite, ignoring case and trailing spaces.
    """
    return (
        sales.filter("sls_ord_num IS NOT NULL")
        .groupBy(normalize_key("sls_ord_num").alias("order_number"))
        .agg(
            count("*").alias("line_count"),
            F.min("sls_cust_id").alias("lowest_customer_id"),
            F.max("sls_cust_id").alias("highest_customer_id"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        .filter(
            "lowest_customer_id < highest_customer_id OR first_order_date < last_order_date"
        )
    )


def find_price_outliers(sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find silver lines priced over ``factor`` times above or below the product's exact median."""
    priced_sales = sales.filter("sls_prd_key IS NOT NULL AND sls_price > 0").select(
        "sls_ord_num",
        normalize_key("sls_prd_key").alias("product_number"),
        "sls_order_dt",
        "sls_price",
    )
    median_prices = materialize(
        compute_medians(priced_sales, ["product_number"], "sls_price", "median_price")
    )
    price = col("sls_price")
    median = col("median_price")
    joined = skew_join(
        priced_sales, median_prices, "product_number", "product_number", "inner"
    )
    return joined.filter((price > median * factor) | (price * factor < median))


def sample_for_review(
    raw_sales: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample raw lines per order month: ``size`` that cleansing repairs and ``size`` others."""
    same_amount = repair_sales(*SALES_AMOUNTS).eqNullSafe(col("sls_sales"))
    same_price = repair_price(*SALES_AMOUNTS).eqNullSafe(col("sls_price"))
    strata = {
        "order_month": month_start(int_to_date("sls_order_dt")),
        "repaired": ~(same_amount & same_price),
    }
    return stratified_sample(raw_sales.withColumns(strata), list(strata), size, seed)


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate raw sales lines in a dataset."""
    return find_duplicate_lines(read_table(spark, data_dir, SALES))


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's orders whose lines have conflicting customers or order dates."""
    return find_inconsistent_orders(silver_sales(spark, data_dir))


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return a dataset's sales with outlier prices, which may still pass the arithmetic check."""
    return find_price_outliers(silver_sales(spark, data_dir), factor)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a seeded random sample of a dataset's repaired and unrepaired lines to check by hand."""
    return sample_for_review(read_table(spark, data_dir, SALES), size, seed)
