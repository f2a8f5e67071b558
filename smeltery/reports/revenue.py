"""Year-over-year revenue bridge analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from smeltery.functions.amounts import total, weighted_total
from smeltery.operators.columns import filter_computed
from smeltery.plans.gold import Star
from smeltery.sources.scratch import materialize_with_metrics


def compute_revenue_bridge(star: Star) -> DataFrame:
    """Decompose the change from ``prior_amount`` to ``sales_amount`` per category and year.

    The first year is excluded. Products that started or stopped selling contribute to
    ``new_amount`` and ``lost_amount``. For products sold in both years, ``volume_effect`` is the
    change in units at the prior year's average price, and ``price_effect`` is the residual.
    """
    is_complete = "order_date IS NOT NULL AND product_key IS NOT NULL AND sales_amount IS NOT NULL"
    yearly_sales, year_range = materialize_with_metrics(
        star.weighted_sales(
            "product_key", "category", "order_date", "sales_amount", "quantity"
        )
        .transform(filter_computed, expr(f"{is_complete} AND quantity > 0"))
        .groupBy("product_key", "category", year("order_date").alias("sold_in"))
        .agg(
            weighted_total("quantity").alias("units"),
            weighted_total("sales_amount").alias("amount"),
        ),
        first=F.min("sold_in"),
        last=F.max("sold_in"),
    )
    year_over_year = (
        yearly_sales.withColumn(
            "order_year", expr("explode(array(sold_in, sold_in + 1))")
        )
        .filter(
            (col("order_year") > year_range["first"])
            & (col("order_year") <= year_range["last"])
        )
        .groupBy("order_year", "category", "product_key")
        .agg(
            expr("sum(if(sold_in = order_year, units, NULL)) AS units"),
            expr("sum(if(sold_in = order_year, amount, NULL)) AS amount"),
            expr("sum(if(sold_in < order_year, units, NULL)) AS prior_units"),
            expr("sum(if(sold_in < order_year, amount, NULL)) AS prior"),
        )
        .withColumn(
            "volume", expr("(units - prior_units)::decimal(19) * prior DIV prior_units")
        )
    )
    return year_over_year.groupBy("order_year", "category").agg(
        total("prior").alias("prior_amount"),
        total(expr("if(prior IS NULL, amount, 0)")).alias("new_amount"),
        total(expr("if(amount IS NULL, prior, 0)")).alias("lost_amount"),
        total("volume").alias("volume_effect"),
        total(expr("amount - prior - volume")).alias("price_effect"),
        total("amount").alias("sales_amount"),
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down a dataset's yearly revenue change per category by price, volume and assortment."""
    return compute_revenue_bridge(Star.of_dataset(spark, data_dir))
