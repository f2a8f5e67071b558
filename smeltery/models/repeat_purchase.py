"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, datediff, explode, expr, lit

from smeltery.models.logistic import fit_logistic_regression
from smeltery.plans.cleansing import silver_sales
from smeltery.reports.customers import filter_dated_purchases
from smeltery.sources.scratch import materialize

HORIZON_DAYS = 180

# Customer features as of a reference date. ``ago`` is the days from each order date to that date.
_RECENCY = "min(ago) FILTER (WHERE ago > 0)"
FEATURES = {
    "recency": f"log1p({_RECENCY})",
    "years_silent": f"{_RECENCY} / 365",
    "tenure": "log1p(max(ago))",
    "order_days": "log1p(count_if(ago > 0))",
    "order_days_in_year": "log1p(count_if(ago BETWEEN 1 AND 365))",
    "order_days_in_quarter": "log1p(count_if(ago BETWEEN 1 AND 90))",
    "orders_missed": f"log1p({_RECENCY} * count_if(ago > 0) / (max(ago) - {_RECENCY} + 90))",
}


def score_repeat_purchase(sales: DataFrame, cutoff: date) -> DataFrame:
    """Score each existing buyer's ``probability`` of ordering within 180 days of ``cutoff``.

    ``bought`` is the observed label. The model is trained on two earlier reference dates whose
    labels were known by the cutoff: the latest such date, and the date one year before the cutoff,
    whose prediction window covers the same season.
    """
    reference_dates = [cutoff - timedelta(days) for days in (0, HORIZON_DAYS, 365)]
    features_df = materialize(
        filter_dated_purchases(sales)
        .selectExpr("sls_cust_id AS customer_id", "sls_order_dt")
        .distinct()
        .withColumn("origin", explode(lit(reference_dates)))
        .withColumn("ago", datediff("origin", "sls_order_dt"))
        .groupBy("customer_id", "origin")
        .agg(
            bool_or(col("ago").between(1 - HORIZON_DAYS, 0)).alias("bought"),
            *(expr(feature).alias(name) for name, feature in FEATURES.items()),
        )
        .filter("recency IS NOT NULL")
    )
    is_cutoff = col("origin") == cutoff
    scoring_df = features_df.filter(is_cutoff)
    training_df = features_df.filter(~is_cutoff)
    probability = fit_logistic_regression(training_df, "bought", list(FEATURES))
    return scoring_df.select("customer_id", "bought", probability.alias("probability"))


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the repeat purchase probability and observed outcome for each buyer in a dataset."""
    return score_repeat_purchase(silver_sales(spark, data_dir), cutoff)
