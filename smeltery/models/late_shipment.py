"""Predict at order time whether an order line will ship after its due date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnull

from smeltery.models.logistic import fit_logistic_regression
from smeltery.operators.checks import any_of
from smeltery.operators.columns import filter_computed
from smeltery.plans.cleansing import SALES_DATES
from smeltery.plans.gold import Star, join_sales_to_dimensions
from smeltery.schemas import SALES

# Features available at order time: days until due, destination and month (for seasonal workload).
NUMERIC_FEATURES = {
    "log_days_allowed": "log1p(greatest(datediff(due_date, order_date), 0))"
}
CATEGORICAL_FEATURES = {
    "terms": "datediff(due_date, order_date)",
    "destination": "upper(country)",
    "season": "month(order_date)",
}
LINE_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "due_date"]


def score_late_shipment_risk(star: Star, cutoff: date) -> DataFrame:
    """Return the late-shipment ``probability`` of each fact row ordered on or after ``cutoff``.

    Rows with any null date are excluded. The model is trained only on lines shipped before the
    cutoff, so it can be evaluated against ``is_late`` without data leakage.
    """
    required_cols = [*LINE_COLUMNS, "ship_date", "country"]
    dimensions = star.lookup_tables(required_cols)
    has_all_dates = ~any_of(map(isnull, SALES_DATES))

    def build_features(condition: Column) -> DataFrame:
        sales_df = filter_computed(star.silver[SALES], has_all_dates & condition)
        return (
            join_sales_to_dimensions(sales_df, *dimensions, required_cols)
            .withColumn("is_late", col("ship_date") > col("due_date"))
            .withColumns(
                {
                    name: expr(sql)
                    for name, sql in (NUMERIC_FEATURES | CATEGORICAL_FEATURES).items()
                }
            )
        )

    train_df = build_features(greatest("sls_order_dt", "sls_ship_dt") < cutoff)
    scoring_df = build_features(col("sls_order_dt") >= cutoff)
    probability = fit_logistic_regression(
        train_df, "is_late", list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES)
    )
    return scoring_df.select(*LINE_COLUMNS, "is_late", probability.alias("probability"))


def predict_late_shipment(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict late-shipment risk for a dataset's sales lines ordered on or after ``cutoff``."""
    return score_late_shipment_risk(Star.of_dataset(spark, data_dir), cutoff)
