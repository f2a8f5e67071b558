"""Forecast monthly unit demand per category.

The forecast is a weighted ensemble of simple baselines. A single regression fits the weights on
backtests of those baselines, pooled across all categories, so small categories benefit from the
seasonality and growth of the whole business. The weights are regularized toward a prior that stays
close to the same month last year: a short history adjusts the prior only slightly, while a long one
can override it.

Months are indexed relative to the cutoff month, so negative values are in the past.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from smeltery.functions.amounts import default_if_null, total, weighted_total
from smeltery.functions.dates import month_number
from smeltery.functions.text import normalize_key
from smeltery.operators.columns import filter_computed, create_report_df, union_all
from smeltery.plans.gold import Star
from smeltery.schemas import DOUBLE, columns
from smeltery.sources.scratch import materialize, materialize_with_metrics

FORECAST_MONTHS = 6

# Prior ensemble weight of each baseline forecast.
PRIOR_WEIGHTS = {
    "recent_average": 0.0,
    "same_month_last_year": 0.25,
    "share_of_last_year": 0.25,
    "share_with_growth": 0.5,
}
# Strength of the priors on each weight and on their sum, in equivalent months of training data.
WEIGHT_PRIOR_STRENGTH = 0.1
WEIGHT_SUM_PRIOR_STRENGTH = 6.0


def forecast_demand(star: Star, cutoff: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` units per category for six months from the cutoff month.

    Includes every category sold before ``cutoff``. The model is trained on all complete months
    before that date.
    """
    baselines_df = materialize(
        _build_baseline_forecasts(_aggregate_monthly_demand(star, cutoff))
    )
    weights = _fit_ensemble_weights(baselines_df.filter("month + ahead < 0"))
    ensemble = sum(weight * col(name) for name, weight in weights.items())
    return baselines_df.filter("month = 0").select(
        "category_id",
        add_months(lit(cutoff.replace(day=1)), "ahead").alias("order_month"),
        "actual",
        greatest(ensemble, lit(0.0)).alias("forecast"),
    )


def _aggregate_monthly_demand(star: Star, cutoff: date) -> DataFrame:
    """Aggregate monthly demand for each category sold before the cutoff.

    Each category gets a row for every past month with any sales and for every forecast month.
    ``units`` is the quantity sold. ``own`` is the training data: units for past months only.
    """
    month = (month_number("order_date") - month_number(lit(cutoff))).alias("month")
    is_known = bool_or(col("order_date") < cutoff).alias("is_known")
    # The number of distinct months is bounded by the calendar, so they are safe to collect.
    monthly_df, metrics = materialize_with_metrics(
        star.weighted_sales("category_id", "order_date", "quantity")
        .transform(
            filter_computed, expr("category_id IS NOT NULL AND order_date IS NOT NULL")
        )
        .groupBy(normalize_key("category_id").alias("category_id"), month)
        .agg(weighted_total("quantity").alias("units"), is_known),
        months=expr("collect_set(if(month < 0, month, NULL))"),
    )
    all_months = explode(lit([*metrics["months"], *range(FORECAST_MONTHS)]))
    grid_df = (
        monthly_df.filter("is_known")
        .select("category_id")
        .distinct()
        .withColumn("month", all_months)
    )
    return (
        union_all([monthly_df, grid_df])
        .groupBy("category_id", "month")
        .agg(
            total("units").alias("units"), bool_or(isnull("units")).alias("is_in_grid")
        )
        .filter("is_in_grid")
        .withColumn("own", expr("if(month < 0, greatest(double(units), 0), NULL)"))
    )


def _build_baseline_forecasts(demand_df: DataFrame) -> DataFrame:
    """Build baseline forecasts as of the start of each ``month``, for each horizon (``ahead``).

    Each baseline uses the months available in its window. Without prior-year data, it falls back
    to the recent average.
    """
    window = Window.partitionBy("category_id").orderBy("month")

    def window_sum(value: Column | str, start: int, end: int) -> Column:
        return F.sum(value).over(window.rangeBetween(start, end))

    def build_target(horizon: int) -> Column:
        return struct(
            lit(horizon).alias("ahead"),
            window_sum("units", horizon, horizon).alias("actual"),
            window_sum("own", horizon, horizon).alias("label"),
            window_sum("overall", horizon, horizon).alias("overall_then"),
            window_sum("own", horizon - 12, horizon - 12).alias("own_last_year"),
            window_sum("overall", horizon - 12, horizon - 12).alias(
                "overall_last_year"
            ),
        )

    # Weight each month's year-over-year growth by the smaller volume, which limits its reliability.
    weight = when(col("year_ago") > 0, least("overall", "year_ago"))
    log_growth = log(try_divide("overall", "year_ago"))
    growth = exp(
        try_divide(window_sum(weight * log_growth, -6, -1), window_sum(weight, -6, -1))
    )
    seasonal_exprs = {
        "same_month_last_year": "own_last_year",
        "share_of_last_year": "share * overall_last_year",
        "share_with_growth": "share * overall_last_year * growth",
    }
    return (
        demand_df.join(
            demand_df.groupBy("month").agg(F.sum("own").alias("overall")), "month"
        )
        .withColumn("year_ago", window_sum("overall", -12, -12))
        .withColumns(
            {
                "recent_average": default_if_null(
                    avg("own").over(window.rangeBetween(-6, -1))
                ),
                "share": try_divide(
                    window_sum("own", -12, -1), window_sum("overall", -12, -1)
                ),
                "growth": default_if_null(growth, 1),
                "targets": array(
                    [build_target(horizon) for horizon in range(FORECAST_MONTHS)]
                ),
            }
        )
        .select(
            "category_id",
            "month",
            "recent_average",
            "share",
            "growth",
            inline("targets"),
        )
        .withColumns(
            {
                name: coalesce(expr(sql), "recent_average")
                for name, sql in seasonal_exprs.items()
            }
        )
    )


def _fit_ensemble_weights(backtest_df: DataFrame) -> dict[str, float]:
    """Fit the ensemble by weighted least squares, with the priors added as pseudo-observations.

    Sample weights account for variance growing with volume. A month's samples have a total weight
    of about 1, which decays with a half-life of one year.
    """
    scale_sql = f"(recent_average + 1) * greatest(overall_then, overall_last_year) * {FORECAST_MONTHS}"
    train_df = backtest_df.filter(
        "recent_average > 0 AND label IS NOT NULL AND overall_last_year > 0"
    )
    train_df = train_df.selectExpr(
        *PRIOR_WEIGHTS, "label", f"pow(2, month / 12) / ({scale_sql}) AS weight"
    )

    zeros = dict.fromkeys(PRIOR_WEIGHTS, 0)
    ones = dict.fromkeys(PRIOR_WEIGHTS, 1)
    prior_rows = [ones | {"label": 1, "weight": WEIGHT_SUM_PRIOR_STRENGTH}]
    for name, prior in PRIOR_WEIGHTS.items():
        prior_rows.append(
            zeros | {name: 1, "label": prior, "weight": WEIGHT_PRIOR_STRENGTH}
        )
    schema = columns(**dict.fromkeys(train_df.columns, DOUBLE))
    train_df = train_df.union(
        create_report_df(train_df.sparkSession, prior_rows, schema)
    )

    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*PRIOR_WEIGHTS)))
    )
    return dict(zip(PRIOR_WEIGHTS, model.coefficients.toArray().tolist()))


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return a six-month unit demand forecast for a dataset's categories, alongside actuals."""
    return forecast_demand(Star.of_dataset(spark, data_dir), cutoff)
