"""Customer purchase behavior and retention reports.

Sales are aggregated to one row per customer and order, day or month before any sort, so
high-volume customers do not cause data skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import age_on, month_number, month_from_number
from smeltery.operators.balances import compute_daily_balances
from smeltery.operators.columns import filter_computed, project
from smeltery.operators.inspection import estimate_num_partitions
from smeltery.operators.joins import NUM_SALT_BUCKETS, enrich, salt_if_hot, skew_join
from smeltery.operators.quantiles import get_values_at_ranks
from smeltery.plans.cleansing import silver_sales
from smeltery.plans.gold import Star
from smeltery.schemas import SALES
from smeltery.session import run_in_parallel
from smeltery.sources.dataset import SNAPSHOT_DATE
from smeltery.sources.scratch import materialize

ACTIVITY_PERIODS = (1, 30, 365)
TOP_SCORE = 5


def filter_dated_purchases(sales: DataFrame) -> DataFrame:
    """Keep silver lines with a customer ID and order date, even if the customer is not in the CRM."""
    return filter_computed(
        sales.filter("sls_cust_id IS NOT NULL"), isnotnull("sls_order_dt")
    )


def compute_lifetime_metrics(star: Star, today: date) -> DataFrame:
    """Compute age and lifetime order and spend metrics for every customer dimension row."""
    dim_customers, customer_totals = run_in_parallel(
        star.spark,
        lambda: star.dim_customers,
        lambda: materialize(_aggregate_sales_by_customer(star)),
    )
    age = age_on("birthdate", today).alias("age")
    customers = dim_customers.select(
        "customer_key", "customer_id", "country", "gender", age
    )
    return (
        skew_join(customers, customer_totals, "customer_id", "sls_cust_id")
        .fillna(0, ["order_count", "product_count", "sales_amount"])
        .withColumn("average_order_value", try_divide("sales_amount", "order_count"))
    )


def _aggregate_sales_by_customer(star: Star) -> DataFrame:
    """Aggregate sales by customer ID.

    Customer dimension rows with the same ID have the same sales, so that join is skipped. Lines
    are aggregated only after repartitioning, which bounds task size. Hot customer keys are salted
    into buckets with disjoint orders and products, so the distinct counts can be summed.
    """
    sales = star.silver[SALES].filter("sls_cust_id IS NOT NULL")
    num_partitions = estimate_num_partitions(star.spark, sales.count())
    lines = enrich(
        sales,
        star.dim_product,
        "sls_prd_key",
        "product_number",
        ["product_key"],
        partitions=num_partitions,
    )
    is_hot_key = salt_if_hot(
        lines, "sls_cust_id", sales.select("sls_cust_id")
    ).isNotNull()
    # Explode each hot-key line into two rows: one salted by order and one salted by product.
    row_types = when(is_hot_key, lit(["order", "product"])).otherwise(lit(["both"]))
    row_type = col("share")
    salt_columns = ["sls_ord_num", "product_key"]
    excluded_row_types = {
        "sls_ord_num": "product",
        "sls_sales": "product",
        "product_key": "order",
    }
    masked_columns = {
        name: when(row_type != excluded, col(name))
        for name, excluded in excluded_row_types.items()
    }
    partial_aggregates = (
        lines.withColumn("share", explode(row_types))
        .withColumns(masked_columns)
        .withColumn(
            "slice",
            when(
                row_type != "both", pmod(xxhash64(*salt_columns), lit(NUM_SALT_BUCKETS))
            ),
        )
        .repartition(num_partitions, "sls_cust_id", "slice")
        .groupBy("sls_cust_id", "slice")
        .agg(
            size(collect_set("sls_ord_num")).alias("order_count"),
            size(collect_set("product_key")).alias("product_count"),
            F.sum("sls_sales").alias("sales_amount"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
    )
    return partial_aggregates.groupBy("sls_cust_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("order_count", "product_count", "sales_amount")
        ),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    customer_months = (
        filter_dated_purchases(sales)
        .groupBy("sls_cust_id", month_number("sls_order_dt").alias("month"))
        .agg(total("sls_sales").alias("sales_amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("sls_cust_id")))
    )
    cohort_activity = customer_months.groupBy(
        month_from_number("cohort").alias("cohort_month"),
        expr("month - cohort").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "sales_amount",
    )


def compute_rolling_active_customers(sales: DataFrame, today: date) -> DataFrame:
    """Compute exact active customer counts per rolling window for each day through ``today``.

    Each order date opens an activity interval that ends when the window expires or at the
    customer's next order date. A customer's intervals never overlap, so the number of open
    intervals equals the distinct customer count.
    """
    order_days = (
        filter_dated_purchases(sales)
        .selectExpr("sls_cust_id", "sls_order_dt AS day")
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("sls_cust_id").orderBy("day"))

    def build_delta(day: Column, delta_by_period: dict[int, int]) -> Column:
        fields = [
            lit(delta_by_period.get(days, 0)).alias(f"active_{days}d")
            for days in ACTIVITY_PERIODS
        ]
        return struct(day.alias("report_date"), *fields)

    start_delta = build_delta(col("day"), dict.fromkeys(ACTIVITY_PERIODS, 1))
    end_deltas = [
        build_delta(least("next_day", date_add("day", days)), {days: -1})
        for days in ACTIVITY_PERIODS
    ]
    deltas = order_days.withColumn("next_day", next_day).select(
        inline(array(start_delta, *end_deltas))
    )
    return compute_daily_balances(deltas, "report_date", today)


def compute_rfm_metrics(sales: DataFrame, today: date) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend as of ``today``."""
    return (
        sales.filter("sls_cust_id IS NOT NULL")
        .transform(filter_computed, col("sls_order_dt") <= today)
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(today), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("order_count"),
            total("sls_sales").alias("sales_amount"),
        )
    )


def compute_rfm_scores(sales: DataFrame, today: date) -> DataFrame:
    """Add a quintile score from 1 to 5 for each metric from :func:`compute_rfm_metrics`.

    A customer outranks k quintiles exactly when their value is better than the value at that rank.
    Four exact thresholds per metric therefore replace a global ranking, and ties get equal scores.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, today))
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("sales_amount"),
    }
    quintile_ranks = {
        f"cut_{quintile}": f"({quintile} * group_rows + {TOP_SCORE - 1}) div {TOP_SCORE}"
        for quintile in range(1, TOP_SCORE)
    }
    unpivoted = project(rfm_metrics, score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    threshold_rows = get_values_at_ranks(
        unpivoted, ["score"], "merit", quintile_ranks
    ).collect()
    thresholds = {score: values for score, *values in threshold_rows}
    return rfm_metrics.withColumns(
        {
            score: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                lit(1),
            )
            for score, metric in score_inputs.items()
        }
    )


def customer_report(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a dataset's customers with country, gender, age and lifetime orders and spend."""
    return compute_lifetime_metrics(Star.of_dataset(spark, data_dir), today)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's monthly cohort retention rates."""
    return compute_cohort_retention(silver_sales(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a dataset's daily distinct buyer counts over trailing 1, 30 and 365-day windows."""
    return compute_rolling_active_customers(silver_sales(spark, data_dir), today)


def rfm_scores(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) quintile scores for a dataset's buyers."""
    return compute_rfm_scores(silver_sales(spark, data_dir), today)
