"""Revenue and fulfilment reports. Orphan rows are included under a null country or category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    first,
    grouping_id,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    sequence,
    try_divide,
    year,
)

from smeltery.functions.amounts import total, weighted_total
from smeltery.functions.dates import month_number, month_start, month_from_number
from smeltery.operators.balances import compute_daily_balances
from smeltery.operators.checks import any_of
from smeltery.operators.columns import filter_computed, union_all
from smeltery.operators.joins import salt_if_hot
from smeltery.plans.cleansing import silver_sales
from smeltery.plans.gold import Star
from smeltery.schemas import SALES
from smeltery.sources.dataset import SNAPSHOT_DATE
from smeltery.sources.scratch import materialize_with_metrics


def compute_sales_cube(star: Star) -> DataFrame:
    """Build a cube of lines, orders, units and revenue over order year, country and category.

    ``rolled_up`` is the grouping ID bitmask: 4 if year is rolled up, 2 for country, 1 for category.

    Nearly every order has a single year and country. These orders count once per category when
    grouping by category and once otherwise, so they are pre-aggregated before the cube. Only the
    remaining (``scattered``) orders need a distinct count across all eight grouping sets.

    Lines are shuffled once, by order number. Hot order keys are salted and treated as scattered.
    """
    dimensions = ["order_year", "country", "category"]
    input_columns = [
        "order_date",
        "country",
        "category",
        "order_number",
        "quantity",
        "sales_amount",
    ]
    lines = star.weighted_sales(*input_columns).withColumn(
        "order_year", year("order_date")
    )
    order_numbers = star.silver[SALES].select("sls_ord_num")
    lines = lines.withColumn("slice", salt_if_hot(lines, "order_number", order_numbers))

    order_window = Window.partitionBy("order_number", "slice").orderBy(*dimensions)
    full_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    needs_distinct_count = isnotnull("slice") | any_of(
        ~first(dimension)
        .over(full_window)
        .eqNullSafe(last(dimension).over(full_window))
        for dimension in ("order_year", "country")
    )
    flags = {
        "is_simple": ~needs_distinct_count,
        "is_first": row_number().over(order_window) == 1,
        "is_new_category": ~lag("category")
        .over(order_window)
        .eqNullSafe(col("category")),
    }
    partial_aggregates = (
        lines.withColumns(flags)
        .groupBy(*dimensions, expr("if(is_simple, NULL, order_number) AS scattered"))
        .agg(
            F.sum("weight").alias("line_count"),
            weighted_total("quantity").alias("quantity"),
            weighted_total("sales_amount").alias("sales_amount"),
            expr(
                "count_if(is_simple AND (is_first OR is_new_category)) AS orders_in_category"
            ),
            expr("count_if(is_simple AND is_first) AS orders"),
        )
    )
    sums = [
        F.sum(name).alias(name) for name in ("line_count", "quantity", "sales_amount")
    ]
    simple_order_count = expr(
        "if(grouping(category) = 0, sum(orders_in_category), sum(orders))"
    )
    return (
        partial_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            (simple_order_count + count_distinct("scattered")).alias("order_count"),
            *sums,
        )
        .select(
            "rolled_up",
            *dimensions,
            "line_count",
            "order_count",
            "quantity",
            "sales_amount",
        )
    )


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute monthly revenue per category from the first order to the last, zero-filling gaps.

    Includes year-to-date revenue, the prior year's same-month revenue and year-over-year ``growth``.
    """
    monthly_sales, month_range = materialize_with_metrics(
        star.weighted_sales("category", "order_date", "sales_amount")
        .transform(filter_computed, isnotnull("order_date"))
        .groupBy("category", month_number("order_date").alias("month"))
        .agg(weighted_total("sales_amount").alias("sales_amount")),
        first=F.min("month"),
        last=F.max("month"),
    )
    all_months = explode(
        sequence(lit(month_range["first"] or 0), lit(month_range["last"] or 0))
    )
    month_spine = (
        monthly_sales.select("category").distinct().withColumn("month", all_months)
    )
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", year("order_month")).orderBy("month")
    yoy_change = col("sales_amount") - col("prior_year_amount")
    return (
        union_all([monthly_sales, month_spine])
        .groupBy("category", "month", month_from_number("month").alias("order_month"))
        .agg(total("sales_amount").alias("sales_amount"))
        .withColumn("year_to_date", F.sum("sales_amount").over(ytd_window))
        .withColumn("prior_year_amount", lag("sales_amount", 12).over(category_window))
        .withColumn("growth", try_divide(yoy_change, "prior_year_amount"))
        .drop("month")
    )


def compute_shipping_performance(star: Star) -> DataFrame:
    """Compute late line counts and the mean and exact p90 days to ship per country and month.

    Excludes lines with a null date or an order date after the ship or due date. Lines are first
    aggregated into a histogram of days to ship, so the date range bounds each sorted group's size.
    """
    group_keys = ["country", "order_month"]
    duration_histogram = (
        star.weighted_sales("country", "order_date", "ship_date", "due_date")
        .transform(
            filter_computed, expr("order_date <= ship_date AND order_date <= due_date")
        )
        .groupBy(
            "country",
            month_start("order_date").alias("order_month"),
            datediff("ship_date", "order_date").alias("days"),
        )
        .agg(
            F.sum("weight").alias("lines"),
            expr("sum(if(ship_date > due_date, weight, 0))").alias("late"),
        )
    )
    window = Window.partitionBy(group_keys)
    reaches_p90 = 10 * F.sum("lines").over(window.orderBy("days")) >= 9 * F.sum(
        "lines"
    ).over(window)
    return (
        duration_histogram.withColumn("covers_most", reaches_p90)
        .groupBy(group_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_lines"),
            expr("sum(late) / sum(lines)").alias("late_share"),
            expr("sum(lines * days) / sum(lines)").alias("mean_days"),
            expr("min(days) FILTER (WHERE covers_most)").alias("p90_days"),
        )
    )


def compute_daily_backlog(sales: DataFrame, today: date) -> DataFrame:
    """Compute the daily backlog of unshipped and overdue silver lines through ``today``.

    Each line produces at most three deltas: when it is ordered, becomes overdue and ships.
    """
    intervals = (
        sales.groupBy("sls_order_dt", "sls_ship_dt", "sls_due_dt")
        .agg(count("sls_order_dt").alias("lines"), total("sls_sales").alias("amount"))
        .filter("lines > 0")
        .selectExpr(
            "lines",
            "amount",
            "sls_order_dt AS opens",
            "if(sls_ship_dt < sls_order_dt, sls_order_dt, sls_ship_dt) AS closes",
            "if(sls_due_dt < sls_order_dt, sls_order_dt, date_add(sls_due_dt, 1)) AS falls_due",
        )
        .withColumn(
            "overdue", expr("if(falls_due IS NULL OR closes <= falls_due, 0, lines)")
        )
    )
    deltas = intervals.selectExpr("""stack(3, opens,     lines,  amount,  0L,
                    falls_due, 0L,     0L,      overdue,
                    closes,    -lines, -amount, -overdue)
           AS (snapshot_date, open_lines, open_amount, overdue_lines)""")
    return compute_daily_balances(deltas, "snapshot_date", today)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sales by year, country and category, with all subtotals."""
    return compute_sales_cube(Star.of_dataset(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's monthly sales per category, with YTD totals and year-over-year growth."""
    return compute_monthly_trend(Star.of_dataset(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's shipping times and share of late lines by country and order month."""
    return compute_shipping_performance(Star.of_dataset(spark, data_dir))


def open_lines_daily(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a dataset's daily order backlog from its first order through ``today``."""
    return compute_daily_backlog(silver_sales(spark, data_dir), today)
