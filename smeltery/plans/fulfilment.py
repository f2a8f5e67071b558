"""Order fact table: one row per order, with its customer, milestone dates and fulfilment status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from smeltery.functions.amounts import total
from smeltery.functions.text import normalize_key
from smeltery.operators.joins import skew_join
from smeltery.plans.gold import Star
from smeltery.schemas import SALES
from smeltery.sources.scratch import materialize


def aggregate_orders(star: Star) -> DataFrame:
    """Aggregate sales lines to one row per order number, ignoring case and trailing spaces.

    Each order gets the customer with the most lines, with ties going to the lowest id. ``on_time``
    is false if any line shipped late, and otherwise null if any line lacks a ship or due date.
    """
    order_number = normalize_key("sls_ord_num")
    customer_id = col("sls_cust_id").alias("customer_id")
    lines_df = star.silver[SALES].filter("sls_ord_num IS NOT NULL")
    per_customer_df = lines_df.groupBy(
        order_number.alias("order_number"), customer_id
    ).agg(
        F.min("sls_order_dt").alias("ordered"),
        F.max("sls_due_dt").alias("due"),
        F.min("sls_ship_dt").alias("first_shipped"),
        F.max("sls_ship_dt").alias("last_shipped"),
        count("*").alias("lines"),
        expr("count_if(sls_ship_dt IS NULL)").alias("open"),
        expr("count_if(sls_ship_dt > sls_due_dt)").alias("late"),
        expr("count_if(sls_ship_dt <= sls_due_dt)").alias("punctual"),
        total("sls_sales").alias("amount"),
    )
    # Bitwise NOT reverses the sort order of ids without overflowing.
    customer_rank_expr = "if(customer_id IS NULL, NULL, struct(lines, ~customer_id))"
    orders_df = per_customer_df.groupBy("order_number").agg(
        expr(f"max_by(customer_id, {customer_rank_expr}) AS customer_id"),
        expr("min(ordered) AS order_date"),
        expr("max(due) AS due_date"),
        expr("min(first_shipped) AS first_ship_date"),
        expr("if(sum(open) = 0, max(last_shipped), NULL) AS completed_date"),
        expr("sum(lines) AS line_count"),
        expr("sum(open) AS open_lines"),
        expr("sum(amount) AS sales_amount"),
        expr(
            "if(sum(late) > 0, false, nullif(sum(punctual) = sum(lines), false)) AS on_time"
        ),
    )
    customer_keys_df = star.dim_customers.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key")
    )
    joined_df = skew_join(
        orders_df,
        materialize(customer_keys_df),
        "customer_id",
        "customer_id",
        keys_like=lines_df.select(customer_id),
    )
    return joined_df.select(
        *orders_df.columns[:2], "customer_key", *orders_df.columns[2:]
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's orders with their customer, dates, sales amount and on-time flag."""
    return aggregate_orders(Star.of_dataset(spark, data_dir))
