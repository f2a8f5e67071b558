"""End-to-end incremental loads of customer and order deliveries, from staging to gold."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from smeltery.incremental.appends import append_customers_through_silver
from smeltery.incremental.orders import apply_resent_orders, replace_orders
from smeltery.incremental.staging import Delivery, iter_deliveries
from smeltery.operators.columns import add_label_columns
from smeltery.plans.bronze import bronze_table
from smeltery.plans.loading import LoadError
from smeltery.plans.silver import refresh_silver
from smeltery.plans.views import GOLD_VIEWS, publish_star
from smeltery.schemas import (
    BIGINT,
    CUSTOMERS,
    INT,
    SALES,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    columns,
)
from smeltery.session import map_concurrently, clone_session
from smeltery.sources.dataset import SNAPSHOT_DATE, SNAPSHOT_TIME, read_bronze
from smeltery.sources.tables import Batch, StoredTable
from smeltery.sources.warehouse import Warehouse

METRICS_SCHEMA = columns(
    batch_no=INT,
    customer_rows=BIGINT,
    product_rows=BIGINT,
    fact_rows=BIGINT,
    orphan_rows=BIGINT,
    sales_amount=BIGINT,
    customer_key_sum=BIGINT,
)

# (batch_no, customers, orders). Either customers or orders may be None.
NumberedDelivery = tuple[int, Delivery | None, Delivery | None]


def apply_delivery(
    warehouse: Warehouse,
    batch_no: int,
    customers: Delivery | None,
    orders: Delivery | None,
) -> None:
    """Append a delivery's new customers and replace its orders. Gold views reflect both immediately.

    Idempotent: a rerun, including after an interruption, only completes the unfinished work.

    Raises:
        LoadError: If a load fails. The error identifies the batch and table.
    """
    has_bronze_sales = bronze_table(warehouse, SALES).exists()
    loads_by_table = {
        CUSTOMERS: (append_customers_through_silver, customers),
        SALES: (apply_resent_orders if has_bronze_sales else replace_orders, orders),
    }

    def load_table(table_name: str) -> None:
        load_fn, delivery = loads_by_table[table_name]
        try:
            if delivery is not None:
                load_fn(warehouse, delivery, batch_no)
        except Exception as exc:
            raise LoadError(f"silver.{table_name}", exc, batch_no) from exc

    map_concurrently(warehouse.spark, load_table, loads_by_table)


def metrics_table(warehouse: Warehouse) -> StoredTable:
    """Return ``audit.gold_measurements``: gold view metrics at baseline and after each delivery."""
    return warehouse.table("audit", "gold_measurements", METRICS_SCHEMA)


def apply_and_measure(
    warehouse: Warehouse,
    deliveries: Iterable[NumberedDelivery],
    reader_session: SparkSession,
) -> DataFrame:
    """Apply deliveries in order, recording gold metrics from ``reader_session`` after each one.

    A restarted run skips deliveries whose metrics are already recorded.
    """
    publish_star(warehouse)
    metrics = metrics_table(warehouse)
    customer_view, product_view, fact_view = (
        warehouse.sql_name("gold", name) for name in GOLD_VIEWS
    )
    metrics_query = f"""
        SELECT (SELECT count(*) FROM {customer_view}) AS customer_rows,
               (SELECT count(*) FROM {product_view}) AS product_rows,
               count(*) AS fact_rows,
               count_if(customer_key IS NULL OR product_key IS NULL) AS orphan_rows,
               coalesce(sum(sales_amount), 0) AS sales_amount,
               coalesce(sum(customer_key), 0) AS customer_key_sum
        FROM {fact_view}"""
    metrics.create_if_absent(
        add_label_columns(reader_session.sql(metrics_query), batch_no=None)
    )
    for batch_no, *table_deliveries in deliveries:
        batch = Batch("deliveries", batch_no)
        if not metrics.includes(batch):
            apply_delivery(warehouse, batch_no, *table_deliveries)
            metrics.append(
                add_label_columns(reader_session.sql(metrics_query), batch_no=batch_no),
                batch,
            )
    return metrics.read()


def read_staged_deliveries(
    spark: SparkSession, data_dir: str
) -> list[NumberedDelivery]:
    """Return a dataset's staged customers and orders, paired by batch number, oldest first."""
    customers = dict(iter_deliveries(spark, data_dir, STAGED_CUSTOMERS))
    orders = dict(iter_deliveries(spark, data_dir, STAGED_SALES))
    return [
        (n, customers.get(n), orders.get(n))
        for n in sorted(customers.keys() | orders.keys())
    ]


def updatable_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a dataset's bronze customers and silver layer."""
    warehouse = Warehouse.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    bronze_table(warehouse, CUSTOMERS).replace(bronze[CUSTOMERS])
    refresh_silver(warehouse, bronze, SNAPSHOT_DATE, SNAPSHOT_TIME, sales_by_month=True)
    return warehouse


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold metrics at baseline and after each delivery, queried from a separate session."""
    warehouse = updatable_warehouse(spark, data_dir)
    return apply_and_measure(
        warehouse, read_staged_deliveries(spark, data_dir), clone_session(spark)
    )
