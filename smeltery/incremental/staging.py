"""Staging tables, each holding the delivery currently being processed for a feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.schemas import (
    BRONZE,
    CONTACT_CHANGE,
    CONTACTS,
    CUSTOMERS,
    SALES,
    STAGED_CUSTOMERS,
)
from smeltery.sources.dataset import read_table
from smeltery.sources.feeds import read_feed
from smeltery.sources.tables import StoredTable
from smeltery.sources.warehouse import Warehouse

# Delivery schemas, keyed by target table name.
DELIVERY_SCHEMAS = {
    CUSTOMERS: BRONZE[CUSTOMERS],
    CONTACTS: CONTACT_CHANGE,
    SALES: BRONZE[SALES],
}

# An incoming batch of rows: a DataFrame, or the path to a CSV file with a header.
Delivery = DataFrame | str


def staging_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return the staging table for deliveries to ``table_name``."""
    return warehouse.table("staging", table_name, DELIVERY_SCHEMAS[table_name])


def stage(warehouse: Warehouse, table_name: str, delivery: Delivery) -> DataFrame:
    """Create or overwrite ``staging.<table_name>`` with ``delivery`` and return the staged rows."""
    staging = staging_table(warehouse, table_name)
    if isinstance(delivery, str):
        delivery = read_feed(warehouse.spark, delivery, staging.schema)
    staging.replace(delivery)
    return staging.read()


def iter_deliveries(
    spark: SparkSession, data_dir: str, table_name: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's batch number and rows from a dataset's ``stg_`` table, oldest first."""
    staged_df = read_table(spark, data_dir, table_name)
    for (batch_no,) in sorted(staged_df.select("batch_no").distinct().collect()):
        yield batch_no, staged_df.filter(col("batch_no") == batch_no).drop("batch_no")


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each customer delivery in order and return the staged rows (the last delivery only)."""
    warehouse = Warehouse.scratch(spark)
    for _, batch_df in iter_deliveries(spark, data_dir, STAGED_CUSTOMERS):
        stage(warehouse, CUSTOMERS, batch_df)
    return staging_table(warehouse, CUSTOMERS).read()
