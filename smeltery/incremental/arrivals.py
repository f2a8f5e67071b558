"""Incremental loads of any feed through bronze into silver.

Silver ends up matching a full load from bronze, regardless of how the incoming rows were ordered
or batched, and the gold views reflect the result.
"""

from datetime import date

from pyspark.sql import DataFrame

from smeltery.plans.bronze import bronze_table
from smeltery.plans.silver import build_silver_rows, silver_table
from smeltery.schemas import CUSTOMERS, PRODUCTS
from smeltery.sources.tables import Batch
from smeltery.sources.warehouse import Warehouse


def load_feed_batch(
    warehouse: Warehouse,
    feed: str,
    raw_df: DataFrame,
    batch: Batch,
    today: date | None = None,
) -> None:
    """Idempotently append ``raw_df`` to a feed's bronze table and update its silver table.

    Versions of a customer or product depend on each other, so each incoming key is reprocessed
    together with its existing rows. Other feeds are cleansed row by row. Bronze commits last, so
    its commit marks the batch as complete.
    """
    bronze = bronze_table(warehouse, feed)
    silver = silver_table(warehouse, feed)
    if bronze.includes(batch):
        return
    written = bronze.write(raw_df)
    incoming_df = bronze.read(written)
    if feed in (CUSTOMERS, PRODUCTS):
        silver.put(
            build_silver_rows(
                feed, bronze.rows_like(incoming_df).unionByName(incoming_df)
            ),
            batch,
        )
    else:
        silver.append(build_silver_rows(feed, incoming_df, today), batch)
    bronze.commit(added=written, batch=batch)
