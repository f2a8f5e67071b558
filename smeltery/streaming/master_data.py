"""Streaming jobs that maintain the current contacts and enriched customer records.

Each micro-batch recomputes only the keys it contains, using both existing and incoming rows, so
the result does not depend on arrival order. Each streaming job accepts ``every``, the trigger
interval described in :func:`run_stream`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.text import normalize_key
from smeltery.incremental.arrivals import load_feed_batch
from smeltery.operators.columns import create_empty_df, union_all
from smeltery.operators.joins import anti_join
from smeltery.operators.versions import keep_latest_per_key
from smeltery.plans.cleansing import cleanse
from smeltery.plans.gold import build_customer_rows
from smeltery.plans.silver import silver_table
from smeltery.schemas import (
    BRONZE,
    CONTACTS,
    CUSTOMER_DETAILS,
    CUSTOMERS,
    DATASET,
    DEMOGRAPHICS,
    LOCATIONS,
    STAGED_CONTACTS,
)
from smeltery.session import map_concurrently
from smeltery.sources.dataset import SNAPSHOT_DATE, Layer, read_table, stream_table
from smeltery.sources.keyed import NORMALIZED_KEY, KeyedTable
from smeltery.sources.scratch import materialize
from smeltery.sources.tables import Batch, StoredTable
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import run_stream

ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS)


def current_contacts_table(warehouse: Warehouse) -> KeyedTable:
    """``silver.current_contacts``: latest contact, update time and batch per customer number."""
    return warehouse.table("silver", "current_contacts", DATASET[STAGED_CONTACTS])


def keyless_contacts_table(warehouse: Warehouse) -> StoredTable:
    """``audit.contacts_without_key``: contact rows with a null customer key."""
    return warehouse.table("audit", "contacts_without_key", DATASET[STAGED_CONTACTS])


def current_customers_table(warehouse: Warehouse) -> KeyedTable:
    """``gold.current_customers``: customer dimension rows without surrogate keys."""
    return warehouse.table("gold", "current_customers", CUSTOMER_DETAILS)


def upsert_contacts_stream(
    warehouse: Warehouse,
    initial_contacts: DataFrame,
    changes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest contact per customer number, ordered by update time, then batch number.

    ``initial_contacts`` are merged first, once. They have no update time or batch number, so any
    change takes precedence over them.
    """
    table = current_contacts_table(warehouse)
    keyless_table = keyless_contacts_table(warehouse)
    key = "customerid"

    def get_latest_contacts(contacts: DataFrame) -> DataFrame:
        tie_breakers = [desc_nulls_last("batch_no"), "name", "email"]
        return keep_latest_per_key(contacts, [key], "updatedate", tie_breakers)

    def upsert_batch(contacts: DataFrame, batch: Batch) -> None:
        keyless_table.append(contacts.filter(isnull(key)), batch)
        valid_df = contacts.filter(isnotnull(key)).withColumn(key, normalize_key(key))
        if not table.includes(batch):
            table.put(
                get_latest_contacts(table.rows_like(valid_df).unionByName(valid_df)),
                batch,
            )

    initial_changes = union_all(
        [create_empty_df(warehouse.spark, table.schema), initial_contacts]
    )
    upsert_batch(initial_changes, Batch("starting_contacts", 0))
    return run_stream(warehouse, "contacts", changes, upsert_batch, every)


def join_customer_streams(
    warehouse: Warehouse,
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join three raw streams into the current customers table, regardless of arrival order.

    Each source is persisted to bronze and silver so that rows can join with matches arriving at
    any later time. A customer's rows are rebuilt when a new record arrives for that customer, or
    a new ERP row for their customer number.
    """
    streams = {CUSTOMERS: customers, DEMOGRAPHICS: demographics, LOCATIONS: locations}
    target = current_customers_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.includes(batch):
            return
        raw = {
            feed: batch_df.filter(isnotnull(feed)).select(f"{feed}.*")
            for feed in streams
        }

        def load_feed(feed: str) -> None:
            load_feed_batch(warehouse, feed, raw[feed], batch, today)

        map_concurrently(warehouse.spark, load_feed, streams)
        silver = {feed: silver_table(warehouse, feed) for feed in streams}
        silver_dfs = [table.read() for table in silver.values()]
        sources = (
            _get_affected_customer_rows(raw, silver) if target.exists() else silver_dfs
        )
        target.put(build_customer_rows(*sources), batch)

    # Union the three streams, wrapping each row in a struct column named after its feed.
    combined_stream = union_all(
        df.select(struct(BRONZE[feed].names).alias(feed))
        for feed, df in streams.items()
    )
    return run_stream(
        warehouse, "customer_sources", combined_stream, process_batch, every
    )


def _get_affected_customer_rows(
    raw: Layer, silver: dict[str, KeyedTable]
) -> list[DataFrame]:
    """Return the silver customers affected by the ``raw`` rows, and their matching ERP rows."""
    erp_keys = union_all(cleanse(feed, raw[feed]).select("cid") for feed in ERP_FEEDS)
    erp_matches = silver[CUSTOMERS].rows_with(
        erp_keys.select(normalize_key("cid").alias(NORMALIZED_KEY))
    )
    erp_only = anti_join(erp_matches, raw[CUSTOMERS], "cst_id", nulls_match=True)
    affected = materialize(
        silver[CUSTOMERS].rows_like(raw[CUSTOMERS]).unionByName(erp_only)
    )
    customer_keys = affected.select(normalize_key("cst_key").alias(NORMALIZED_KEY))
    return [affected, *(silver[feed].rows_with(customer_keys) for feed in ERP_FEEDS)]


def stream_merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's staged changes into its contacts and return the merged contacts."""
    warehouse = Warehouse.scratch(spark)
    changes = stream_table(spark, data_dir, STAGED_CONTACTS)
    upsert_contacts_stream(warehouse, read_table(spark, data_dir, CONTACTS), changes)
    return current_contacts_table(warehouse).read().drop("batch_no")


def stream_customer_sources(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Stream a dataset's CRM feed and both ERP feeds and return the current customers."""
    warehouse = Warehouse.scratch(spark)
    streams = [stream_table(spark, data_dir, name) for name in (CUSTOMERS, *ERP_FEEDS)]
    join_customer_streams(warehouse, *streams, today=today)
    return current_customers_table(warehouse).read()
