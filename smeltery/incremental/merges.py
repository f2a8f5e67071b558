"""Upserts of deliveries into bronze: matched rows are updated and unmatched rows are inserted.

A delivery with multiple rows for an existing key is rejected entirely, because the update would
be ambiguous. The conflicting keys are recorded in ``audit.<table>_refused``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from smeltery.functions import ColumnOrName
from smeltery.functions.text import normalize_key
from smeltery.incremental.staging import Delivery, iter_deliveries, stage
from smeltery.operators.columns import add_label_columns
from smeltery.operators.inspection import fits_broadcast
from smeltery.operators.merge import MergeConflict, upsert
from smeltery.operators.versions import keep_latest_per_key
from smeltery.plans.bronze import bronze_table
from smeltery.schemas import (
    BIGINT,
    CONTACT,
    CONTACTS,
    CUSTOMERS,
    INT,
    STAGED_CONTACTS,
    STAGED_CUSTOMERS,
    TEXT,
    columns,
)
from smeltery.sources.dataset import read_table
from smeltery.sources.keyed import KeyedTable
from smeltery.sources.scratch import materialize
from smeltery.sources.tables import Batch, StoredTable
from smeltery.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CONTACT_DETAILS = ["name", "email"]
REJECTION_SCHEMA = columns(batch_no=INT, key=TEXT, batch_rows=BIGINT)


def contact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the bronze table of customer contacts."""
    return warehouse.table("bronze", CONTACTS, CONTACT)


def rejection_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return the audit table of conflicting keys from rejected deliveries to ``table_name``."""
    return warehouse.table("audit", f"{table_name}_refused", REJECTION_SCHEMA)


def merge_contact_batch(warehouse: Warehouse, delivery: Delivery, batch_no: int) -> str:
    """Upsert names and emails by customer ID, ignoring case and trailing spaces in the ID.

    Returns ``merged``, ``refused``, or ``skipped`` if this batch or a later one was already seen.
    """
    target = contact_table(warehouse)
    merge_key = normalize_key("customerid")
    return _merge(
        warehouse, CONTACTS, target, delivery, batch_no, merge_key, CONTACT_DETAILS
    )


def merge_customer_batch(
    warehouse: Warehouse, delivery: Delivery, batch_no: int
) -> str:
    """Upsert full customer records by ID and return a status like :func:`merge_contact_batch`."""
    target = bronze_table(warehouse, CUSTOMERS)
    merge_key, *update_cols = target.schema.names
    return _merge(
        warehouse, CUSTOMERS, target, delivery, batch_no, merge_key, update_cols
    )


def _merge(
    warehouse: Warehouse,
    table_name: str,
    target: KeyedTable,
    delivery: Delivery,
    batch_no: int,
    merge_key: ColumnOrName,
    update_cols: Sequence[str],
) -> str:
    batch = Batch("merge", batch_no)
    if target.includes(batch):
        return "skipped"
    staged_df = stage(warehouse, table_name, delivery)
    try:
        # For a small table, a full rewrite is faster than a key lookup.
        if fits_broadcast(target.read()):
            target.rewrite(
                lambda target_df: upsert(target_df, staged_df, merge_key, update_cols),
                batch=batch,
            )
        else:
            target.put(
                upsert(
                    materialize(target.rows_like(staged_df)),
                    staged_df,
                    merge_key,
                    update_cols,
                ),
                batch,
            )
    except MergeConflict as conflict:
        log.warning("batch %d of %s was refused: %s", batch_no, table_name, conflict)
        rejection_table(warehouse, table_name).append(
            add_label_columns(conflict.keys, batch_no=batch_no), batch
        )
        target.commit(batch=batch)
        return "refused"
    return "merged"


def merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or reject each staged delivery in order and return the resulting contacts."""
    warehouse = Warehouse.scratch(spark)
    target = contact_table(warehouse)
    target.replace(read_table(spark, data_dir, CONTACTS))
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_CONTACTS):
        merge_contact_batch(warehouse, batch_df, batch_no)
    return target.read()


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or reject each staged delivery in order and return bronze customers."""
    warehouse = Warehouse.scratch(spark)
    target = bronze_table(warehouse, CUSTOMERS)
    target.replace(read_table(spark, data_dir, CUSTOMERS))
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_CUSTOMERS):
        merge_customer_batch(warehouse, batch_df, batch_no)
    return target.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts after upserting each customer's latest staged change in one merge."""
    merge_key = normalize_key("customerid")
    staged_df = read_table(spark, data_dir, STAGED_CONTACTS)
    tie_break = [desc("batch_no"), *CONTACT_DETAILS, "customerid"]
    latest_df = keep_latest_per_key(
        staged_df.filter(merge_key.isNotNull()), [merge_key], "updatedate", tie_break
    )
    changes_df = latest_df.unionByName(staged_df.filter(merge_key.isNull()))
    return upsert(
        read_table(spark, data_dir, CONTACTS), changes_df, merge_key, CONTACT_DETAILS
    )
