"""Registry of the streaming jobs that the CLI can run on new files in a dataset folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.incremental.merges import contact_table
from smeltery.plans.views import read_star_snapshot
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES, STAGED_CONTACTS
from smeltery.sources.dataset import stream_table
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import master_data, sales_lines


def _stream_contacts(
    warehouse: Warehouse, changes: DataFrame, every: str | None
) -> StreamingQuery:
    return master_data.upsert_contacts_stream(
        warehouse, contact_table(warehouse).read(), changes, every
    )


def _stream_fact(
    warehouse: Warehouse, raw_sales: DataFrame, every: str | None
) -> StreamingQuery:
    dimensions = sales_lines.get_or_create_static_dimensions(
        warehouse, read_star_snapshot(warehouse)
    )
    return sales_lines.append_fact_stream(warehouse, raw_sales, *dimensions, every)


# Maps each stream name to the function that starts its query and to its source tables.
STREAMS = {
    "fact": (_stream_fact, [SALES]),
    "distinct-sales": (sales_lines.deduplicate_sales_stream, [SALES]),
    "daily-totals": (sales_lines.aggregate_daily_sales_stream, [SALES]),
    "sales-audit": (sales_lines.audit_sales_stream, [SALES]),
    "contacts": (_stream_contacts, [STAGED_CONTACTS]),
    "customers": (
        master_data.join_customer_streams,
        [CUSTOMERS, DEMOGRAPHICS, LOCATIONS],
    ),
}


def start_stream(
    warehouse: Warehouse, name: str, data_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the named streaming query on the Parquet files that land in a dataset folder."""
    start_query, tables = STREAMS[name]
    streams = [stream_table(warehouse.spark, data_dir, table) for table in tables]
    return start_query(warehouse, *streams, every=every)
