"""Streaming ingestion of any feed into its bronze and silver tables, which back the gold views.

Each streaming job accepts ``every``, the trigger interval described in :func:`run_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltery.incremental.arrivals import load_feed_batch
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.plans.bronze import LINE_FORMATS, quarantine_table
from smeltery.plans.silver import silver_table
from smeltery.schemas import (
    CUSTOMERS,
    LOAD_TIME_COLUMN,
    PRODUCTS,
    SALES,
    STAGED_CUSTOMERS,
)
from smeltery.sources import feeds
from smeltery.sources.dataset import stream_table
from smeltery.sources.tables import Batch
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import run_stream


def ingest_feed(
    warehouse: Warehouse, feed: str, raw_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of typed rows for a feed.

    A late-arriving customer record is processed but never overwrites a newer one. A late-arriving
    product version is inserted into the history and shortens the previous version's validity.
    """

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        load_feed_batch(warehouse, feed, batch_df, batch)

    return run_stream(warehouse, f"{feed}_rows", raw_stream, load_batch, every)


def ingest_feed_files(
    warehouse: Warehouse, feed: str, feed_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each feed file that lands under ``feed_dir`` exactly once.

    Malformed lines are quarantined in ``bronze.rejected_lines``.
    """
    quarantine = quarantine_table(warehouse)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed = feeds.parse_feed(batch_df, LINE_FORMATS[feed], feed_dir)
        quarantine.append(add_label_columns(parsed.rejected, feed=feed), batch)
        load_feed_batch(warehouse, feed, parsed.rows, batch)

    file_stream = feeds.scan_feed_stream(warehouse.spark, feed_dir, feed)
    return run_stream(warehouse, f"{feed}_files", file_stream, load_batch, every)


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's sales feed files through bronze and return the silver sales."""
    warehouse = Warehouse.scratch(spark)
    ingest_feed_files(warehouse, SALES, feeds.restore_feeds(spark, data_dir, SALES))
    return silver_table(warehouse, SALES).read().drop(LOAD_TIME_COLUMN)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's loaded and staged customer records and return the silver customers."""
    warehouse = Warehouse.scratch(spark)
    streams = [
        stream_table(spark, data_dir, name) for name in (CUSTOMERS, STAGED_CUSTOMERS)
    ]
    ingest_feed(warehouse, CUSTOMERS, union_all(streams))
    return silver_table(warehouse, CUSTOMERS).read().drop(LOAD_TIME_COLUMN)


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's product versions and return the product history."""
    warehouse = Warehouse.scratch(spark)
    ingest_feed(warehouse, PRODUCTS, stream_table(spark, data_dir, PRODUCTS))
    return silver_table(warehouse, PRODUCTS).read().drop(LOAD_TIME_COLUMN)
