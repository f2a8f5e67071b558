"""Silver layer: definitions of the six cleansed tables and their full load."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smeltery.operators.columns import (
    count_null_cells,
    create_report_df,
    add_load_timestamp,
)
from smeltery.plans.cleansing import cleanse, cleanse_with_raw
from smeltery.plans.loading import PendingWrite, refresh_layer, write_with_metrics
from smeltery.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LOAD_TIME_COLUMN,
    PRODUCTS,
    SALES,
    SILVER,
    TEXT,
    TIMESTAMP,
    columns,
    extend_schema,
)
from smeltery.sources.dataset import SNAPSHOT_DATE, SNAPSHOT_TIME, Layer, read_bronze
from smeltery.sources.divisions import by_month
from smeltery.sources.tables import StoredTable
from smeltery.sources.warehouse import Warehouse

REPORT_SCHEMA = columns(
    table_name=TEXT,
    bronze_rows=BIGINT,
    row_count=BIGINT,
    null_cells=BIGINT,
    dwh_create_date=TIMESTAMP,
    seconds=DOUBLE,
)


def silver_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the silver table for a feed, with the load timestamp as its last column."""
    return warehouse.table(
        "silver", name, extend_schema(SILVER[name], **{LOAD_TIME_COLUMN: TIMESTAMP})
    )


def tracked_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return :func:`silver_table` with the schema that incremental loads write.

    These loads also store each row's source ``batch_no``, which is hidden from other readers.
    """
    schema = extend_schema(SILVER[name], batch_no=INT, **{LOAD_TIME_COLUMN: TIMESTAMP})
    return warehouse.table("silver", name, schema)


def read_tracked(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a feed's silver rows with their source ``batch_no``, or 0 for rows without one."""
    return (
        tracked_table(warehouse, name)
        .read()
        .drop(LOAD_TIME_COLUMN)
        .fillna(0, ["batch_no"])
    )


def build_silver_rows(
    name: str,
    raw_df: DataFrame,
    today: date | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Cleanse a feed's raw rows and add the load timestamp for its silver table."""
    # Product versions are matched on the full raw key, which the cleansed columns do not preserve.
    cleanse_fn = cleanse_with_raw if name == PRODUCTS else cleanse
    return add_load_timestamp(cleanse_fn(name, raw_df, today), loaded_at)


def refresh_silver(
    warehouse: Warehouse,
    bronze: Layer | None = None,
    today: date | None = None,
    loaded_at: datetime | None = None,
    sales_by_month: bool = False,
) -> DataFrame:
    """Overwrite all six silver tables with cleansed, timestamped rows and return a load report.

    ``bronze`` defaults to the warehouse's bronze layer; ``today`` and ``loaded_at`` default to now.
    Published gold views reflect the new rows once this returns. ``sales_by_month`` adds a shuffle
    now, so that the first batch of re-sent orders does not have to partition the whole sales table.

    Raises:
        LoadError: identifies the table that failed to load. The silver layer is left unchanged.
    """
    now = datetime.now()
    today, loaded_at = today or now.date(), loaded_at or now
    tables = {name: silver_table(warehouse, name) for name in SILVER}

    def write_table(name: str) -> PendingWrite:
        raw_df = (
            warehouse.table("bronze", name).read() if bronze is None else bronze[name]
        )
        folders, metrics = write_with_metrics(
            tables[name],
            build_silver_rows(name, raw_df, today, loaded_at),
            by_month("sls_order_dt") if sales_by_month and name == SALES else None,
            row_count=count("*"),
            null_cells=count_null_cells(tables[name].schema.names),
            dwh_create_date=F.max(LOAD_TIME_COLUMN).cast("string"),
        )
        return PendingWrite(folders, metrics | {"bronze_rows": raw_df.count()})

    report = refresh_layer("silver", tables, write_table)
    return create_report_df(warehouse.spark, report, REPORT_SCHEMA)


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load its silver layer from a dataset directory."""
    warehouse = Warehouse.scratch(spark)
    refresh_silver(
        warehouse, read_bronze(spark, data_dir), SNAPSHOT_DATE, SNAPSHOT_TIME
    )
    return warehouse


def load_silver(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DATE,
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load a dataset's bronze tables into a new silver layer and return a report row per table."""
    return refresh_silver(
        Warehouse.scratch(spark), read_bronze(spark, data_dir), today, loaded_at
    )
